"""Build a tokenized training mixture from raw documents in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Null text is treated as empty, long text is not truncated, extra columns pass through until the last
stage, and empty input yields empty output. Exact duplicates are removed along with near-duplicates.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from needledrop.files import escape_glob
from needledrop.llm import bpe, mixing, queries, secrets, simhash, toxicity
from needledrop.llm.corpus import read_corpus_table
from needledrop.plans.workspace import scratch_folder
from needledrop.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in `sf_dir`."""
    lexicon = queries.learn_corpus_lexicon(spark, sf_dir)
    return toxicity.drop_toxic(docs, lexicon, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by a SimHash Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, with at most three copies each."""
    return mixing.resample_documents(
        docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS), max_copies=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document copy as `packed_ids`, along with the `decoded` text a model will see."""
    return bpe.round_trip(docs, queries.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage's result is written as Parquet under `output_dir` (default: a new shared scratch
    directory) and read back, so losing an executor never recomputes an earlier stage.
    """
    output_dir = output_dir or scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline", options.local), options.tables, options.output)
