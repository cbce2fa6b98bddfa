"""Predefined corpus queries. Each takes a session and a folder of tables and returns a report."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from needledrop.llm import (
    bpe,
    mixing,
    quality,
    search,
    secrets,
    simhash,
    suffix_dedup,
    toxicity,
)
from needledrop.llm.corpus import in_fold, read_corpus_table
from needledrop.llm.html_extraction import extract_main_text, train_labeller

# (number of folds, index of the fold held out for model evaluation)
QUALITY_FOLD, TOXICITY_FOLD = (3, 1), (4, 2)
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "word_bpe_49k.json"


def default_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the word-level vocabulary from `tokenizer_folder`, defaulting to TOKENIZER_DIR."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(folder, VOCABULARY_FILE))


def learn_corpus_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the documents and labels, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return toxicity.learn_lexicon(
        read_corpus_table(spark, folder, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels when training the ranker."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*QUALITY_FOLD)
    )
    scored = quality.classify_quality(
        read_corpus_table(spark, folder, "documents"), train_labels
    )
    return _select_predictions(scored, QUALITY_FOLD, 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from the lexicon."""
    score = toxicity.toxicity(learn_corpus_lexicon(spark, folder))
    scored = read_corpus_table(spark, folder, "documents").select(
        "doc_id", score.alias("score")
    )
    return _select_predictions(scored, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text(train_labeller(pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document 100-byte substring deduplication counts and a hash of the kept bytes."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return bpe.round_trip(docs, default_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a hash for the base rules, and spans for all rules.

    Base rule spans cover the full match, so an assignment's span starts at the sensitive name.
    """
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    rules = [
        replace(rule, with_lead=rule.kind in base_kinds)
        for rule in secrets.DEFAULT_RULES
    ]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return secrets.scan_secrets(docs, rules=rules).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by 8-bit quantized inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking documents within Hamming distance 2."""
    docs = read_corpus_table(spark, folder, "documents")
    clusters = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report words sampled per document for cyclic source weights 1, 2, 3, preserving the total."""
    docs = read_corpus_table(spark, folder, "documents")
    mixed = mixing.compute_copy_counts(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), max_copies=3
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(*fold).alias("held_out"), "score", predicted)
