"""Shared helpers for reading corpus tables, building document keys and sampling labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from needledrop.files import escape_glob
from needledrop.sources.tables import table_path

MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["id_order", "text_hash"]


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(escape_glob(table_path(folder, table_name)))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column and coalesce nulls to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> list[Column]:
    """Build the non-null `DOC_KEY_COLUMNS` used to identify and sort documents.

    Documents sort by id with nulls last. The text hash breaks ties between equal ids.
    """
    return [
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id_order"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for nulls."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` rows.

    Rows are prefiltered so that the final selection stays small regardless of the task count.
    """
    sample_key = shiftrightunsigned(xxhash64(struct("*")), 11) / 2**53
    row_count, min_key = (
        df.select(sample_key.alias("draw")).agg(count("*"), F.min("draw")).first()
    )
    fraction = max(2 * limit / (row_count or 1), min_key or 0.0)
    keyed_rows = df.select(sample_key.alias("draw"), struct("*").alias("row"))
    return (
        keyed_rows.filter(col("draw") <= fraction)
        .orderBy("draw")
        .limit(limit)
        .select("row.*")
    )


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return a `bounded_sample` of `doc_id` and boolean `label`, deduplicated by document.

    Null ids and labels are ignored. A document sampled with both labels counts as true.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    return (
        bounded_sample(valid_labels, limit)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
