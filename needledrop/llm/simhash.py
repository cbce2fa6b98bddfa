"""Near-duplicate detection with SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, to_json, xxhash64

from needledrop.llm.batches import split_batches
from needledrop.llm.corpus import DOC_KEY_COLUMNS, document_key, text_or_empty
from needledrop.llm.pigeonhole import BITS, find_hamming_edges
from needledrop.operators.graphs import connected_components
from needledrop.operators.joins import null_safe_join
from needledrop.plans.workspace import materialize

SEED = 42
_BYTES_PER_STEP = 2**22
# Each batch's per-bit counts must fit in a uint16.
_SHINGLES_PER_STEP = 2**16 - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint: the bitwise strict majority of shingle XXH64 hashes.

    Text is split on ASCII whitespace, only A to Z are lowercased, and repeated shingles count each
    time. Fewer than `shingle_words` words form a single shingle; text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_weights = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(bit_weights > 0).view(np.int64).item()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and the `component_id` of its cluster.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is a cluster, labelled with its smallest id. Fingerprints are deduplicated
    before the search, so many copies cost no more than a single document.

    Null or empty text has fingerprint zero and is linked like any other; long texts are not
    truncated. Duplicate rows each get a result, and different texts with the same id are separate
    documents. Rows with a null id are linked but never label a cluster, so a cluster of only such
    rows has a null `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(_with_simhash(docs, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, col("doc_id"), max_distance)
    component_ids = clusters.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled_clusters = null_safe_join(clusters, component_ids, ["component"])
    return null_safe_join(fingerprints, labelled_clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per `near_duplicates` cluster, preserving all columns.

    The row with the smallest id is kept, nulls last. Rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _cluster_fingerprints(
            _with_simhash(docs, shingle_words), struct(*DOC_KEY_COLUMNS), max_distance
        )
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
        .select("keeper.*")
    )
    other_columns = to_json(col("row").dropFields("text"))
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(xxhash64(other_columns))
    return (
        docs.select(*document_key(), struct("*").alias("row"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(canonical_keys, DOC_KEY_COLUMNS)
        .select("row.*")
    )


def _with_simhash(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = docs.select(
        col("doc_id").cast("long"),
        *document_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        partial(_simhash_batches, shingle_words=shingle_words),
        "doc_id long, id_order long, text_hash long, fingerprint long",
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each `fingerprint` with its minimum `sort_key` as `first` and a `component` label."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_edges(distinct_fingerprints, max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clusters = distinct_fingerprints.join(components, "fingerprint", "left")
    return clusters.withColumn("component", coalesce("component", "fingerprint"))


def _simhash_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_PER_STEP):
        fingerprints = [
            simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
