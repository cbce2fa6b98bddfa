"""Exact top-k inner-product search, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of length * ((difference of means)^2 + (difference of standard deviations)^2). See Hwang,
Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (2012). Since the
inner product is (|q|^2 + |x|^2 - distance^2) / 2, this gives an upper bound on the score. Finer
segments give tighter bounds, so pairs are pruned from coarse to fine before exact scoring.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from needledrop.llm.batches import run_start_mask
from needledrop.plans.tasks import parallelism

# Ordered from coarse to fine; each length divides the previous one.
SEGMENT_LENGTHS = (16, 4, 2)
_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 2048
# Keep the first batch small: nothing can be pruned until there is a score threshold.
_FIRST_CANDIDATES = 128
_COMPONENTS_PER_STEP = 2**17
_FEW_PAIRS = 0.05
_LONG = np.iinfo(np.int64)


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    summaries: list[np.ndarray]


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_components: int = 2**20
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`. They are compared in blocks of about
    `block_components` values, so neither has to fit on one machine. Ties go to the smaller id,
    and candidates with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to 64 bits. Duplicate rows count once; distinct vectors that share an id
    are all scored and ranked together. Other columns are ignored. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_count, query_dim = queries.agg(count("*"), F.max(F.size("vector"))).first()
    candidate_count, candidate_dim = candidates.agg(
        count("*"), F.max(F.size("vector"))
    ).first()
    block_size = max(block_components // max(query_dim or 1, candidate_dim or 1), 1)
    grid_rows = ceil(query_count / block_size) or 1
    grid_cols = ceil(candidate_count / block_size) or 1

    def assign_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id", "vector"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = queries.select(
        "*",
        assign_block(grid_rows).alias("row"),
        explode_blocks(grid_cols).alias("column"),
    )
    candidate_blocks = candidates.select(
        "*",
        explode_blocks(grid_rows).alias("row"),
        assign_block(grid_cols).alias("column"),
    )
    block_top_k = (
        query_blocks.withColumn("asks", lit(True))
        .unionByName(candidate_blocks.withColumn("asks", lit(False)))
        .repartition(
            min(4 * grid_rows * grid_cols, parallelism(queries.sparkSession)),
            "row",
            "column",
        )
        .groupBy("row", "column")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def summarize_segments(values: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    segments = values.reshape(len(values), -1, length).astype(np.float64)
    return np.hstack([segments.mean(2), segments.std(2)]) * np.sqrt(length)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull)).distinct()


def _search_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    segment_length = SEGMENT_LENGTHS[0]
    values = np.zeros(
        (len(block), max(ceil(lengths.max() / segment_length), 1) * segment_length),
        np.int64,
    )
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    values = _downcast(values)

    ids = block["vec_id"].to_numpy()
    is_query = np.asarray(block["asks"])
    candidate_batches = _build_vector_batches(
        ids[~is_query], values[~is_query], _FIRST_CANDIDATES, _CANDIDATES_PER_STEP
    )
    results = [np.empty((3, 0), np.int64)]
    for queries in _build_vector_batches(
        ids[is_query], values[is_query], _QUERIES_PER_STEP, _QUERIES_PER_STEP
    ):
        top_matches = results[0]
        for candidates in candidate_batches:
            top_matches = _merge_top_k(top_matches, queries, candidates, k)
        results.append(
            np.stack([queries.ids[top_matches[0]], top_matches[1], top_matches[2]])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest dtype in which no inner product overflows."""
    max_squared_norm = np.square(values, dtype=np.float64).sum(1).max()
    return values.astype(
        np.int32
        if max_squared_norm < 2**30
        else np.int64 if max_squared_norm < 2**62 else object
    )


def _build_vector_batches(
    ids: np.ndarray, values: np.ndarray, first: int, size: int
) -> list[_VectorBatch]:
    split_points = range(first, len(ids), size)
    return [
        _VectorBatch(
            batch_ids,
            batch_values,
            np.square(batch_values.astype(np.float64)).sum(1),
            [summarize_segments(batch_values, length) for length in SEGMENT_LENGTHS],
        )
        for batch_ids, batch_values in zip(
            np.split(ids, split_points), np.split(values, split_points)
        )
        if len(batch_values)
    ]


def _merge_top_k(
    top_matches: np.ndarray, queries: _VectorBatch, candidates: _VectorBatch, k: int
) -> np.ndarray:
    """Merge candidates into `top_matches`, whose rows are query index, candidate id and score."""
    thresholds = np.full(len(queries.ids), -np.inf)
    is_kth = _rank_within_groups(top_matches[0]) == k - 1
    thresholds[top_matches[0, is_kth]] = np.where(
        top_matches[2, is_kth] > _LONG.min, top_matches[2, is_kth], -np.inf
    )

    query_indices, candidate_indices = _prune_candidates(
        queries, candidates, thresholds
    )
    scores = _products(
        queries.values, candidates.values, query_indices, candidate_indices
    )
    scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
    keep_mask = scores >= thresholds[query_indices]
    merged = np.hstack(
        [
            top_matches,
            [
                query_indices[keep_mask],
                candidates.ids[candidate_indices[keep_mask]],
                scores[keep_mask],
            ],
        ]
    )
    merged = merged[:, np.lexsort([merged[1], ~merged[2], merged[0]])]
    return merged[:, _rank_within_groups(merged[0]) < k]


def _prune_candidates(
    queries: _VectorBatch, candidates: _VectorBatch, thresholds: np.ndarray
) -> np.ndarray:
    """Return the query and candidate indices of the pairs not pruned at any resolution.

    Summaries preserve norms, so the score's upper bound reduces to the inner product of the
    summaries. It is computed as a matrix product while many pairs remain, then pair by pair.
    """
    thresholds = thresholds - 1e-9 * (
        queries.squared_norms + candidates.squared_norms.max()
    )
    pair_mask = queries.ids[:, None] != candidates.ids
    resolutions = zip(queries.summaries, candidates.summaries)
    for query_summary, candidate_summary in resolutions:
        pair_mask &= query_summary @ candidate_summary.T >= thresholds[:, None]
        if np.count_nonzero(pair_mask) < _FEW_PAIRS * pair_mask.size:
            break
    pairs = np.array(np.nonzero(pair_mask))
    for query_summary, candidate_summary in resolutions:
        pairs = pairs[
            :,
            _products(query_summary, candidate_summary, *pairs) >= thresholds[pairs[0]],
        ]
    return pairs


def _products(left: np.ndarray, right: np.ndarray, *pairs: np.ndarray) -> np.ndarray:
    """Compute the inner products of the row pairs selected by two index arrays."""
    num_chunks = len(pairs[0]) * left.shape[1] // _COMPONENTS_PER_STEP + 1
    chunks = zip(*(np.array_split(indices, num_chunks) for indices in pairs))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_indices], right[right_indices])
            for left_indices, right_indices in chunks
        ]
    )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    indices = np.arange(len(groups))
    return indices - np.maximum.accumulate(indices * run_start_mask(groups))
