import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from needledrop.llm import queries, search
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, get_data_dir, frame, read_table_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def clamped_dot(left: list[int], right: list[int]) -> int:
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in query_rows
        for ranked in [
            sorted(
                (-clamped_dot(query, v), n) for n, v in candidate_rows if n != query_id
            )
        ]
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
    ]


def test_finer_segments_give_tighter_distance_lower_bounds():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 200, 64))
    bounds = [
        np.square(
            search.summarize_segments(left, n) - search.summarize_segments(right, n)
        ).sum(1)
        for n in search.SEGMENT_LENGTHS
    ]
    assert (np.diff([*bounds, np.square(left - right).sum(1)], axis=0) >= -1e-6).all()


@pytest.mark.parametrize("block_components", [2**20, 9000])
def test_top_k_matches_brute_force_with_ties(spark, block_components):
    rng = random.Random(1)
    vectors = [[rng.randint(-3, 3) for _ in range(20)] for _ in range(1700)]
    vectors += [vectors[0]] * 800 + [[0] * 20, [], [5], [1] * 33]
    rows = list(enumerate(vectors, -7))
    query_rows = rows[::150] + rows[-4:]
    candidates_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "score", "row", "rank"
    )
    result = search.top_k(
        frame(spark, query_rows, SCHEMA), candidates_df, 5, block_components
    )
    assert to_multiset(result) == to_multiset(brute_force_top_k(query_rows, rows, 5))


def test_most_smooth_vectors_are_pruned_and_results_stay_exact():
    vectors = np.random.default_rng(2).integers(-9, 10, (3000, 64)).cumsum(1)
    rows = list(enumerate(vectors.tolist()))
    block = [{"vec_id": n, "vector": vector, "asks": n < 20} for n, vector in rows]
    with patch.object(search, "_products", wraps=search._products) as products_spy:
        result = search._search_block(pa.Table.from_pylist(block), 5)
    num_scored = sum(
        len(call.args[2])
        for call in products_spy.mock_calls
        if call.args[0].dtype != float
    )
    assert num_scored < 0.1 * 20 * len(rows)
    expected = [
        (query_id, *match)
        for query_id, _, *match in brute_force_top_k(rows[:20], rows[20:], 5)
    ]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


@pytest.mark.parametrize("size", [2**28, 2**62])
def test_large_scores_are_exact_or_clamped(spark, size):
    rows = [
        (1, [size, 1]),
        (2, [size, 2]),
        (3, [size, 3]),
        (4, [-size, 0]),
        (5, [1, 1]),
    ]
    df = frame(spark, rows, SCHEMA)
    assert to_multiset(search.top_k(df, df, k=9)) == to_multiset(
        brute_force_top_k(rows, rows, 9)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0])] * 2 + invalid_rows
    df = frame(spark, rows, "vec_id long, embedding array<float>")
    df = df.withColumn("vector", search.quantize("embedding", 256))
    assert to_multiset(search.top_k(df, df)) == to_multiset(
        [(1, 1, 2, 127 * 256), (2, 1, 1, 127 * 256)]
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = frame(spark, [(1, [1])], SCHEMA)
    empty_df = frame(spark, [], SCHEMA)
    assert (
        search.top_k(non_empty_df, empty_df).isEmpty()
        and search.top_k(empty_df, non_empty_df).isEmpty()
    )


def test_nearest_embeddings_uses_every_fiftieth_vector_as_query(spark):
    data_dir = get_data_dir("sf0.01")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert to_multiset(queries.nearest_embeddings(spark, data_dir)) == to_multiset(
        expected
    )
