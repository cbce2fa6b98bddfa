import random
import re
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from needledrop.llm import pigeonhole, queries
from needledrop.llm.simhash import drop_near_duplicates, near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_dir, frame, read_table_rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (n, fingerprints[n], cluster_id)
        for n, cluster_id in reference_components(fingerprints, edges).items()
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b", "É\x0bÉ\x1cx Y z", "a b " * 40_000]
)
def test_simhash_matches_reference_implementation(text):
    assert simhash((text or "").encode()) == to_signed_int64(reference_simhash(text))


def test_allocates_lowest_cost_valid_thresholds():
    increments = np.random.default_rng(0).exponential(size=(3, 50, 4))
    costs = list(np.pad(increments.cumsum(2), [(0, 0), (0, 0), (1, 0)]))
    valid_choices = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs)):
        total_costs = [
            sum(c[row, t + 1] for c, t in zip(costs, choice))
            for choice in valid_choices
        ]
        assert tuple(thresholds) == valid_choices[np.argmin(total_costs)]


def test_allocation_skips_bit_partition_where_fingerprint_is_hot_key():
    skewed = np.zeros(256)
    uniform = np.full(256, 400.0)
    skewed[0] = uniform.sum()
    partitions = [
        pigeonhole.BitPartition(list(range(start_bit, start_bit + 8)), [histogram])
        for start_bit, histogram in [(0, skewed), (8, uniform), (16, uniform)]
    ]
    costs = [partition.costs(np.zeros(1, np.uint64), 2) for partition in partitions]
    assert pigeonhole.allocate_thresholds(costs).tolist() in (
        [[-1, 1, 0]],
        [[-1, 0, 1]],
    )


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(1)
    bits = rng.random((4000, 64)) < 0.5
    bits[:, [9, 30, 61]] = bits[:, [2]] ^ (rng.random((4000, 3)) < 0.1)
    groups = pigeonhole.group_bits(np.cov(bits.T), 3)
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({2, 9, 30, 61} <= set(group) for group in groups)


@pytest.mark.parametrize(("distance", "parts"), [(0, 1), (2, 3), (2, 2), (4, 4)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, parts):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0] * 40
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = {to_signed_int64(value) for value in fingerprints}
    df = frame(spark, [(node,) for node in nodes], "fingerprint long")
    with patch.object(pigeonhole, "_part_count", return_value=parts):
        edges = pigeonhole.find_hamming_edges(df, distance, max_tile=16).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert reference_components(nodes, edges) == reference_components(
        nodes, expected_edges
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(4)
    texts = [random_prose(rng, 400) for _ in range(15)]
    for _ in range(80):
        texts.append(
            rng.choice(texts[-20:]).replace(" ", " x", 1) + " " + random_prose(rng, 2)
        )
    rows = list(enumerate([*texts, *[texts[0].upper()] * 50, *EDGE_CASE_TEXTS], -3))
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component", "component_id"
    )
    expected = [
        (doc_id, to_signed_int64(value), cluster_id)
        for doc_id, value, cluster_id in brute_force_clusters(rows)
    ]
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    assert to_multiset(near_duplicates(docs)) == to_multiset(expected)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "A B C"),
        (9, "a  b c"),
        (7, "other"),
        (None, "new"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, None), (4, "")]), "row", "repeat"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [rows[0], (7, "other"), (None, "new"), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_query_returns_hex_fingerprints(spark):
    data_dir = get_data_dir("sf0.001")
    clusters = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")]
    )
    expected = [
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in clusters
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, data_dir)) == to_multiset(
        expected
    )
