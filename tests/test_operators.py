"""Check the skew-safe operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sign, spark_partition_id

from needledrop.operators import graphs, joins, overlap
from needledrop.operators.graphs import connected_components, page_rank
from needledrop.operators.intervals import min_over_covering_intervals
from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import RankedItems
from needledrop.operators.running import (
    next_value,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_values,
)
from tests.support import to_multiset, configured, frame, collect_shuffle_metrics


def test_null_safe_join_matches_null_with_null_but_not_empty_string(spark):
    left = frame(spark, [(None, 1), ("", 2), ("a", 3)], "key string, one int")
    right = frame(spark, [(None, 4), ("a", 5)], "key string, other int")
    joined = null_safe_join(left, right, ["key"], "left")
    assert to_multiset(joined) == to_multiset(
        [(None, 1, 4), ("", 2, None), ("a", 3, 5)]
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(1000, True), (10, False)])
def test_semi_join_broadcasts_keys_only_within_size_limit(
    spark, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = frame(spark, [(None, 1), ("", 2), ("a", 3)], "key string, value int")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = joins.semi_join(
            df, frame(spark, zip([None, "a", "a", "b"]), "key string")
        )
        result.explain()
        assert to_multiset(result) == to_multiset([(None, 1), ("a", 3)])
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_are_exact_across_partitions(spark, keys):
    rng = random.Random(3)
    skewed_keys = ["hot"] * 40 + [None] * 30 + [str(i) for i in range(30)]
    rows = [
        (
            rng.choice(skewed_keys),
            seq // 2000,
            seq,
            rng.choice([None, *range(-999, 999, 7)]),
        )
        for seq in range(3000)
    ]
    groups = defaultdict(list)
    for key, _, seq, value in rows:
        groups[key if keys else None].append((seq, value))
    expected = []
    for group in groups.values():
        window_values = []
        for row_number, (seq, value) in enumerate(group, 1):
            window_values += [] if value is None else [value]
            aggregates = (
                (sum(window_values), min(window_values), max(window_values))
                if window_values
                else (None,) * 3
            )
            expected.append(
                (
                    seq,
                    row_number,
                    *aggregates,
                    group[row_number][0] if row_number < len(group) else None,
                )
            )

    rng.shuffle(rows)
    running_columns = {
        "number": running_count(),
        "total": running_sum("value"),
        "low": running_min("value"),
        "high": running_max("value"),
        "next": next_value("at"),
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}):
        df = frame(spark, rows, "key string, day int, at long, value int")
        result = with_running_values(df, keys, ["day", "at"], **running_columns)
        assert to_multiset(result, "at", *running_columns) == to_multiset(expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 997) AS key")
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, fixed_partitions_conf):
        numbered_df = with_running_values(df, ["key"], ["id"], number=running_count())
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id())
            .agg(F.sum(sign("number")))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 60_000 / 8


@pytest.mark.parametrize("count", [1, 4, 150])
def test_first_unseen_returns_top_unseen_items_per_group(spark, count):
    rng = random.Random(4)
    groups = {
        None: range(6),
        "one": range(6, 7),
        "long": range(7, 400),
        "missing": range(0),
    }
    item_rows = [(group, item) for group, items in groups.items() for item in items]
    seen_rates = {
        None: 0.5,
        "none": 0,
        "all": 1,
        "most": 0.99,
        "some": 0.7,
        "few": 0.01,
    }
    seen = [
        (user, item)
        for user in seen_rates
        for item in range(420)
        if rng.random() < seen_rates[user]
    ]
    requests = list(itertools.product(seen_rates, groups))
    expected = [
        (user, group, item)
        for user, group in requests
        for item in [
            candidate
            for candidate in groups[group][::-1]
            if (user, candidate) not in seen
        ][:count]
    ]
    items = frame(spark, item_rows, "shelf string, item int")
    ranked = RankedItems.arrange(items, ["shelf"], "item", [-col("item")])
    result = ranked.first_unseen(
        frame(spark, requests, "user_id string, shelf string"),
        frame(spark, seen * 2, "user_id string, item int"),
        count,
    )
    assert to_multiset(result, "user_id", "shelf", "item") == to_multiset(expected)


def test_first_unseen_skips_search_for_groups_without_seen_items(spark):
    items = spark.range(20).selectExpr("id AS item", "id % 2 AS shelf")
    ranked = RankedItems.arrange(items, ["shelf"], "item", ["item"])
    requests = spark.range(1000).selectExpr("id AS user_id", "id % 2 AS shelf")
    seen = frame(spark, [(0, 0)], "user_id long, item long")
    shuffles = collect_shuffle_metrics(
        spark, lambda: ranked.first_unseen(requests, seen)
    )
    assert [row_count for columns, row_count in shuffles if "word" in columns] == [1, 1]


def test_min_over_covering_intervals(spark):
    rng = random.Random(5)
    starts = [(key, rng.randrange(1, 300)) for key in ("a", None) for _ in range(40)]
    intervals = [
        (key, pos, pos + rng.choice([0, 1, 2, 7, 33]), rng.random())
        for key, pos in starts
    ]
    intervals.append(("a", 290, 2**40, 0.5))
    points = [
        (key, pos)
        for key in ("a", "b", None)
        for pos in [*range(1, 340), 2**40 - 1, 2**40]
    ]
    expected = [
        (key, pos, min(values))
        for key, pos in points
        if (
            values := [
                v for k, start, stop, v in intervals if k == key and start <= pos < stop
            ]
        )
    ]
    result = min_over_covering_intervals(
        frame(spark, points, "key string, at long"),
        frame(spark, intervals, "key string, start long, stop long, value double"),
        ["key"],
        "at",
        "value",
    )
    assert to_multiset(result) == to_multiset(expected)


def test_intervals_with_endpoints_near_bin_boundaries(spark):
    endpoints = [
        1,
        2,
        *(
            boundary + offset
            for boundary in (4, 16, 64, 128, 256, 576)
            for offset in (-1, 0, 1)
        ),
    ]
    spans = dict(enumerate(itertools.combinations(endpoints, 2)))
    intervals = [(key, *span, 1) for key, span in spans.items()] * 2
    intervals += [(key, 60, 512, 2) for key in spans]
    points = list(itertools.product(spans, range(1, 580)))
    expected = {(key, pos): 2 for key, pos in points if 60 <= pos < 512}
    expected |= {(key, pos): 1 for key, span in spans.items() for pos in range(*span)}
    result = min_over_covering_intervals(
        frame(spark, points, "key int, at long"),
        frame(spark, intervals, "key int, start long, stop long, value int"),
        ["key"],
        "at",
        "value",
    )
    assert to_multiset(result) == to_multiset(
        (*point, value) for point, value in expected.items()
    )


def test_points_and_intervals_are_not_shuffled_once_per_bin(spark):
    points = spark.range(1, 5001).selectExpr("'hot' AS key", "id AS at")
    intervals = points.selectExpr(
        "key", "at AS start", "at + at % 300 AS stop", "hash(at) value"
    )
    shuffles = collect_shuffle_metrics(
        spark,
        lambda: min_over_covering_intervals(points, intervals, ["key"], "at", "value"),
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 4 * 5000


def compute_component_labels(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if node != label}


def test_join_static_does_not_reshuffle_large_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    events = spark.range(60).selectExpr("id", "id % 3 AS key")
    static_df = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined = joins.join_static(events, static_df, "key", col("id"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("InMemoryRelation")[0].count("Exchange") == 1
    assert to_multiset(joined, "key", "value") == {
        (0, 10): 20,
        (1, 11): 20,
        (2, None): 20,
    }


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(6)
    edges = list(itertools.pairwise(rng.sample(range(150), 150)))
    edges += [(999, leaf) for leaf in range(200, 260)] + [
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components = connected_components(frame(spark, edges, "source int, target int"))
    assert to_multiset(components) == to_multiset(
        compute_component_labels(edges).items()
    )


def test_page_rank_with_dangling_nodes_isolated_nodes_and_sharded_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_EDGES_PER_SHARD", 1)
    nodes = "abcdef"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "d", 2), ("e", "a", 5)]
    edges += [("b", target, 2) for target in "cde"]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / 6)
    for _ in range(20):
        contributions = Counter(
            dict.fromkeys(nodes, sum(ranks[n] for n in nodes if not out_weights[n]) / 6)
        )
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / 6 + 0.85 * contributions[node] for node in nodes}
    result = page_rank(
        frame(spark, zip(nodes), "node string"),
        frame(spark, edges, "source string, target string, weight long"),
    )
    assert dict(result.collect()) == pytest.approx(ranks, abs=1e-12)


def assert_exact_overlap(
    fan_overlap: overlap.FanOverlap, likes: list, thresholds: list
) -> None:
    fans = defaultdict(set)
    for fan, item in likes:
        fans[item].add(fan)
    ranked_pairs = sorted(
        (a, -len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b, len(fans[a] & fans[b]))
        for a, b in itertools.permutations(fans, 2)
        if len(fans[a] & fans[b]) >= 2
    )
    expected_neighbors = [
        (a, b, shared_count, -neg_jaccard, rank)
        for _, neighbors in itertools.groupby(ranked_pairs, lambda pair: pair[0])
        for rank, (a, neg_jaccard, b, shared_count) in zip([1, 2, 3], neighbors)
    ]
    assert to_multiset(fan_overlap.nearest(3)) == to_multiset(expected_neighbors)
    for threshold in thresholds:
        all_edges = [
            (a, b) for a, neg_jaccard, b, _ in ranked_pairs if -neg_jaccard >= threshold
        ]
        assert compute_component_labels(
            to_multiset(fan_overlap.links(threshold))
        ) == compute_component_labels(all_edges)


@pytest.mark.parametrize("hub_min_items", [2, 20, math.inf])
def test_fan_overlap_is_exact_for_any_hub_threshold(spark, monkeypatch, hub_min_items):
    monkeypatch.setattr(overlap, "TILE_SIZE", 2 if hub_min_items == 2 else 16)
    rng = random.Random(7)
    like_counts = [140, 120, 90, 60] + [rng.randrange(1, 7) for _ in range(120)]
    likes = [
        (fan, item)
        for fan, n in enumerate(like_counts)
        for item in rng.sample(range(150), n)
    ]
    fan_overlap = overlap.FanOverlap(
        frame(spark, likes, "fan int, item int"), 2, hub_min_items
    )
    assert_exact_overlap(fan_overlap, likes, [0.5, 0.7])


def test_fan_overlap_materializes_few_pairs_for_many_distinct_hubs(spark, monkeypatch):
    rng = random.Random(8)
    num_items = 600
    checkpoint_sizes = []
    likes = [
        (fan, item)
        for fan in range(100)
        for item in rng.sample(range(num_items), 130 + fan)
    ]
    likes_df = frame(spark, likes, "fan int, item int")
    original_checkpoint = type(likes_df).checkpoint

    def checkpoint_and_count(df):
        checkpoint_sizes.append((df := original_checkpoint(df)).count())
        return df

    fan_overlap = overlap.FanOverlap(likes_df, 2)
    monkeypatch.setattr(type(likes_df), "checkpoint", checkpoint_and_count)
    assert_exact_overlap(fan_overlap, likes, [0.36])
    assert fan_overlap.links(0.2).count() + sum(checkpoint_sizes) < num_items**2 / 30


def test_link_count_is_linear_for_items_with_identical_fans(spark):
    num_items = 20_000
    likes = spark.range(3 * num_items).selectExpr("id % 3 AS fan", "id div 3 AS item")
    assert (
        num_items - 1
        <= overlap.FanOverlap(likes, 2).links(1.0).count()
        <= 2 * num_items
    )
