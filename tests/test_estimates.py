"""Check that approximate queries stay within their error bounds of brute-force results."""

import bisect
import datetime
import itertools
import math
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest

from needledrop.analytics import audience
from needledrop.functions.scoring import ACTION_SCORES
from needledrop.operators.neighbors import cosine_neighbors
from needledrop.queries import listening, preferences
from needledrop.queries.statements import expected_sql
from tests.support import get_data_dir, frame, run_sql, read_table_rows


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_folder) -> str:
    return get_data_dir("sf0.1") if request.param == "typical" else awkward_folder


def is_valid_timestamp(ts: int | None) -> bool:
    return ts is not None and 0 <= ts < 4_102_444_800


def assert_audience_estimates(estimates: dict, listeners: dict) -> None:
    """Assert that event counts are exact and distinct listener estimates are within tolerance.

    `estimates` maps each group to (event count, estimate); `listeners` maps each group to a list
    with one user ID per event.
    """
    assert estimates.keys() == listeners.keys()
    accurate_count = 0
    for group, (event_count, estimate) in estimates.items():
        distinct_count = len(set(listeners[group]))
        assert event_count == len(listeners[group])
        assert abs(estimate - distinct_count) <= max(0.15 * distinct_count, 5)
        accurate_count += abs(estimate - distinct_count) <= max(
            0.05 * distinct_count, 2
        )
    assert accurate_count >= 0.99 * len(estimates)


def test_listeners_per_artist(spark, folder):
    listeners = defaultdict(list)
    for row in read_table_rows(folder, "listens"):
        if row["user_id"] and row["artist"] is not None:
            listeners[row["artist"]].append(row["user_id"])
    result = listening.approx_artist_listeners(spark, folder).collect()
    assert_audience_estimates({row[0]: row[1:] for row in result}, listeners)


def test_audience_rollup(spark, folder):
    listeners = defaultdict(list)
    for row in read_table_rows(folder, "listens"):
        if row["user_id"] and is_valid_timestamp(row["ts"]):
            day = datetime.datetime.fromtimestamp(row["ts"], datetime.UTC).date()
            location = row["location"]
            listeners["day_location", day, location].append(row["user_id"])
            listeners["day", day, None].append(row["user_id"])
            listeners["location", None, location].append(row["user_id"])
            listeners["total", None, None].append(row["user_id"])
    result = listening.approx_audience_rollup(spark, folder).collect()
    assert_audience_estimates({row[:3]: row[3:] for row in result}, listeners)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    listens = spark.range(300_000).selectExpr(
        "string(id) user_id", "0L ts", "'x' location"
    )
    sketches = audience.build_day_location_sketches(listens)
    assert len(sketches.first().sketch) < 9_000
    assert audience.roll_up_audience(sketches).first().listeners == pytest.approx(
        300_000, rel=0.05
    )


def assert_heavy_hitter_estimates(estimates: dict, plays: Counter) -> None:
    total = plays.total()
    assert estimates.keys() >= {
        track for track, count in plays.items() if count >= 0.005 * total
    }
    for track, estimate in estimates.items():
        assert plays[track] >= 0.004 * total
        assert abs(estimate - plays[track]) <= 0.001 * total


def test_heavy_hitter_tracks(spark, folder):
    plays = Counter(row["track_id"] for row in read_table_rows(folder, "listens"))
    del plays[None]
    assert_heavy_hitter_estimates(
        dict(listening.approx_heavy_tracks(spark, folder).collect()), plays
    )


def test_heavy_hitters_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    track_expr = (
        "CASE WHEN id < 5000 THEN -1 WHEN id < 8999 THEN -2 ELSE id END AS track_id"
    )
    estimates = audience.find_heavy_hitter_tracks(
        spark.range(1_000_000, numPartitions=2).selectExpr(track_expr)
    )
    plays = Counter({-1: 5000, -2: 3999}) + Counter(range(8999, 1_000_000))
    assert_heavy_hitter_estimates(dict(estimates.collect()), plays)


def test_arrival_delay_percentiles(spark, folder):
    arrivals = {
        (row["partition_id"], row["record_offset"]): math.floor(
            row["broker_time"].timestamp()
        )
        for row in read_table_rows(folder, "listen_records")
    }
    delays = defaultdict(list)
    for row in run_sql(expected_sql("listen_stream_ingest"), folder).to_pylist():
        if is_valid_timestamp(row["ts"]):
            arrival = arrivals[row["partition_id"], row["record_offset"]]
            bisect.insort(delays[row["level"]], arrival - row["ts"])

    result = listening.approx_arrival_delay(spark, folder).collect()
    assert len(result) == 4 * len(delays)
    for level, permille, count, delay in result:
        min_rank = bisect.bisect_left(delays[level], delay) + 1
        max_rank = bisect.bisect_right(delays[level], delay)
        tolerance = 0.001 * count + 1
        assert count == len(delays[level]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_similar_users_approximate_exact_nearest_neighbors(spark, folder):
    scores_by_user = defaultdict(Counter)
    for row in read_table_rows(folder, "interactions"):
        if row["user_id"] and row["artist_name"] is not None:
            scores_by_user[row["user_id"]][row["artist_name"]] += ACTION_SCORES.get(
                row["action_type"], 0
            )
    weights_by_artist = defaultdict(dict)
    for user, scores in scores_by_user.items():
        for artist, score in (+scores).items():
            weights_by_artist[artist][user] = score / math.hypot(*(+scores).values())
    similarities = defaultdict(Counter)
    for weights in weights_by_artist.values():
        for user, neighbor in itertools.permutations(weights, 2):
            similarities[user][neighbor] += weights[user] * weights[neighbor]

    neighbors_by_user = defaultdict(list)
    for row in sorted(preferences.approx_similar_users(spark, folder).collect()):
        assert row.similarity == pytest.approx(
            similarities[row.user_id][row.neighbor_id]
        )
        neighbors_by_user[row.user_id].append(row)
    for rows in neighbors_by_user.values():
        assert [row.place for row in rows] == [1, 2, 3, 4, 5][
            : len({r.neighbor_id for r in rows})
        ]
        assert rows == sorted(rows, key=lambda row: -row.similarity)
    optimal_total = sum(
        value
        for neighbors in similarities.values()
        for _, value in neighbors.most_common(5)
    )
    assert (
        sum(row.similarity for rows in neighbors_by_user.values() for row in rows)
        >= 0.9 * optimal_total
    )


def test_cosine_neighbors_are_accurate_and_cover_most_users_on_dense_data(spark):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 7, (2000, 25)) * (rng.random((2000, 25)).argsort() < 6)
    entries = [
        (user, artist, weights[user, artist]) for user, artist in np.argwhere(weights)
    ]
    vectors = frame(spark, entries, "id long, feature long, weight long")
    neighbors = cosine_neighbors(vectors, 5).collect()

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    optimal_total = np.sort(unit_vectors @ unit_vectors.T)[:, -6:-1].sum()
    assert sum(row.similarity for row in neighbors) >= 0.9 * optimal_total
    assert len({row.neighbor for row in neighbors}) >= 1900


def test_artist_flow_rank_matches_dense_power_iteration(spark, awkward_folder):
    valid_listens = [
        row
        for row in read_table_rows(awkward_folder, "listens")
        if row["user_id"]
        and None not in (row["session_id"], row["item_in_session"], row["artist"])
    ]
    valid_listens.sort(
        key=itemgetter("user_id", "session_id", "item_in_session", "seq")
    )
    artists = sorted({row["artist"] for row in valid_listens})
    weights = np.zeros((len(artists), len(artists)))
    for _, session in itertools.groupby(
        valid_listens, itemgetter("user_id", "session_id")
    ):
        for source, target in itertools.pairwise(
            artists.index(row["artist"]) for row in session
        ):
            weights[source, target] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    ranks = np.full(len(artists), 1 / len(artists))
    for _ in range(20):
        ranks = 0.15 / len(artists) + 0.85 * (ranks / weights.sum(axis=1)) @ weights
    actual = dict(listening.artist_flow_rank(spark, awkward_folder).collect())
    assert actual == pytest.approx(dict(zip(artists, ranks)), abs=1e-12)
