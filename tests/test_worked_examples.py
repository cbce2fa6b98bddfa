"""Query tests on small tables with hand-computed expected results."""

import datetime
from decimal import Decimal

import pytest

from needledrop import schemas
from needledrop.queries import listening, recommendations
from tests.support import NOON, append_parquet_file, to_multiset, make_topic_record

SECONDS_PER_DAY = 86_400
ARTISTS = {1: "Ash", 2: "Ash", 3: "Ash", 4: "Birch", 5: "Birch"}
CATALOG = {
    "artists": [(1, "Ash"), (2, "Birch")],
    "albums": [(10, "First", 1), (11, "Second", 1), (20, "Only", 2)],
    "tracks": [
        (1, "One", 10, 1, Decimal("1.00"), "rock"),
        (2, "Two", 10, 1, Decimal("1.00"), "rock"),
        (3, "Three", 11, 1, Decimal("2.50"), None),
        (4, "Four", 20, 1, Decimal("0.50"), "jazz"),
        (5, "Five", 20, 1, Decimal("1.50"), "jazz"),
    ],
}
# Ann plays Ash six times and then Birch four times. The other users have one event each.
HISTORY = [("ann", "play", 1)] * 6 + [("ann", "play", 4)] * 4
HISTORY += [("bo", "like", 1), ("cy", "skip", 5)]


@pytest.fixture
def tables(tmp_path):
    def write_tables(history=HISTORY, **extra_tables) -> str:
        interactions = [
            {"seq": seq, "user_id": user_id, "action_type": action}
            | {"track_id": track_id, "artist_name": ARTISTS[track_id]}
            for seq, (user_id, action, track_id) in enumerate(history)
        ]
        for table_name, rows in (
            CATALOG | {"interactions": interactions} | extra_tables
        ).items():
            append_parquet_file(
                tmp_path / f"{table_name}.parquet", rows, schemas.TABLES[table_name]
            )
        return str(tmp_path)

    return write_tables


def test_recent_actions_outweigh_older_ones(spark, tables):
    # Ash scores 5 + 1 * 3 and Birch scores 4 * 3.
    recommendations_df = recommendations.recommend_recent(spark, tables())
    assert to_multiset(recommendations_df) == to_multiset(
        [("ann", 5, "Five", "Birch", "Only", 1.5, 12.0)]
    )


def test_blended_score_sums_artist_album_and_genre_scores(spark, tables):
    # Score times price: track 2 is 18 * 1.00, track 3 is 6 * 2.50, and track 5 ties track 2 at 12 * 1.50.
    recommendations_df = recommendations.recommend_blended(spark, tables())
    assert to_multiset(recommendations_df) == to_multiset(
        [("ann", 2, 18, Decimal("1.00"), Decimal("18.00"))]
    )


def test_cold_start_recommends_highest_revenue_unseen_track(spark, tables):
    recommendations_df = recommendations.recommend_cold_start(spark, tables())
    assert to_multiset(recommendations_df) == to_multiset(
        [("bo", 1, 4, 4, Decimal("2.00")), ("cy", 1, 1, 9, Decimal("9.00"))]
    )


def test_backtest_counts_only_holdout_plays_and_likes(spark, tables):
    # Events 0 to 12 form the training set; events 13 to 15 are the holdout set.
    extra_events = [
        ("bo", "play", 2),
        ("ann", "skip", 3),
        ("ann", "like", 2),
        ("bo", "play", 3),
    ]
    backtest_df = recommendations.recommendation_backtest(
        spark, tables(HISTORY + extra_events)
    )
    assert to_multiset(backtest_df) == to_multiset([("ann", 3, "Ash", 2, False, True)])


def test_staleness_report_flags_each_stale_condition(spark, tables):
    expected = {
        ("ann", 1, 1.0): (True, False, True, 6, True),
        ("bo", 2, 1.004): (True, False, False, 3, False),
        ("cy", 4, 0.5): (True, False, False, -1, True),
        ("di", 3, 2.49): (True, True, False, None, True),
        ("ed", 9, 1.0): (False, False, False, None, True),
    }
    saved_rows = [
        {
            "user_id": user_id,
            "track_id": track_id,
            "unit_price": price,
            "artist_name": ARTISTS.get(track_id),
        }
        for user_id, track_id, price in expected
    ]
    report_df = recommendations.recommendation_staleness(
        spark, tables(saved_recommendations=saved_rows)
    )
    assert to_multiset(report_df) == to_multiset(
        (*key[:2], *flags) for key, flags in expected.items()
    )


def listens(*events: tuple) -> list[dict]:
    return [
        dict(zip(["seq", "user_id", "ts", "level"], (seq, *row)))
        for seq, row in enumerate(events)
    ]


def test_new_and_returning_listeners_by_day(spark, tables):
    first_day_events = [
        ("a", 0, "free"),
        ("a", SECONDS_PER_DAY - 1, "paid"),
        ("b", 5, "free"),
        ("", 5, "paid"),
    ]
    other_events = [
        ("a", SECONDS_PER_DAY, "free"),
        ("c", SECONDS_PER_DAY, None),
        ("b", 3 * SECONDS_PER_DAY, "paid"),
        ("d", -1, "paid"),
    ]
    audience_df = listening.daily_audience(
        spark, tables(listens=listens(*other_events, *first_day_events))
    )
    expected = {1: (4, 2, 1, 2, 0), 2: (2, 2, 0, 1, 1), 4: (1, 1, 1, 0, 0)}
    assert to_multiset(audience_df) == to_multiset(
        (datetime.date(1970, 1, day), *row) for day, row in expected.items()
    )


def test_late_event_splits_subscription_period(spark, tables):
    events = [("a", 1, "free"), ("a", 2, "Paid"), ("a", 5, "free"), ("a", 9, "free")]
    events += [("a", 5, "paid"), ("a", 5, "free")]
    periods_df = listening.subscription_history(spark, tables(listens=listens(*events)))
    expected = [(1, "free", 1, 5, 2), (2, "paid", 5, 5, 1), (3, "free", 5, None, 2)]
    assert to_multiset(periods_df) == to_multiset(("a", *period) for period in expected)


def test_spike_alert_requires_full_baseline_and_three_times_mean(spark, tables):
    counts_by_minute = {0: 55, 29: 5, 30: 6, 31: 4, 70: 5}
    minutes = [
        minute for minute, count in counts_by_minute.items() for _ in range(count)
    ]
    topic_records = [
        make_topic_record(None, offset, at=60 * minute + 59)
        for offset, minute in enumerate(minutes)
    ]
    alerts_df = listening.traffic_spike_alerts(
        spark, tables(listen_records=topic_records)
    )
    expected = [
        (0, 0, False),
        (29, 55, False),
        (30, 60, True),
        (31, 11, False),
        (70, 0, True),
    ]
    assert to_multiset(alerts_df) == to_multiset(
        (
            NOON + datetime.timedelta(minutes=minute),
            counts_by_minute[minute],
            baseline_total / 30,
            is_spike,
        )
        for minute, baseline_total, is_spike in expected
    )
