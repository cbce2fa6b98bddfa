"""Tests for the price, timestamp and scoring functions."""

import datetime
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, unix_seconds

from needledrop.functions.prices import (
    price_sums,
    price_text,
    prices_differ,
    weighted_price,
    with_mean_price,
)
from needledrop.functions.scoring import with_scores
from needledrop.functions.times import event_time, iso_utc, utc_date
from tests.support import frame


def evaluate_expression(spark, rows, schema, expression) -> list:
    return [
        value for (value,) in frame(spark, rows, schema).select(expression).collect()
    ]


def exact_mean(prices) -> float | None:
    finite_prices = [
        price for price in prices if price is not None and math.isfinite(price)
    ]
    exact_prices = [Fraction(repr(price)) for price in finite_prices]
    if not exact_prices:
        return None
    mean = sum(exact_prices) / len(exact_prices)
    return math.copysign(math.floor(abs(mean) * 100 + Fraction(1, 2)) / 100, mean)


def test_mean_price_rounds_the_exact_mean_half_up(spark):
    rng = random.Random(2)
    choices = [
        0.99,
        1.0,
        1.005,
        -0.015,
        0.49499999999999994,
        0.1 + 0.2,
        None,
        math.nan,
        -math.inf,
    ]
    groups = [rng.choices(choices, k=rng.randrange(1, 7)) for _ in range(2000)]
    groups += [[1e300, 1e300], [1e19] * 3, [9e19] * 4, [123456789012.345]]
    groups += [
        [10000000424.85, 10000000177.46],
        [-1e13 - 0.25, 0.02],
        [1e20, -1e20, 0.05],
    ]
    rows = [(group, price) for group, prices in enumerate(groups) for price in prices]
    sums = frame(spark, rows, "g int, p double").groupBy("g").agg(*price_sums(col("p")))
    assert dict(with_mean_price(sums).collect()) == dict(
        enumerate(map(exact_mean, groups))
    )


def test_weighted_price_avoids_floating_point_error(spark):
    rows = [(3, 0.1), (1, 0.3), (2, None), (2, 1e300)]
    revenue = weighted_price(col("n"), col("p"))
    assert evaluate_expression(spark, rows, "n long, p double", revenue) == [
        0.3,
        0.3,
        None,
        2e300,
    ]


def test_prices_differ_uses_half_cent_threshold(spark):
    same = [(0.99, 0.9949), (None, None), (1e30, 1e30)]
    different = [
        (1.29, 1.295),
        (0.99, 0.985),
        (None, 0.0),
        (math.nan, 0.99),
        (1e30, 0.99),
    ]
    predicate = prices_differ(col("a"), col("b"))
    actual = evaluate_expression(
        spark, same + different, "a double, b double", predicate
    )
    assert actual == [False] * len(same) + [True] * len(different)


def test_price_text_formats_dollars_and_cents(spark):
    cases = {0.0: "$0.00", 1.005: "$1.01", 12345678.5: "$12345678.50", None: "N/A"}
    assert evaluate_expression(
        spark, zip(cases), "p double", price_text(col("p"))
    ) == list(cases.values())


@pytest.mark.parametrize(("unit", "ticks"), [("seconds", 1), ("milliseconds", 1000)])
def test_event_time_is_null_for_out_of_range_timestamps(spark, unit, ticks):
    seconds = [-1, 0, 4_102_444_799, 4_102_444_800]
    rows = [(second * ticks,) for second in seconds] + [(2**63 - 1,)]
    converted = unix_seconds(event_time(col("ts"), unit))
    assert evaluate_expression(spark, rows, "ts long", converted) == [
        None,
        0,
        4_102_444_799,
        None,
        None,
    ]


def test_dates_and_timestamps_use_utc_regardless_of_session_time_zone(spark):
    late_evening = datetime.datetime(2025, 1, 31, 23, 5, 9, tzinfo=datetime.UTC)
    timestamps = evaluate_expression(
        spark, [(late_evening,), (None,)], "t timestamp", iso_utc(col("t"))
    )
    assert timestamps == ["2025-01-31T23:05:09.000000+00:00", None]
    dates = evaluate_expression(
        spark, [(int(late_evening.timestamp()),)], "ts long", utc_date(col("ts"))
    )
    assert dates == [late_evening.date()]


def test_scores_require_exact_action_match_and_can_be_overridden(spark):
    actions = ["like", "play", "skip", "dislike", "LIKE", "like ", None]
    events = frame(spark, zip(actions), "action_type string")
    assert [row.action_score for row in with_scores(events).collect()] == [
        3,
        1,
        -1,
        -3,
        0,
        0,
        0,
    ]
    custom_scores_df = with_scores(events, {"LIKE": 9})
    assert [row.action_score for row in custom_scores_df.collect()] == [
        0,
        0,
        0,
        0,
        9,
        0,
        0,
    ]
