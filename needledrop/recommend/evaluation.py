"""Backtesting and staleness checks for recommendations."""

from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from needledrop.functions.prices import prices_differ
from needledrop.functions.scoring import is_positive_action
from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import RankedItems
from needledrop.plans.workspace import materialize
from needledrop.recommend.picks import USER_KEYS, as_activity, current_picks


def split_by_arrival(
    events: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> tuple[DataFrame, DataFrame]:
    """Split events into training and holdout sets at `train_fraction` of the `seq` range."""
    min_seq, max_seq = events.agg(F.min("seq"), F.max("seq")).first()
    cutoff_seq = (
        0 if min_seq is None else min_seq + int((max_seq - min_seq) * train_fraction)
    )
    return events.filter(col("seq") <= cutoff_seq), events.filter(
        col("seq") > cutoff_seq
    )


def backtest(scored_events: DataFrame, ranked_tracks: RankedItems) -> DataFrame:
    """Recommend from the training events and check for plays or likes in the holdout events."""
    train, holdout = split_by_arrival(scored_events)
    picks = current_picks(as_activity(train), ranked_tracks).select(
        *USER_KEYS, "track_id", "artist_name"
    )
    picks = materialize(picks)
    is_positive = is_positive_action()
    outcomes = _group_events_by_pick(holdout, picks).agg(
        count("*").alias("later_rows"),
        bool_or(is_positive & col("same_track")).alias("track_hit"),
        bool_or(is_positive & col("same_artist")).alias("artist_hit"),
    )
    outcome_defaults = {"later_rows": 0, "track_hit": False, "artist_hit": False}
    return null_safe_join(picks, outcomes, USER_KEYS, "left").fillna(outcome_defaults)


def flag_stale_picks(
    stored_picks: DataFrame, scored_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Flag picks whose track was removed, repriced or seen, or whose artist is no longer liked."""
    feedback = _group_events_by_pick(scored_events, stored_picks).agg(
        bool_or("same_track").alias("seen"),
        F.sum(when(col("same_artist"), col("action_score"))).alias("artist_score"),
    )
    prices = catalog.selectExpr("track_id", "coalesce(unit_price, 0) AS price_now")
    in_catalog = col("price_now").isNotNull()
    return (
        null_safe_join(stored_picks, feedback, USER_KEYS, "left")
        .join(prices, "track_id", "left")
        .select(
            *USER_KEYS,
            "track_id",
            in_catalog.alias("in_catalog"),
            (in_catalog & prices_differ(col("unit_price"), col("price_now"))).alias(
                "repriced"
            ),
            coalesce("seen", lit(False)).alias("seen"),
            "artist_score",
        )
        .selectExpr(
            "*",
            "NOT in_catalog OR repriced OR seen OR nvl(artist_score, 1) <= 0 AS stale",
        )
    )


def _group_events_by_pick(events: DataFrame, picks: DataFrame) -> GroupedData:
    """Flag events that match the recommended track or artist, and group all events by user.

    Uses an inner join so that Spark can split partitions skewed by high-volume users.
    """
    pick_keys = picks.selectExpr(
        *USER_KEYS, "track_id AS picked_track", "artist_name AS picked_artist"
    )
    flagged_events = null_safe_join(events, pick_keys, USER_KEYS).selectExpr(
        "*",
        "track_id = picked_track AS same_track",
        "artist_name = picked_artist AS same_artist",
    )
    return flagged_events.groupBy(*USER_KEYS)
