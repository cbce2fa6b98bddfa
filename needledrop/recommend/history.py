"""Replay the streaming job's recommendations from archived events, without a per-user loop.

An artist's offer to a user (a score and the first unseen track) changes only when the user rates
the artist or sees that track. Each offer is therefore valid for an interval of the user's event
numbers, and the recommendation at an event is the best offer whose interval covers it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
)

from needledrop.functions.scoring import MIN_INTERACTIONS
from needledrop.operators.intervals import min_over_covering_intervals, open_ended_stop
from needledrop.operators.ranking import RankedItems
from needledrop.operators.running import (
    next_value,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_values,
)
from needledrop.plans.workspace import materialize, materialize_with_count
from needledrop.recommend.picks import USER_KEYS, active_users, pick_columns

# Intermediate steps use a numeric surrogate key, which is cheaper to shuffle than a string user id.
_USER_NUMBER_KEYS = ["user_number"]
_USER_NUMBER_ARTIST_KEYS = [*_USER_NUMBER_KEYS, "artist_name"]


def pick_history(
    activity: DataFrame, ranked_tracks: RankedItems, min_events: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return one row per event that yields a pick, with its `position` and `event_number`.

    Each row of `activity` must be a single event.
    """
    events = materialize(_number_events(activity, min_events))
    event_columns = ["position", *USER_KEYS, "event_number"]
    attempts = events.filter(col("event_number") >= min_events).select(
        *_USER_NUMBER_KEYS, *event_columns
    )
    offers = _build_offer_intervals(events, ranked_tracks).withColumn(
        "start", greatest("start", lit(min_events))
    )
    picks = min_over_covering_intervals(
        attempts, offers, _USER_NUMBER_KEYS, "event_number", "offer"
    )
    return (
        picks.selectExpr(
            *event_columns, "offer.track_id", "-offer.negated_score AS score"
        )
        .join(ranked_tracks.items, "track_id")
        .select(*event_columns, *pick_columns())
    )


def _number_events(activity: DataFrame, min_events: int) -> DataFrame:
    """Return active users' events with `event_number`, `user_number` and `horizon`.

    `horizon` is an exclusive upper bound on the user's event numbers. Each user's metadata row
    sorts before their events, so its values are forward-filled in the shuffle that numbers them.
    """
    users = active_users(activity, min_events).select(
        *USER_KEYS,
        monotonically_increasing_id().alias("serial"),
        open_ended_stop(col("user_events")).alias("stop"),
    )
    numbered = with_running_values(
        activity.unionByName(materialize(users), allowMissingColumns=True),
        USER_KEYS,
        [isnull("serial"), "position"],
        place=running_count(),
        user_number=running_max("serial"),
        horizon=running_max("stop"),
    )
    output_columns = [
        *USER_KEYS,
        *_USER_NUMBER_ARTIST_KEYS,
        "horizon",
        "track_id",
        "score",
        "position",
    ]
    events = numbered.filter("serial IS NULL AND user_number IS NOT NULL")
    return events.selectExpr(*output_columns, "place - 1 AS event_number")


def _build_offer_intervals(events: DataFrame, ranked_tracks: RankedItems) -> DataFrame:
    """Return each artist's `offer` for event numbers [`start`, `stop`); the best sorts first."""
    key_columns = ["horizon", *_USER_NUMBER_ARTIST_KEYS]
    score_changes = events.filter("artist_name IS NOT NULL").selectExpr(
        *key_columns,
        "event_number AS start",
        "score",
        "event_number AS met",
        "1L AS next_rank",
    )
    rank_changes = _seen_rank_progress(events, ranked_tracks).selectExpr(
        *key_columns,
        "reached AS start",
        "0L AS score",
        "NULL AS met",
        "shelf_rank + 1 AS next_rank",
    )
    changes, change_count = materialize_with_count(
        score_changes.unionByName(rank_changes)
    )
    states = with_running_values(
        changes,
        _USER_NUMBER_ARTIST_KEYS,
        ["start", "next_rank"],
        change_count,
        artist_score=running_sum("score"),
        first_met=running_min("met"),
        shelf_rank=running_max("next_rank"),
        next_change=next_value("start"),
    )
    return ranked_tracks.fetch(states.filter("artist_score > 0")).select(
        *_USER_NUMBER_KEYS,
        "start",
        coalesce("next_change", "horizon").alias("stop"),
        expr("struct(-artist_score AS negated_score, first_met, track_id)").alias(
            "offer"
        ),
    )


def _seen_rank_progress(events: DataFrame, ranked_tracks: RankedItems) -> DataFrame:
    """Find the event number (`reached`) by which a user had seen every track up to `shelf_rank`."""
    first_seen = events.groupBy("horizon", *_USER_NUMBER_KEYS, "track_id").agg(
        F.min("event_number").alias("seen_at")
    )
    # A user's contiguous prefix of seen ranks can't be longer than their event count.
    reachable = (
        ranked_tracks.locate(first_seen).filter("shelf_rank < horizon").drop("track_id")
    )
    seen_ranks, row_count = materialize_with_count(reachable)
    prefixes = with_running_values(
        seen_ranks,
        _USER_NUMBER_ARTIST_KEYS,
        ["shelf_rank"],
        row_count,
        seen_tracks=running_count(),
        reached=running_max("seen_at"),
    )
    return prefixes.filter("seen_tracks = shelf_rank")
