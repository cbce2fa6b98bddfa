"""Recommend the highest-priced unseen track of the top-scoring artist that has one.

Artists are ranked by the user's score, with ties broken by earliest interaction. They are joined by
name because events have no artist id. The functions here read user *activity* with the columns

    user_id, artist_name, track_id, events, score, position

Each row is a single event, or an aggregate of several with the position of the first. Positions
order a user's rows and can be of any sortable type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from needledrop.functions.scoring import MIN_INTERACTIONS
from needledrop.operators.joins import null_safe_join, semi_join
from needledrop.operators.ranking import RankedItems, top_per_group
from needledrop.operators.running import running_sum, with_running_values
from needledrop.plans.workspace import materialize

USER_KEYS = ["user_id"]
USER_ARTIST_KEYS = ["user_id", "artist_name"]


def as_activity(scored_events: DataFrame, position: Column | str = "seq") -> DataFrame:
    """Convert scored interactions to activity rows."""
    return scored_events.select(
        *USER_ARTIST_KEYS,
        "track_id",
        lit(1).cast("bigint").alias("events"),
        col("action_score").cast("bigint").alias("score"),
        (col(position) if isinstance(position, str) else position).alias("position"),
    )


def with_recent_boost(
    activity: DataFrame, recent_count: int = 5, factor: int = 3
) -> DataFrame:
    """Weight the scores of each user's latest events by `factor`, by appending adjustment rows."""
    recent_events = top_per_group(
        activity, USER_KEYS, [desc("position")], recent_count
    ).drop("place")
    adjustments = recent_events.withColumns(
        {"events": lit(0), "score": col("score") * (factor - 1)}
    )
    return activity.unionByName(adjustments)


def active_users(activity: DataFrame, min_events: int = MIN_INTERACTIONS) -> DataFrame:
    """Return `user_events` and `last_position` for users with at least `min_events` events."""
    return (
        activity.groupBy(*USER_KEYS)
        .agg(
            F.sum("events").alias("user_events"),
            F.max("position").alias("last_position"),
        )
        .filter(col("user_events") >= min_events)
    )


def rank_tracks_by_artist(
    catalog: DataFrame, unpriced_first: bool = True
) -> RankedItems:
    """Rank the tracks of each artist name in recommendation order."""
    tracks = materialize(_tracks_with_artist_name(catalog))
    return RankedItems.arrange(
        tracks, ["artist_name"], "track_id", _offer_order(unpriced_first)
    )


def priciest_tracks(catalog: DataFrame, unpriced_first: bool = True) -> DataFrame:
    """Return the top-ranked track for each artist name."""
    top_tracks = top_per_group(
        _tracks_with_artist_name(catalog),
        ["artist_name"],
        _offer_order(unpriced_first),
        1,
    )
    return top_tracks.select(
        "artist_name", "track_id", "track_name", "album_title", _display_price()
    )


def pick_columns() -> list[Column | str]:
    """Return the common recommendation columns; `score` is the user's score for the artist."""
    score = col("score").cast("double").alias("score")
    return [
        "track_id",
        "track_name",
        "artist_name",
        "album_title",
        _display_price(),
        score,
    ]


def current_picks(
    activity: DataFrame,
    ranked_tracks: RankedItems,
    count: int = 1,
    min_events: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Return each active user's top `count` tracks as of `last_position`, ranked by `place`."""
    candidates = ranked_tracks.first_unseen(
        materialize(_liked_artists(activity)), activity, count
    )
    top_tracks = top_per_group(
        candidates, USER_KEYS, [desc("score"), "first_met", "shelf_rank"], count
    )
    picks = null_safe_join(top_tracks, active_users(activity, min_events), USER_KEYS)
    return picks.select(*USER_KEYS, "place", "last_position", *pick_columns())


def latest_picks(
    activity: DataFrame, ranked_tracks: RankedItems, min_events: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return each user's latest pick and its `last_position`, as if recomputed after every event.

    An attempt with no candidates retains the previous pick. The final attempt succeeds for most
    users, so only the others' histories are scanned for the event that exhausted their candidates.
    """
    current = materialize(
        current_picks(activity, ranked_tracks, 1, min_events).drop("place")
    )
    unmatched_users = null_safe_join(
        active_users(activity, min_events),
        current.select(*USER_KEYS),
        USER_KEYS,
        "left_anti",
    )
    history = materialize(semi_join(activity, unmatched_users.select(*USER_KEYS)))
    if history.isEmpty():
        return current
    before_exhaustion = null_safe_join(
        history, _find_exhaustion_positions(history, ranked_tracks), USER_KEYS
    ).filter("position < ended")
    previous = current_picks(
        materialize(before_exhaustion), ranked_tracks, 1, min_events
    )
    return current.unionByName(previous.drop("place"))


def count_candidate_tracks(
    activity: DataFrame, catalog: DataFrame, min_events: int = MIN_INTERACTIONS
) -> DataFrame:
    """Count total and unseen catalog tracks per active user and liked artist."""
    tracks = _tracks_with_artist_name(catalog).select("track_id", "artist_name")
    catalog_counts = tracks.groupBy("artist_name").agg(F.count("*").alias("stocked"))
    seen_counts = (
        activity.select(*USER_KEYS, "track_id")
        .distinct()
        .join(tracks, "track_id")
        .groupBy(*USER_ARTIST_KEYS)
        .agg(F.count("*").alias("seen"))
    )
    liked_artists = null_safe_join(
        _liked_artists(activity),
        active_users(activity, min_events),
        USER_KEYS,
        "left_semi",
    )
    liked_artists = null_safe_join(liked_artists, seen_counts, USER_ARTIST_KEYS, "left")
    return null_safe_join(
        liked_artists, catalog_counts, ["artist_name"], "left"
    ).selectExpr(
        *USER_ARTIST_KEYS,
        "score AS artist_score",
        "coalesce(stocked, 0) AS catalog_tracks",
        "coalesce(stocked, 0) - coalesce(seen, 0) AS unseen_tracks",
    )


def _liked_artists(activity: DataFrame) -> DataFrame:
    return (
        activity.groupBy(*USER_ARTIST_KEYS)
        .agg(F.sum("score").alias("score"), F.min("position").alias("first_met"))
        .filter(col("score") > 0)
    )


def _find_exhaustion_positions(
    activity: DataFrame, ranked_tracks: RankedItems
) -> DataFrame:
    """For users with no remaining candidates, find the position at which they last ran out.

    An artist stops yielding candidates when its score drops to 0 or less, or all tracks are seen.
    """
    first_seen = activity.groupBy(*USER_KEYS, "track_id").agg(
        F.min("position").alias("position")
    )
    seen_counts = (
        ranked_tracks.locate(first_seen)
        .groupBy(*USER_ARTIST_KEYS)
        .agg(F.count("*").alias("seen"), F.max("position").alias("used_up"))
    )
    exhausted_artists = null_safe_join(
        seen_counts, ranked_tracks.sizes(), ["artist_name"]
    ).filter("seen = shelf_size")

    running_scores = with_running_values(
        activity, USER_ARTIST_KEYS, ["position"], so_far=running_sum("score")
    )
    before_exhaustion = null_safe_join(
        running_scores, exhausted_artists, USER_ARTIST_KEYS, "left"
    ).filter("artist_name IS NOT NULL AND (used_up IS NULL OR position < used_up)")
    # If the final score is positive, the artist ran out of unseen tracks. Otherwise, the last event
    # with a positive prior score is the one that dropped it to 0 or less.
    end_position_expr = "if(sum(score) > 0, max(used_up), max(position) FILTER (WHERE so_far - score > 0))"
    return (
        before_exhaustion.groupBy(*USER_ARTIST_KEYS)
        .agg(expr(end_position_expr).alias("ended"))
        .join(ranked_tracks.items.filter("shelf_rank = 1"), "artist_name", "left_semi")
        .groupBy(*USER_KEYS)
        .agg(F.max("ended").alias("ended"))
    )


def _tracks_with_artist_name(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("artist_name").isNotNull()).select(
        "artist_name", "track_id", "track_name", "album_title", "unit_price"
    )


def _offer_order(unpriced_first: bool) -> list[Column]:
    price = col("unit_price")
    return [
        price.isNotNull() if unpriced_first else price.isNull(),
        -price,
        col("track_id"),
    ]


def _display_price() -> Column:
    return coalesce(col("unit_price").cast("double"), lit(0.0)).alias("unit_price")
