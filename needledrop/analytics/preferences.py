"""User preference and track revenue metrics computed from scored interactions.

Totals are additive aggregates, so they work in both batch and streaming and can be re-aggregated.
Means and thresholds are applied separately because a stream must keep state for every group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    try_divide,
)

from needledrop.functions.prices import (
    exact_revenue,
    price_sums,
    weighted_price,
    with_mean_price,
)
from needledrop.functions.scoring import MIN_INTERACTIONS, has_user_id
from needledrop.operators.ranking import top_rows
from needledrop.operators.running import running_count, running_sum, with_running_values
from needledrop.plans.workspace import materialize

TRACK_KEYS = ("track_id", "track_name", "artist_name", "album_title")


def user_totals(scored: DataFrame) -> DataFrame:
    """Aggregate the interaction count and total score per user."""
    return scored.groupBy("user_id").agg(
        count("*").alias("interaction_count"),
        F.sum("action_score").alias("total_preference_score"),
    )


def aggregate_preferences(scored: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Aggregate `<prefix>_interactions`, `<prefix>_score` and price sums by user and `keys`."""
    return scored.groupBy("user_id", *keys).agg(
        count("*").alias(f"{prefix}_interactions"),
        F.sum("action_score").alias(f"{prefix}_score"),
        *price_sums(col("unit_price")),
    )


def track_totals(scored: DataFrame) -> DataFrame:
    """Aggregate interaction count, score and price sums by the track metadata in the events."""
    return scored.groupBy(*TRACK_KEYS).agg(
        count("*").alias("total_interactions"),
        F.sum("action_score").alias("popularity_score"),
        *price_sums(col("unit_price")),
    )


def filter_active_users(
    totals: DataFrame, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Keep users with enough interactions to receive recommendations."""
    return totals.filter(col("interaction_count") >= min_interactions)


def filter_liked(totals: DataFrame, prefix: str) -> DataFrame:
    """Keep preference totals with a positive score and add `avg_price`."""
    return with_mean_price(totals.filter(col(f"{prefix}_score") > 0))


def filter_popular_tracks(totals: DataFrame) -> DataFrame:
    """Keep track totals with a positive score and add `avg_price` and `revenue_score`.

    `revenue_score` (score times `avg_price`) ranks earning potential; it is not actual revenue.
    """
    popularity = col("popularity_score")
    popular_tracks = with_mean_price(totals.filter(popularity > 0))
    return popular_tracks.withColumn(
        "revenue_score", weighted_price(popularity, col("avg_price"))
    )


def get_liked_artists(scored: DataFrame) -> DataFrame:
    """Return each user's positively scored artists, grouped by the artist name in the events."""
    return filter_liked(
        aggregate_preferences(scored, "artist", "artist_name"), "artist"
    )


def get_liked_albums(scored: DataFrame) -> DataFrame:
    """Return each user's liked albums, keyed by artist and title since titles are not unique."""
    return filter_liked(
        aggregate_preferences(scored, "album", "artist_name", "album_title"), "album"
    )


def get_liked_genres(scored: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each user's liked genres.

    Events have no genre, so it is joined from the catalog; unmatched tracks get a null genre.
    """
    with_genre = scored.join(tracks.select("track_id", "genre"), "track_id", "left")
    return filter_liked(aggregate_preferences(with_genre, "genre", "genre"), "genre")


def rank_liked_artists(scored: DataFrame) -> DataFrame:
    """Rank each user's liked artists for recommendation: by score, then by first interaction."""
    liked_artists = (
        scored.groupBy("user_id", "artist_name")
        .agg(
            F.sum("action_score").alias("artist_score"), F.min("seq").alias("first_seq")
        )
        .filter(col("artist_score") > 0)
    )
    order_by = [-col("artist_score"), "first_seq"]
    return with_running_values(
        materialize(liked_artists), ["user_id"], order_by, artist_rank=running_count()
    )


def with_running_artist_score(scored: DataFrame) -> DataFrame:
    """Return each interaction with the running score for its user and artist."""
    events = scored.select("seq", "user_id", "artist_name", "action_score")
    partition_keys = ["user_id", "artist_name"]
    return with_running_values(
        events, partition_keys, ["seq"], running_score=running_sum("action_score")
    )


def revenue_order() -> list[Column]:
    """Return the sort order: revenue score descending, then track keys, with nulls last."""
    return [desc_nulls_last("revenue_score"), *map(asc_nulls_last, TRACK_KEYS)]


def build_leaderboard(totals: DataFrame, size: int = 20) -> DataFrame:
    """Return the top `size` tracks by revenue score, with their rank in `place`."""
    top_tracks = top_rows(filter_popular_tracks(totals), revenue_order(), size)
    return top_tracks.select("place", *TRACK_KEYS, "popularity_score", "revenue_score")


def roll_up_revenue(scored: DataFrame, playable_tracks: DataFrame) -> DataFrame:
    """Roll up popularity and revenue scores at catalog prices by album, by artist and overall."""
    per_track = scored.groupBy("track_id").agg(
        count("*").alias("events"), F.sum("action_score").alias("score")
    )
    revenue = exact_revenue(col("score"), coalesce("unit_price", lit(0)))
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'album' WHEN 1 THEN 'artist' ELSE 'total' END"
    )
    measures = {
        "total_interactions": F.sum("events"),
        "popularity_score": F.sum("score"),
        "revenue_score": F.sum(revenue).cast("decimal(30,2)"),
    }
    return (
        per_track.join(playable_tracks, "track_id")
        .rollup("artist_id", "album_id")
        .agg(
            grain.alias("grain"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .select("grain", "artist_id", "album_id", *measures)
    )


def compute_action_rates(interactions: DataFrame) -> DataFrame:
    """Compute counts by action type, distinct users and the approval rate for each track."""
    action_types = {
        "plays": "play",
        "likes": "like",
        "skips": "skip",
        "dislikes": "dislike",
    }
    per_user = (
        interactions.filter(col("track_id").isNotNull())
        .groupBy("track_id", "user_id")
        .agg(
            count("*").alias("events"),
            *[
                count_if(col("action_type") == action).alias(name)
                for name, action in action_types.items()
            ],
        )
    )
    per_track = per_user.groupBy("track_id").agg(
        *[F.sum(name).alias(name) for name in ("events", *action_types)],
        count_if(has_user_id()).alias("distinct_users"),
    )
    known_action_count = expr(" + ".join(action_types))
    return per_track.select(
        "track_id",
        *action_types,
        (col("events") - known_action_count).alias("other_actions"),
        "distinct_users",
        try_divide(col("plays") + col("likes"), known_action_count).alias(
            "approval_rate"
        ),
    )
