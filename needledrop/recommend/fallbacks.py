"""Fallback recommendations for cold-start users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    lit,
    md5,
    pmod,
    sequence,
    xxhash64,
)

from needledrop.functions.prices import exact_revenue
from needledrop.functions.scoring import MIN_INTERACTIONS
from needledrop.operators.ranking import top_rows
from needledrop.operators.running import running_count, with_running_values
from needledrop.plans.workspace import materialize, materialize_with_metric

_DISPLAY_COLUMNS = [
    "track_id",
    "track_name",
    "artist_name",
    "album_title",
    "track_length_ms",
    "double(unit_price) AS unit_price",
]


def cold_start_picks(
    activity: DataFrame, catalog: DataFrame, min_events: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return the top unseen track by popularity times price for each user below `min_events`.

    These users have seen fewer than `min_events` tracks, so the result is always among the top
    `min_events` offers and the rest of the catalog doesn't need to be joined to the users.
    """
    offers = (
        activity.groupBy("track_id")
        .agg(F.sum("score").alias("popularity_score"))
        .filter("popularity_score > 0")
        .join(catalog.filter("unit_price IS NOT NULL"), "track_id")
        .withColumn(
            "revenue_score", exact_revenue(col("popularity_score"), col("unit_price"))
        )
        .select("track_id", "popularity_score", "revenue_score")
    )
    top_offers = materialize(
        top_rows(offers, [desc("revenue_score"), "track_id"], min_events)
    )
    unseen_ranks = array_except(sequence(lit(1), lit(min_events)), collect_set("place"))
    return (
        activity.join(broadcast(top_offers), "track_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("interaction_count"),
            array_min(unseen_ranks).alias("place"),
        )
        .filter(col("interaction_count") < min_events)
        .join(broadcast(top_offers), "place")
        .select("user_id", "interaction_count", *offers.columns)
    )


def random_picks(users: DataFrame, catalog: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one track uniformly per distinct `user_id`, deterministically for a given seed.

    Tracks are indexed in id order and each user is hashed to an index, so sampling takes one join.
    """
    tracks, track_count = materialize_with_metric(
        catalog.selectExpr(*_DISPLAY_COLUMNS), count("*")
    )
    indexed_tracks = with_running_values(tracks, [], ["track_id"], lot=running_count())
    track_index = pmod(xxhash64(lit(seed), "user_id"), lit(track_count or 1)) + 1
    assignments = (
        users.select("user_id").dropna().distinct().withColumn("lot", track_index)
    )
    return assignments.join(indexed_tracks, "lot").drop("lot")


def shuffled_playlist(catalog: DataFrame, length: int, seed: int = 0) -> DataFrame:
    """Sample `length` distinct tracks uniformly, ranked by `place` and deterministic per seed."""
    sort_key = md5(concat_ws(":", lit(seed), col("track_id")))
    return top_rows(catalog, [sort_key, "track_id"], length).selectExpr(
        "place", *_DISPLAY_COLUMNS
    )
