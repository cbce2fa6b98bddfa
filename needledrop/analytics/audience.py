"""Audience size and listening activity metrics."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    pmod,
    xxhash64,
)

from needledrop.functions.scoring import has_user_id
from needledrop.functions.times import is_valid_epoch, utc_date
from needledrop.operators.running import running_count, with_running_values
from needledrop.sources.events import decode_listens

# An HLL sketch with 2^13 registers uses at most 8 KB and has a standard error of about 1.2%.
_SKETCH_BITS = 13
_SKETCH_SHARDS = 32


def count_plays_per_user(records: DataFrame) -> DataFrame:
    """Count `songplays` per `user_id`, dropping listen records that are not JSON objects."""
    listens = decode_listens(records, "userId", on_bad="drop")
    return listens.groupBy("user_id").agg(count("*").alias("songplays"))


def with_running_play_count(listens: DataFrame, key: str) -> DataFrame:
    """Return each event with a running `songplays` count per key; null keys form one group."""
    return with_running_values(
        listens.select("seq", key), [key], ["seq"], songplays=running_count()
    )


def compute_daily_audience(listens: DataFrame) -> DataFrame:
    """Count events and active, paid, new and returning users per UTC date."""
    user_days = (
        _with_event_date(listens)
        .groupBy("user_id", "event_date")
        .agg(count("*").alias("events"), bool_or(col("level") == "paid").alias("paid"))
    )
    # Each window partition holds one row per day, regardless of the user's event count.
    previous_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_away = col("days_away")
    is_signed_in = has_user_id()
    return (
        user_days.withColumn("days_away", datediff("event_date", previous_date))
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("event_count"),
            count_if(is_signed_in).alias("active_users"),
            count_if(is_signed_in & col("paid")).alias("paid_users"),
            count_if(is_signed_in & days_away.isNull()).alias("new_users"),
            count_if(is_signed_in & (days_away == 1)).alias("returning_users"),
        )
    )


def build_listener_sketches(listens: DataFrame, *keys: str) -> DataFrame:
    """Aggregate signed-in events per key into a count and a mergeable HLL sketch of users."""
    return (
        listens.filter(has_user_id())
        .groupBy(*keys)
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def build_day_location_sketches(listens: DataFrame) -> DataFrame:
    """Build sketches per date and location, so audience rollups don't need the raw events."""
    return build_listener_sketches(_with_event_date(listens), "event_date", "location")


def roll_up_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day and location, per day, per location and overall."""
    grain = expr(
        "array('day_location', 'day', 'location', 'total')[int(grouping_id())]"
    )
    return (
        sketches.cube("event_date", "location")
        .agg(
            grain.alias("grain"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
        .select("grain", "event_date", "location", "event_count", "listeners")
    )


def find_heavy_hitter_tracks(
    listens: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find tracks with at least `min_share` of all plays, in a single pass with bounded memory.

    The error in `estimated_plays` is less than `tolerance` times total plays, and no track below
    `min_share - tolerance` is reported. Tracks are hash-sharded across a fixed number of
    frequent-item sketches, so merging partial sketches doesn't bottleneck on a single task.
    """
    cutoff = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    # A sketch tracking n items has an error of at most 3.5 / n times its row count.
    max_items_tracked = max(math.ceil(8 / tolerance), top_k)
    shards = (
        listens.filter(col("track_id").isNotNull())
        .groupBy(pmod(xxhash64("track_id"), lit(_SKETCH_SHARDS)))
        .agg(
            count("*").alias("plays"),
            expr(f"approx_top_k(track_id, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    return (
        shards.agg(
            F.sum("plays").alias("plays"), flatten(collect_list("top")).alias("top")
        )
        .select("plays", inline("top"))
        .filter(col("count") >= col("plays") * cutoff)
        .selectExpr("item AS track_id", "count AS estimated_plays")
    )


def _with_event_date(listens: DataFrame) -> DataFrame:
    ts = col("ts")
    return listens.filter(is_valid_epoch(ts)).withColumn("event_date", utc_date(ts))
