"""Materialized views of listening activity: sessions, charts, audiences and traffic.

Each job maintains a simple aggregate that is independent of arrival order, and derives the final
view from the stored aggregate, which is far smaller than the raw events.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    timestamp_micros,
    unix_micros,
)

from needledrop.analytics.audience import build_listener_sketches
from needledrop.functions.scoring import has_user_id
from needledrop.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    floor_to,
    is_valid_epoch,
)
from needledrop.operators.ranking import top_per_group
from needledrop.sinks.views import presenter
from needledrop.streaming.jobs import JobSettings, StreamJob, start_materialized_view

_HOUR_SECONDS = 3600
_MINUTE_MICROS = 60 * MICROS_PER_SECOND


def start_sessions(
    listens: DataFrame, settings: JobSettings, gap_seconds: int = 1800
) -> StreamJob:
    """Sessionize each user's events, splitting on inactivity longer than `gap_seconds`.

    Events are aggregated per user into time buckets of `gap_seconds`, so a bucket never spans two
    sessions. A late event updates only its bucket, which may merge two sessions on the next read.
    """
    ts = col("ts")
    buckets = (
        listens.filter(has_user_id() & is_valid_epoch(ts))
        .groupBy("user_id", floor_to(ts, gap_seconds).alias("slot"))
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.count("*").alias("event_count"),
            F.count("track_id").alias("track_events"),
        )
    )
    transform = partial(sessions, gap_seconds=gap_seconds)
    return start_materialized_view(
        "listening_sessions", buckets, ["user_id", "slot"], settings, transform
    )


@presenter
def sessions(stored: DataFrame, gap_seconds: int) -> DataFrame:
    # Each window partition has at most one row per time bucket, however active the user is.
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_seconds = col("first_ts") - lag("last_ts").over(user_window)
    return (
        stored.withColumn("opens", idle_seconds > gap_seconds)
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("event_count").alias("event_count"),
            F.sum("track_events").alias("track_events"),
        )
        .drop("session")
    )


def start_hourly_chart(
    listens: DataFrame, settings: JobSettings, size: int = 10
) -> StreamJob:
    """Rank each hour's most played artists, including their play counts for the previous hour."""
    plays = (
        listens.filter(is_valid_epoch(col("ts")) & col("artist").isNotNull())
        .groupBy(floor_to(col("ts"), _HOUR_SECONDS).alias("hour"), "artist")
        .agg(F.count("*").alias("songplays"))
    )
    transform = partial(chart, size=size)
    return start_materialized_view(
        "hourly_chart", plays, ["hour", "artist"], settings, transform
    )


@presenter
def chart(stored: DataFrame, size: int) -> DataFrame:
    top_artists = top_per_group(stored, ["hour"], [desc("songplays"), "artist"], size)
    prev_hour = stored.selectExpr(
        f"hour + {_HOUR_SECONDS} AS hour", "artist", "songplays AS plays_before"
    )
    return top_artists.join(prev_hour, ["hour", "artist"], "left").selectExpr(
        "timestamp_seconds(hour) AS hour_start",
        "place",
        "artist",
        "songplays",
        "coalesce(plays_before, 0) AS previous_plays",
    )


def start_artist_listeners(listens: DataFrame, settings: JobSettings) -> StreamJob:
    """Count each artist's plays and estimate distinct listeners with a fixed-size HLL sketch."""
    sketches = build_listener_sketches(
        listens.filter(col("artist").isNotNull()), "artist"
    )
    estimates = sketches.selectExpr(
        "artist", "event_count AS songplays", "hll_sketch_estimate(sketch) AS listeners"
    )
    return start_materialized_view("artist_listeners", estimates, ["artist"], settings)


def start_spike_alerts(
    records: DataFrame,
    settings: JobSettings,
    baseline_minutes: int = 30,
    factor: int = 3,
    min_records: int = 5,
) -> StreamJob:
    """Count records per minute, flagging a `spike` at `factor` times the trailing mean or more.

    No minute is flagged until a full baseline window has been observed.
    """
    minute = floor_div(unix_micros("broker_time"), _MINUTE_MICROS)
    minute_counts = records.groupBy(minute.alias("minute")).agg(
        F.count("*").alias("record_count")
    )
    transform = partial(
        alerts,
        baseline_minutes=baseline_minutes,
        factor=factor,
        min_records=min_records,
    )
    return start_materialized_view(
        "traffic_alerts", minute_counts, ["minute"], settings, transform
    )


@presenter
def alerts(
    stored: DataFrame, baseline_minutes: int, factor: int, min_records: int
) -> DataFrame:
    # Explode each minute into the baselines it contributes to, avoiding an unpartitioned window.
    next_minutes = (
        f"explode(sequence(minute + 1, minute + {baseline_minutes})) AS minute"
    )
    trailing_totals = stored.selectExpr(next_minutes, "record_count").groupBy("minute")
    trailing_totals = trailing_totals.agg(F.sum("record_count").alias("recent"))
    count = col("record_count")
    is_spike = (
        (count >= min_records)
        & (count * baseline_minutes >= factor * col("recent"))
        & (col("minute") >= stored.agg(F.min("minute")).scalar() + baseline_minutes)
    )
    return (
        stored.join(trailing_totals, "minute", "left")
        .fillna({"recent": 0})
        .select(
            timestamp_micros(col("minute") * _MINUTE_MICROS).alias("minute_start"),
            count,
            (col("recent") / baseline_minutes).alias("baseline"),
            is_spike.alias("spike"),
        )
    )
