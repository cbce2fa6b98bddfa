"""Event counts per subscription level in event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window

from needledrop.functions.times import event_time
from needledrop.streaming.jobs import JobSettings, StreamJob, start_materialized_view

WINDOW_LENGTH = "1 minute"
WATERMARK_DELAY = "2 minutes"


def level_counts(
    listens: DataFrame,
    length: str = WINDOW_LENGTH,
    slide: str | None = None,
    watermark: str | None = None,
    unit: str = "seconds",
) -> DataFrame:
    """Count events per `level` and event-time window in a batch or streaming DataFrame.

    `ts` is an epoch time in `unit`. Windows are tumbling unless `slide` is given. Events with
    invalid timestamps are filtered out first so that they cannot advance the watermark.
    """
    events = listens.select("level", event_time(col("ts"), unit).alias("event_time"))
    events = events.filter(col("event_time").isNotNull())
    if watermark:
        events = events.withWatermark("event_time", watermark)
    return (
        events.groupBy(window("event_time", length, slide or length), "level")
        .agg(count("*").alias("event_count"))
        .selectExpr(
            "window.start window_start", "window.end window_end", "level", "event_count"
        )
    )


def start_window_updates(
    listens: DataFrame,
    settings: JobSettings,
    length: str = WINDOW_LENGTH,
    slide: str | None = None,
    watermark: str | None = None,
    unit: str = "seconds",
) -> StreamJob:
    """Publish the window counts updated by each micro-batch.

    Without a `watermark`, late events are never dropped and every window stays in state. With one,
    windows older than the watermark are evicted from state and their late events are dropped.
    """
    counts = level_counts(listens, length, slide, watermark, unit)
    return start_materialized_view(
        "level_counts", counts, ["window_start", "level"], settings
    )


def start_closed_windows(
    listens: DataFrame,
    settings: JobSettings,
    length: str = WINDOW_LENGTH,
    watermark: str = WATERMARK_DELAY,
    unit: str = "seconds",
) -> StreamJob:
    """Append each window's final count once, when the watermark passes its end."""
    counts = level_counts(listens, length, watermark=watermark, unit=unit)
    return StreamJob(
        listens.sparkSession, "closed_level_counts", settings
    ).append_files(counts)
