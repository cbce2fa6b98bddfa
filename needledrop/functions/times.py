"""Event time and arrival order helpers. All times are UTC, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
TICKS_PER_SECOND = {"seconds": 1, "milliseconds": 1_000, "microseconds": 1_000_000}

_YEAR_2100 = 4_102_444_800


def is_valid_epoch(ts: Column, unit: str = "seconds") -> Column:
    """Check whether an epoch time falls within the years 1970 to 2099.

    A single device sending milliseconds instead of seconds would otherwise advance the watermark
    past all valid events.
    """
    if unit not in TICKS_PER_SECOND:
        raise ValueError(
            f"unit must be one of {', '.join(TICKS_PER_SECOND)}, not {unit!r}"
        )
    return (ts >= 0) & (ts < _YEAR_2100 * TICKS_PER_SECOND[unit])


def event_time(ts: Column, unit: str = "seconds") -> Column:
    """Convert an epoch time to a timestamp, or null if it is out of range."""
    valid_ts = when(is_valid_epoch(ts, unit), ts)
    return timestamp_micros(valid_ts * (MICROS_PER_SECOND // TICKS_PER_SECOND[unit]))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Floor-divide an integer by `step` without converting to floating point."""
    return call_function("div", floor_to(value, step), lit(step))


def utc_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def iso_utc(timestamp: Column) -> Column:
    """A timestamp written like 2025-01-31T08:05:09.000000+00:00."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return to_csv(struct(timestamp), options)


def arrival_order() -> list[Column]:
    """Return the sort keys that order a topic's records by arrival across partitions."""
    return [
        unix_micros("broker_time").alias("broker_micros"),
        col("partition_id"),
        col("record_offset"),
    ]
