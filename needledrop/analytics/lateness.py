"""Event lateness metrics for choosing a watermark delay and estimating the data it would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_micros,
)

from needledrop.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    floor_to,
    is_valid_epoch,
)
from needledrop.operators.running import running_max, with_running_values
from needledrop.sources.events import decode_listens

_PERCENTILE_ACCURACY = 10_000


def find_late_events(
    listens: DataFrame, window_seconds: int = 60, delay_seconds: int = 120
) -> DataFrame:
    """Find events that arrive, in `seq` order, after a watermark could have closed their window.

    `needed_delay` is the minimum watermark delay that would have retained the event.
    """
    ts, max_ts = col("ts"), col("newest_ts")
    events = listens.filter(is_valid_epoch(ts)).select("seq", "level", "ts")
    lateness = max_ts - (floor_to(ts, window_seconds) + window_seconds)
    # The running max includes the current row. This is safe: an event that sets it is never late.
    return (
        with_running_values(events, [], ["seq"], newest_ts=running_max("ts"))
        .filter(lateness >= delay_seconds)
        .withColumn("needed_delay", lateness + 1)
    )


def compute_delay_percentiles(
    records: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate percentiles of arrival delay in seconds, per subscription level."""
    delay = floor_div(unix_micros("broker_time"), MICROS_PER_SECOND) - col("ts")
    quantiles = [permille / 1000 for permille in permilles]
    per_level = (
        decode_listens(records, "ts", "level")
        .filter(is_valid_epoch(col("ts")))
        .groupBy("level")
        .agg(
            count("*").alias("record_count"),
            percentile_approx(delay, quantiles, _PERCENTILE_ACCURACY).alias("delays"),
        )
    )
    delay_by_permille = map_from_arrays(lit(list(permilles)), "delays")
    return per_level.select(
        "level",
        "record_count",
        explode(delay_by_permille).alias("permille", "delay_seconds"),
    ).select("level", "permille", "record_count", "delay_seconds")
