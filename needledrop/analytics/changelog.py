"""Counters stored in a changelog topic, where the latest record per key holds the count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from needledrop.functions.payloads import decode_utf8
from needledrop.functions.times import arrival_order
from needledrop.schemas import RECORD


def to_messages(counts: DataFrame) -> DataFrame:
    """Serialize (`counter_key`, `songplays`) rows as UTF-8 keys and decimal string values."""
    return counts.select(
        col("counter_key").alias("record_key"),
        col("songplays").cast("string").alias("record_value"),
    )


def compact(changelog: DataFrame) -> DataFrame:
    """Keep the latest record per topic and key; a tombstone (null value) deletes the key."""
    record = struct("record_value", "partition_id", "record_offset", "broker_time")
    return (
        changelog.groupBy("topic", "record_key")
        .agg(max_by(record, struct(*arrival_order())).alias("last"))
        .select("topic", "record_key", "last.*")
        .filter(col("record_value").isNotNull())
        .select(*RECORD.names)
    )


def restore_counts(changelog: DataFrame) -> DataFrame:
    """Restore the latest (`topic`, `counter_key`, `songplays`) state from the changelog.

    Keys whose latest value is malformed are skipped, since an older value would be a stale count.
    A record with a null key restores the null-key counter.
    """
    key = decode_utf8("record_key")
    value = decode_utf8("record_value")
    is_valid = (key.isNotNull() | col("record_key").isNull()) & value.rlike(
        r"\A[0-9]{1,18}\z"
    )
    return (
        compact(changelog)
        .filter(is_valid)
        .select(
            "topic",
            key.alias("counter_key"),
            value.try_cast("bigint").alias("songplays"),
        )
    )
