"""Publish raw binary payloads as keyless records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, sha2

from needledrop.functions.headers import as_headers
from needledrop.sources.folders import list_files, with_content
from needledrop.sources.topics import Topic


def publish_bytes(
    df: DataFrame, value_col: str, topic: Topic, headers: Sequence[str] = ()
) -> DataFrame:
    """Publish each non-null value of `value_col` unchanged and return the published records."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return topic.publish(
        non_null_df.select(col(value_col).alias("record_value"), as_headers(headers))
    )


def publish_folder(folder: str, topic: Topic, pattern: str = "*") -> DataFrame:
    """Publish matching files under `folder` with a `path` header, including empty and hidden ones."""
    files = with_content(list_files(topic.spark, folder, pattern), folder)
    return publish_bytes(files, "content", topic, headers=["path"])


def payload_digests(records: DataFrame) -> DataFrame:
    """Return the SHA-256, size, record count and keyed record count of each distinct payload."""
    payload = col("record_value")
    return records.groupBy(
        sha2(payload, 256).alias("sha256"),
        length(payload).cast("bigint").alias("byte_count"),
    ).agg(count("*").alias("record_count"), count("record_key").alias("keyed_records"))
