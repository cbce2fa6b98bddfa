"""Publish player actions as JSON records enriched with track metadata."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from needledrop.analytics.topic_health import build_ingestion_report
from needledrop.functions.headers import as_headers, header_text
from needledrop.functions.payloads import payload_columns, with_payload
from needledrop.functions.times import iso_utc
from needledrop.schemas import INTERACTION_PAYLOAD
from needledrop.sources.topics import Topic

logger = logging.getLogger(__name__)


def publish_actions(
    actions: DataFrame, playable_tracks: DataFrame, topic: Topic, ordered: bool = False
) -> DataFrame:
    """Deduplicate actions and publish those on playable tracks, keyed by user.

    With `ordered`, each user's records are sent in event-time order, as the recommender requires.
    Logs the record count per partition and returns the published records.
    """
    events = (
        actions.distinct()
        .join(playable_tracks, "track_id")
        .withColumn("timestamp", iso_utc(col("acted_at")))
    )
    payload = struct(*INTERACTION_PAYLOAD.names).cast(INTERACTION_PAYLOAD)
    sort_cols = ["acted_at", "action_id"] if ordered else []
    messages = events.select(
        col("user_id").alias("record_key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("record_value"),
        as_headers(["action_id"]),
        *sort_cols,
    )
    published_df = topic.publish(messages, sort_cols)
    for report in build_ingestion_report(published_df).collect():
        logger.info(
            "%d records landed in partition %d",
            report.record_count,
            report.partition_id,
        )
    return published_df


def decode_published_actions(records: DataFrame) -> DataFrame:
    """Decode the key, payload and source `action_id` header of each published record."""
    return with_payload(records, INTERACTION_PAYLOAD).select(
        header_text("action_id").cast("bigint").alias("action_id"),
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        *payload_columns(INTERACTION_PAYLOAD),
    )
