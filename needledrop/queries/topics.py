"""Queries that publish to topics, inspect them and ingest from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from needledrop.analytics import changelog, topic_health
from needledrop.functions.headers import header_text
from needledrop.plans.workspace import scratch_folder
from needledrop.publishing import files, frames, player
from needledrop.queries.inputs import interaction_topic, listen_topic
from needledrop.schemas import INTERACTION_PAYLOAD, LISTEN_PAYLOAD, RECORD_POSITION
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.tables import read_table, stream_table
from needledrop.sources.topics import FolderTopic
from needledrop.streaming import ingest
from needledrop.streaming.jobs import JobSettings
from needledrop.streaming.retries import start_retry_filter

_EVENT_TOPICS = ("listen_records", "interaction_records")


def listen_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each record of the listen topic into 18 typed columns, exactly once."""
    records = listen_topic(spark, folder).stream()
    return ingest.start_listen_ingest(records, JobSettings.scratch(spark)).result()


def interaction_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and score the interaction stream, rejecting payloads that aren't JSON objects."""
    records = interaction_topic(spark, folder).stream()
    return ingest.start_interaction_ingest(records, JobSettings.scratch(spark)).result(
        "scored"
    )


def malformed_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine non-JSON records from both event streams, with the reason and raw bytes."""
    records = _load_combined_sources(spark, folder, stream_table, *_EVENT_TOPICS)
    quarantined = ingest.start_quarantine(records, JobSettings.scratch(spark)).result(
        "quarantined"
    )
    return quarantined.select(
        "source_table", *RECORD_POSITION, "reason", "record_value"
    )


def dedupe_retried_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the interaction stream, dropping retries that follow within ten minutes."""
    records = interaction_topic(spark, folder).stream()
    return start_retry_filter(records, JobSettings.scratch(spark)).result()


def enrich_listen_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archived listen events and enrich them with catalog data where available."""
    listens = stream_table(spark, folder, "listens")
    catalog = playable_tracks(spark, folder)
    return ingest.start_enrichment(
        listens, catalog, JobSettings.scratch(spark)
    ).result()


def topic_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first ten records of the listen topic without applying a schema."""
    return topic_health.preview_records(listen_topic(spark, folder).read())


def topic_seek_partition(
    spark: SparkSession, folder: str, partition: int = 0, offset: int = 0
) -> DataFrame:
    """Read one listen topic partition from an offset, decoding keys and payloads as text."""
    return topic_health.decode_as_text(
        listen_topic(spark, folder).read({partition: offset})
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, offset range, gaps and key skew for each topic partition."""
    records = _load_combined_sources(
        spark, folder, read_table, *_EVENT_TOPICS, "count_changelog"
    )
    return topic_health.audit_partitions(records, "source_table")


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in both event topics."""
    records = _load_combined_sources(spark, folder, read_table, *_EVENT_TOPICS)
    return topic_health.profile_fields(records, "source_table")


def listen_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report all violations of the 18-field listen record schema."""
    return topic_health.find_schema_violations(
        listen_topic(spark, folder).read(), LISTEN_PAYLOAD
    )


def interaction_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report all violations of the nine-field interaction record schema."""
    records = interaction_topic(spark, folder).read()
    return topic_health.find_schema_violations(records, INTERACTION_PAYLOAD)


def changelog_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact the counter changelogs into a new `output`, keeping each live key's latest record."""
    compacted_topic = FolderTopic(spark, output or scratch_folder(spark))
    changelog.compact(read_table(spark, folder, "count_changelog")).write.parquet(
        compacted_topic.path
    )
    return compacted_topic.read()


def player_event_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish player actions as JSON to the topic folder `output` and read them back."""
    actions = read_table(spark, folder, "player_actions")
    catalog = playable_tracks(spark, folder)
    published = player.publish_actions(
        actions, catalog, _output_topic(spark, output, "player-events")
    )
    return player.decode_published_actions(published)


def binary_file_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish raw image files to the topic folder `output` and return their payload digests."""
    images = read_table(spark, folder, "camera_frames")
    published = files.publish_bytes(
        images, "image_bytes", _output_topic(spark, output, "image-files")
    )
    return files.payload_digests(published)


def resize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decode camera frames to three channels and resize them to 360x240."""
    images = read_table(spark, folder, "camera_frames").drop("captured_at")
    return frames.resize(images, "image_bytes")


def camera_frame_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish decodable camera frames to `output` as keyless 360x240 JPEGs and read them back."""
    images = read_table(spark, folder, "camera_frames").drop("captured_at")
    topic = _output_topic(spark, output, "camera-frames")
    published, _ = frames.publish_frames(
        images, "image_bytes", topic, f"{topic.path}-rejects"
    )
    return published.select(
        header_text("frame_id").cast("bigint").alias("frame_id"),
        "record_key",
        "record_value",
        length("record_value").cast("bigint").alias("byte_count"),
    )


def _load_combined_sources(
    spark: SparkSession, folder: str, loader: Callable, *tables: str
) -> DataFrame:
    return topic_health.union_sources(
        {name: loader(spark, folder, name) for name in tables}
    )


def _output_topic(spark: SparkSession, output: str | None, name: str) -> FolderTopic:
    return FolderTopic(spark, output or scratch_folder(spark), name)
