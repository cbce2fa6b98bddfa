"""Input sources shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from needledrop.functions.scoring import with_scores
from needledrop.sources.events import decode_interactions
from needledrop.sources.tables import read_table, stream_table, table_path
from needledrop.sources.topics import FolderTopic


def listen_topic(spark: SparkSession, folder: str) -> FolderTopic:
    return FolderTopic(spark, table_path(folder, "listen_records"))


def interaction_topic(spark: SparkSession, folder: str) -> FolderTopic:
    return FolderTopic(spark, table_path(folder, "interaction_records"))


def read_scored_archive(spark: SparkSession, folder: str) -> DataFrame:
    return with_scores(read_table(spark, folder, "interactions"))


def scored_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    return with_scores(stream_table(spark, folder, "interactions"))


def scored_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return decode_interactions(interaction_topic(spark, folder).stream())
