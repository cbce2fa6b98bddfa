"""Queries on the track catalog."""

from pyspark.sql import DataFrame, SparkSession

from needledrop.analytics.catalog_quality import (
    check_catalog_integrity,
    detect_metadata_drift,
)
from needledrop.recommend.fallbacks import random_picks, shuffled_playlist
from needledrop.recommend.picks import priciest_tracks
from needledrop.sources.catalog import Catalog, playable_tracks
from needledrop.sources.tables import read_table


def catalog_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracks joined to their album and artist, excluding orphaned tracks."""
    return playable_tracks(spark, folder).selectExpr(
        "track_id",
        "track_name",
        "album_id",
        "album_title",
        "artist_id",
        "artist_name",
        "track_length_ms",
        "double(unit_price) AS unit_price",
    )


def priciest_track_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-priced track per artist name, which the recommender offers first."""
    return priciest_tracks(playable_tracks(spark, folder))


def random_track_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Select a starting track uniformly at random for each player user."""
    return random_picks(
        read_table(spark, folder, "player_actions"), playable_tracks(spark, folder)
    )


def sample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a deterministic shuffled playlist of 25 distinct tracks from the whole catalog."""
    return shuffled_playlist(playable_tracks(spark, folder), 25)


def catalog_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the catalog for orphaned rows, missing prices and duplicate or missing artist names."""
    return check_catalog_integrity(Catalog.read(spark, folder))


def event_catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracks whose metadata in the archived interactions differs from the catalog."""
    return detect_metadata_drift(
        read_table(spark, folder, "interactions"), playable_tracks(spark, folder)
    )
