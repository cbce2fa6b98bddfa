"""Data quality checks for catalog integrity and metadata drift between catalog and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from needledrop.functions.prices import prices_differ
from needledrop.operators.joins import null_safe_join
from needledrop.sources.catalog import Catalog


def check_catalog_integrity(catalog: Catalog) -> DataFrame:
    """Return one row per catalog record and integrity violation that affects recommendations.

    Orphaned records are never recommended, artists with the same name are merged, and tracks with
    a null price rank first.
    """
    known_artists = catalog.artists.select("artist_id", lit(True).alias("artist_known"))
    albums = catalog.albums.join(known_artists, "artist_id", "left").select(
        "album_id", col("artist_known").isNull().alias("orphan_album")
    )
    tracks = catalog.tracks.join(albums, "album_id", "left")
    name_counts = (
        catalog.artists.dropna(subset="artist_name").groupBy("artist_name").count()
    )
    artists = null_safe_join(
        catalog.artists, name_counts.filter("count > 1"), ["artist_name"], "left"
    )

    is_orphan_album = col("orphan_album")
    track_findings = _run_checks(
        tracks,
        "tracks",
        "track_id",
        no_album=is_orphan_album.isNull(),
        no_artist=is_orphan_album,
        no_price=col("unit_price").isNull(),
    )
    album_findings = _run_checks(
        albums, "albums", "album_id", no_artist=is_orphan_album
    )
    artist_findings = _run_checks(
        artists,
        "artists",
        "artist_id",
        no_name=col("artist_name").isNull(),
        shared_name=col("count").isNotNull(),
    )
    return track_findings.unionByName(album_findings).unionByName(artist_findings)


def _run_checks(
    df: DataFrame, table_name: str, id_col: str, **checks: Column
) -> DataFrame:
    failed_checks = array_compact(
        array(*[when(check, name) for name, check in checks.items()])
    )
    return df.select(
        lit(table_name).alias("source_table"),
        col(id_col).alias("row_id"),
        explode(failed_checks).alias("finding"),
    )


def detect_metadata_drift(
    interactions: DataFrame, playable_tracks: DataFrame
) -> DataFrame:
    """Find tracks that are missing from the catalog or whose event metadata differs from it.

    Scores are grouped by the names in the events, so each spelling variant splits a track's score.
    """
    compared_fields = {
        "name_diffs": "track_name",
        "artist_diffs": "artist_name",
        "album_diffs": "album_title",
        "length_diffs": "track_length_ms",
        "price_diffs": "unit_price",
    }
    metadata_variants = (
        interactions.filter(col("track_id").isNotNull())
        .groupBy("track_id", *compared_fields.values())
        .agg(count("*").alias("events"))
    )
    catalog_metadata = playable_tracks.select(
        "track_id", struct(*compared_fields.values()).alias("listed")
    )
    in_catalog = col("listed").isNotNull()

    def count_mismatches(field: str) -> Column:
        actual = col(field)
        expected = col("listed")[field]
        if field == "unit_price":
            is_mismatch = prices_differ(actual, expected)
        else:
            is_mismatch = ~actual.eqNullSafe(expected)
        return F.sum(when(in_catalog & is_mismatch, col("events")).otherwise(0))

    return (
        null_safe_join(metadata_variants, catalog_metadata, ["track_id"], "left")
        .groupBy("track_id")
        .agg(
            bool_or(in_catalog).alias("in_catalog"),
            F.sum("events").alias("event_count"),
            *[
                count_mismatches(field).alias(name)
                for name, field in compared_fields.items()
            ],
        )
        .filter(~col("in_catalog") | (greatest(*compared_fields) > 0))
    )
