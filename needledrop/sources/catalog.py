"""The music catalog: tracks, albums and artists."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from needledrop.sources.tables import read_table


class Catalog(NamedTuple):
    """The raw catalog tables, including orphaned rows and duplicate names."""

    tracks: DataFrame
    albums: DataFrame
    artists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    def playable(self) -> DataFrame:
        """Join the three tables, returning one row per track whose album and artist exist.

        The catalog grows with the service, so Spark picks the join strategy from size statistics.
        """
        return self.tracks.join(self.albums.join(self.artists, "artist_id"), "album_id")


def playable_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalized catalog for the player and recommender from the tables in `folder`."""
    return Catalog.read(spark, folder).playable()
