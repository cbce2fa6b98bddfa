"""Serve batches of requests from stored counts and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from needledrop.functions.prices import price_text
from needledrop.operators.joins import null_safe_join
from needledrop.schemas import RECOMMENDATION
from needledrop.sinks.tables import SnapshotTable


def recommendation_snapshots(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the JSON-backed recommendation table, for player clients that don't read Parquet."""
    return SnapshotTable(spark, path, RECOMMENDATION, "json")


def answer_recommendations(
    requests: DataFrame, recommendations: DataFrame, with_score: bool = False
) -> DataFrame:
    """Join each 'recommendation' request to the user's stored track, flagging matches as `found`.

    An unpublished table reads as empty, so `found` is then false for every request.
    """
    track_columns = ["track_id", "track_name", "artist_name", "album_title"]
    response_columns = [
        *track_columns,
        *(["score"] if with_score else []),
        "price_text",
        "generated_at",
    ]
    lookup = (
        recommendations.filter(col("user_id").isNotNull())
        .withColumns({"found": lit(True), "price_text": price_text(col("unit_price"))})
        .select("user_id", "found", *response_columns)
    )
    responses = null_safe_join(
        _filter_by_endpoint(requests, "recommendation"), lookup, ["user_id"], "left"
    )
    return responses.fillna({"found": False})


def answer_counts(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each 'count' request to the user's `songplays`, using 0 for unknown or null ids."""
    lookup = counts.filter(col("user_id").isNotNull()).select("user_id", "songplays")
    responses = null_safe_join(
        _filter_by_endpoint(requests, "count"), lookup, ["user_id"], "left"
    )
    return responses.fillna({"songplays": 0})


def _filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint).select("request_id", "user_id")
