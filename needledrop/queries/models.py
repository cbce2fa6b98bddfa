"""Queries that train a model, save it with its evaluation metrics, and run inference."""

import logging

from pyspark.sql import DataFrame, SparkSession

from needledrop.files import Location
from needledrop.learning.action_model import (
    ActionModel,
    area_under_roc,
    build_labeled_examples,
)
from needledrop.learning.embeddings import train_session_embeddings
from needledrop.learning.segments import segment_users
from needledrop.learning.track_model import TrackModel
from needledrop.plans.workspace import materialize, scratch_folder
from needledrop.queries.inputs import read_scored_archive
from needledrop.recommend.evaluation import split_by_arrival
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.tables import read_table

logger = logging.getLogger(__name__)


def learned_track_recommendations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen tracks per active user by collaborative filtering on the archive's first 80%."""
    output = output or scratch_folder(spark)
    train_df, test_df = split_by_arrival(read_scored_archive(spark, folder))
    TrackModel.fit(train_df, playable_tracks(spark, folder)).save(output)
    model = TrackModel.load(spark, output)
    recommendations = materialize(model.recommend(train_df))
    _report_model_quality(
        spark, output, model.hit_rate(recommendations, train_df, test_df)
    )
    return recommendations


def positive_action_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the archive's first 80% and predict each later action's play-or-like probability."""
    output = output or scratch_folder(spark)
    tracks = read_table(spark, folder, "tracks")
    train_df, test_df = split_by_arrival(read_table(spark, folder, "interactions"))
    model = ActionModel.fit(build_labeled_examples(train_df, tracks))
    model.save(output)
    predictions = materialize(model.score(build_labeled_examples(test_df, tracks)))
    _report_model_quality(
        spark, output, {"area_under_roc": area_under_roc(predictions)}
    )
    return predictions


def taste_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by played and liked genres; write centroids to `output`."""
    interactions = read_table(spark, folder, "interactions")
    assignments, centroids = segment_users(
        interactions, read_table(spark, folder, "tracks")
    )
    centroids.write.parquet(output or scratch_folder(spark))
    return assignments


def track_session_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train track embeddings so that tracks played in the same sessions have similar vectors."""
    return train_session_embeddings(read_table(spark, folder, "listens"))


def _report_model_quality(spark: SparkSession, output: str, metrics: dict) -> None:
    Location(spark, f"{output}/quality.json").write_json(metrics)
    logger.info("model saved in %s; on held-out events: %s", output, metrics)
