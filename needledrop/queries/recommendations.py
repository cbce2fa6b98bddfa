"""Queries that generate, serve and evaluate rule-based recommendations."""

from pyspark.sql import DataFrame, SparkSession

from needledrop.plans.workspace import scratch_folder
from needledrop.queries.inputs import (
    interaction_topic,
    read_scored_archive,
    scored_archive_stream,
)
from needledrop.recommend import evaluation, picks
from needledrop.recommend.blended import blended_picks
from needledrop.recommend.fallbacks import cold_start_picks
from needledrop.recommend.history import pick_history
from needledrop.recommend.serving import answer_recommendations
from needledrop.sinks.tables import SnapshotTable
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.tables import read_table
from needledrop.sources.topics import FolderTopic
from needledrop.streaming.jobs import JobSettings
from needledrop.streaming.player_loop import run_player_loop
from needledrop.streaming.preferences import start_unlock_notices
from needledrop.streaming.recommender import start_recommender


def live_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: update the saved recommendations from the interaction topic."""
    job = start_recommender(
        interaction_topic(spark, folder).stream(),
        lambda: playable_tracks(spark, folder),
        JobSettings.scratch(spark),
        saved=read_table(spark, folder, "saved_recommendations", missing_ok=True),
    )
    return job.result()


def player_to_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: publish player actions, run the recommender on them and serve lookup requests."""
    return run_player_loop(
        read_table(spark, folder, "player_actions"),
        read_table(spark, folder, "lookup_requests"),
        FolderTopic(spark, scratch_folder(spark), "player-events"),
        lambda: playable_tracks(spark, folder),
        JobSettings.scratch(spark),
        saved=read_table(spark, folder, "saved_recommendations", missing_ok=True),
    )


def recommendation_unlocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: emit one notification per user when their tenth interaction unlocks recommendations."""
    scored_df = scored_archive_stream(spark, folder)
    return start_unlock_notices(scored_df, JobSettings.scratch(spark)).result()


def recommend_current(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the highest-priced unseen track from each active user's top artist that has one."""
    recommendations = picks.current_picks(
        _load_activity(spark, folder), _load_ranked_tracks(spark, folder)
    )
    return recommendations.drop("place", "last_position")


def recommend_top_five(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unseen tracks per active user, by artist rank and then descending price."""
    recommendations = picks.current_picks(
        _load_activity(spark, folder), _load_ranked_tracks(spark, folder), count=5
    )
    return recommendations.drop("last_position")


def recommend_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend as in `recommend_current`, weighting each user's five latest actions 3x."""
    boosted_df = picks.with_recent_boost(_load_activity(spark, folder))
    return picks.current_picks(boosted_df, _load_ranked_tracks(spark, folder)).drop(
        "place", "last_position"
    )


def recommend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every recommendation the streaming job would have made over the archive, per event."""
    history = pick_history(
        _load_activity(spark, folder), _load_ranked_tracks(spark, folder)
    )
    return history.withColumnRenamed("position", "seq")


def recommend_latest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Snapshot each user's latest successful recommendation over the archive to `output`."""
    latest_df = picks.latest_picks(
        _load_activity(spark, folder), _load_ranked_tracks(spark, folder)
    )
    latest_df = latest_df.withColumnRenamed("last_position", "pick_seq")
    table = SnapshotTable(spark, output or scratch_folder(spark), latest_df.schema)
    table.publish(latest_df)
    return table.read()


def recommend_blended(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend each active user's top track by the product of price and artist, album and genre scores."""
    return blended_picks(_load_activity(spark, folder), playable_tracks(spark, folder))


def recommend_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top-revenue unseen popular track to users with fewer than ten interactions."""
    return cold_start_picks(
        _load_activity(spark, folder), playable_tracks(spark, folder)
    )


def unseen_candidate_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Count the remaining candidate tracks per active user and liked artist."""
    return picks.count_candidate_tracks(
        _load_activity(spark, folder), playable_tracks(spark, folder)
    )


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest recommendations from the archive's first 80% against each user's later activity."""
    return evaluation.backtest(
        read_scored_archive(spark, folder), _load_ranked_tracks(spark, folder)
    )


def recommendation_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Flag saved recommendations that are removed, repriced, already seen or no longer liked."""
    saved_df = read_table(spark, folder, "saved_recommendations")
    scored_df = read_scored_archive(spark, folder)
    tracks = playable_tracks(spark, folder)
    return evaluation.flag_stale_picks(saved_df, scored_df, tracks)


def lookup_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Serve player lookups from the saved recommendations, with prices formatted for display."""
    saved_df = read_table(spark, folder, "saved_recommendations", missing_ok=True)
    return answer_recommendations(
        read_table(spark, folder, "lookup_requests"), saved_df
    )


def _load_activity(spark: SparkSession, folder: str) -> DataFrame:
    return picks.as_activity(read_scored_archive(spark, folder))


def _load_ranked_tracks(spark: SparkSession, folder: str) -> picks.RankedItems:
    return picks.rank_tracks_by_artist(playable_tracks(spark, folder))
