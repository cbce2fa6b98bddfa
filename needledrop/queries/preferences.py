"""Queries on user preferences, from the interaction archive and the live topic."""

from pyspark.sql import DataFrame, SparkSession

from needledrop.analytics import fans, preferences
from needledrop.queries.inputs import (
    read_scored_archive,
    scored_archive_stream,
    scored_topic_stream,
)
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.tables import read_table, stream_table
from needledrop.streaming import preferences as live
from needledrop.streaming.jobs import JobSettings
from needledrop.streaming.reactions import start_reaction_matches
from needledrop.streaming.recommender import start_profile_summaries


def user_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with at least ten archived interactions, with their total scores."""
    return preferences.filter_active_users(
        preferences.user_totals(read_scored_archive(spark, folder))
    )


def artist_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's liked artists from the archive, with score and average price."""
    return preferences.get_liked_artists(read_scored_archive(spark, folder))


def album_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's liked albums from the archive, with score and average price."""
    return preferences.get_liked_albums(read_scored_archive(spark, folder))


def genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's liked catalog genres from the archive, with score and average price."""
    tracks = read_table(spark, folder, "tracks")
    return preferences.get_liked_genres(read_scored_archive(spark, folder), tracks)


def rank_user_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each user's liked artists in the order the recommender considers them."""
    return preferences.rank_liked_artists(read_scored_archive(spark, folder))


def running_artist_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative score per user and artist after each archived interaction."""
    return preferences.with_running_artist_score(read_scored_archive(spark, folder))


def track_popularity_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's popular tracks with their price-weighted popularity."""
    return preferences.filter_popular_tracks(
        preferences.track_totals(read_scored_archive(spark, folder))
    )


def track_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 tracks by revenue score."""
    return preferences.build_leaderboard(
        preferences.track_totals(read_scored_archive(spark, folder))
    )


def artist_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up popularity and revenue score by album, by artist and for the whole catalog."""
    return preferences.roll_up_revenue(
        read_scored_archive(spark, folder), playable_tracks(spark, folder)
    )


def track_action_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize plays, likes, skips, dislikes, reach and approval per track."""
    return preferences.compute_action_rates(read_table(spark, folder, "interactions"))


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Find each artist's ten most similar artists by fan overlap."""
    return fans.find_similar_artists(read_scored_archive(spark, folder))


def artist_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artists that are connected by strong fan overlap."""
    return fans.cluster_artists(read_scored_archive(spark, folder))


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's five approximate nearest neighbors by artist preference."""
    return fans.find_similar_users(read_scored_archive(spark, folder))


def live_user_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: compute total scores for users with at least ten records on the interaction topic."""
    scored_df = scored_topic_stream(spark, folder)
    return live.user_view().start(scored_df, JobSettings.scratch(spark)).result()


def live_artist_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: return each user's liked artists from the interaction topic, by descending score."""
    scored_df = scored_topic_stream(spark, folder)
    return live.artist_view().start(scored_df, JobSettings.scratch(spark)).result()


def live_track_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: return popular tracks from the interaction topic, by descending revenue score."""
    scored_df = scored_topic_stream(spark, folder)
    return live.track_view().start(scored_df, JobSettings.scratch(spark)).result()


def preference_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: backfill user-artist scores from the archive, then update from the live topic."""
    archive_df = read_scored_archive(spark, folder)
    scored_df = scored_topic_stream(spark, folder)
    return live.start_backfilled_scores(
        archive_df, scored_df, JobSettings.scratch(spark)
    ).result()


def seen_tracks_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: upsert the latest action per user and track."""
    interactions = stream_table(spark, folder, "interactions")
    return live.start_seen_tracks(interactions, JobSettings.scratch(spark)).result()


def user_profile_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: summarize the events, artists and seen tracks in each user's profile."""
    scored_df = scored_archive_stream(spark, folder)
    return start_profile_summaries(scored_df, JobSettings.scratch(spark)).result()


def play_reaction_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: match each play to the user's first reaction to that track within ten minutes."""
    actions = stream_table(spark, folder, "player_actions")
    return start_reaction_matches(actions, JobSettings.scratch(spark)).result()
