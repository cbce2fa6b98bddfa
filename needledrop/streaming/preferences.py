"""Materialized views of user preferences, built from a stream of scored interactions."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from needledrop.analytics import preferences
from needledrop.functions.scoring import MIN_INTERACTIONS
from needledrop.sinks.tables import KeyedTable
from needledrop.sinks.views import Transform, presenter
from needledrop.streaming.console import start_console_sink
from needledrop.streaming.jobs import (
    BatchHandler,
    JobSettings,
    StreamJob,
    start_materialized_view,
)
from needledrop.streaming.keyed_state import start_running_totals
from needledrop.streaming.ordering import BY_SEQ


class AggregateView(NamedTuple):
    """A named view over `totals`, which aggregates scored interactions by `keys`."""

    name: str
    keys: Sequence[str]
    totals: Transform
    present: Transform

    def start(self, scored: DataFrame, settings: JobSettings) -> StreamJob:
        """Start a standalone job that maintains the view."""
        return start_materialized_view(
            self.name, self.totals(scored), self.keys, settings, self.present
        )

    def attach(self, job: StreamJob, scored: DataFrame) -> BatchHandler:
        """Add the view to a job that already reads `scored`; return the handler it must call."""
        schema = self.totals(scored).schema
        merge_exprs = {
            name: f"sum({name})" for name in schema.names if name not in self.keys
        }
        table = KeyedTable(
            job.spark, f"{job.folder}/{self.name}", schema, self.keys, merge_exprs
        )
        job.offer_view(self.name, table, self.present)
        return lambda batch, batch_id: table.upsert(self.totals(batch), batch_id)


def user_view(min_interactions: int = MIN_INTERACTIONS) -> AggregateView:
    """Define `user_interactions`: active users with their interaction count and total score."""
    transform = partial(active_users, min_interactions=min_interactions)
    return AggregateView(
        "user_interactions", ["user_id"], preferences.user_totals, transform
    )


def artist_view() -> AggregateView:
    """`artist_preferences`: the artists each user likes, highest score first."""

    def aggregate(scored: DataFrame) -> DataFrame:
        return preferences.aggregate_preferences(scored, "artist", "artist_name")

    return AggregateView(
        "artist_preferences", ["user_id", "artist_name"], aggregate, liked_artists
    )


def track_view() -> AggregateView:
    """Define `track_revenue`: popular tracks, ordered by revenue score descending."""
    return AggregateView(
        "track_revenue", preferences.TRACK_KEYS, preferences.track_totals, by_revenue
    )


@presenter
def active_users(totals: DataFrame, min_interactions: int) -> DataFrame:
    return preferences.filter_active_users(totals, min_interactions)


@presenter
def liked_artists(totals: DataFrame) -> DataFrame:
    liked = preferences.filter_liked(totals, "artist")
    return liked.orderBy(desc("artist_score"), "user_id", "artist_name")


@presenter
def by_revenue(totals: DataFrame) -> DataFrame:
    return preferences.filter_popular_tracks(totals).orderBy(
        *preferences.revenue_order()
    )


def start_revenue_watch(
    scored: DataFrame, settings: JobSettings, rows: int = 20, truncate: bool = False
) -> StreamJob:
    """Print the tracks with the highest revenue score after every batch."""
    ranking = by_revenue(preferences.track_totals(scored)).limit(rows)
    return start_console_sink(
        "revenue_ranking", ranking, settings, "complete", rows, truncate
    )


def start_backfilled_scores(
    archive: DataFrame, scored: DataFrame, settings: JobSettings
) -> StreamJob:
    """Maintain `artist_scores`: totals per user and artist, backfilled from a scored archive.

    The archive is aggregated once, on the first run, and never enters the streaming state store.
    """

    def to_totals(events: DataFrame, origin: str) -> DataFrame:
        return events.selectExpr(
            "user_id",
            "artist_name",
            "1L AS artist_interactions",
            "bigint(action_score) AS artist_score",
            f"'{origin}' AS origin",
        )

    merge_exprs = {
        "artist_interactions": "sum(artist_interactions)",
        "artist_score": "sum(artist_score)",
        "origin": """CASE WHEN every(origin = 'archive') THEN 'archive'
                          WHEN every(origin = 'live') THEN 'live' ELSE 'both' END""",
    }
    job = StreamJob(scored.sparkSession, "artist_scores", settings)
    live = to_totals(scored, "live")
    table = KeyedTable(
        job.spark, job.folder, live.schema, ["user_id", "artist_name"], merge_exprs
    )
    table.seed(to_totals(archive, "archive"))
    job.offer_view(job.name, table)
    return job.each_batch(live, table.upsert, cache=False)


def start_seen_tracks(interactions: DataFrame, settings: JobSettings) -> StreamJob:
    """Maintain `seen_tracks`: the latest action per user and track, by `seq`."""
    actions = interactions.filter(col("track_id").isNotNull()).selectExpr(
        "user_id", "track_id", "seq AS last_seq", "action_type AS last_action"
    )
    merge_exprs = {
        "last_seq": "max(last_seq)",
        "last_action": "max_by(last_action, last_seq)",
    }
    job = StreamJob(interactions.sparkSession, "seen_tracks", settings)
    table = KeyedTable(
        job.spark, job.folder, actions.schema, ["user_id", "track_id"], merge_exprs
    )
    job.offer_view(job.name, table)
    return job.each_batch(actions, table.upsert, cache=False)


def start_unlock_notices(
    scored: DataFrame, settings: JobSettings, min_interactions: int = MIN_INTERACTIONS
) -> StreamJob:
    """Append one notice per user when they reach `min_interactions` and unlock recommendations."""
    amounts = {"interactions": lit(1), "score_at_unlock": col("action_score")}

    def build_notices(events: DataFrame) -> DataFrame:
        unlocks = events.filter(col("interactions") == min_interactions)
        return unlocks.selectExpr(
            "user_id", "first_seq", "seq AS unlock_seq", "score_at_unlock"
        )

    events = scored.selectExpr("user_id", "seq", "action_score", "seq AS first_seq")
    return start_running_totals(
        "unlocks",
        events,
        ["user_id"],
        BY_SEQ,
        amounts,
        build_notices,
        settings,
        lowest=["first_seq"],
    )
