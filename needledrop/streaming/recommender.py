"""Streaming recommender and the user profiles it is based on.

Each profile is stored as many rows in Spark's state store, keyed by artist and by track, rather
than as one growing value per user. This spreads a hot key, such as a shared account, across many
tasks, and each micro-batch reads only the rows that its events update.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from needledrop.functions.scoring import ACTION_SCORES, MIN_INTERACTIONS
from needledrop.operators.joins import null_safe_join, join_static
from needledrop.recommend import offers
from needledrop.recommend.picks import (
    USER_KEYS,
    USER_ARTIST_KEYS,
    rank_tracks_by_artist,
    as_activity,
)
from needledrop.sinks.tables import KeyedTable
from needledrop.sinks.views import View, presenter
from needledrop.sources.events import decode_interactions
from needledrop.streaming import preferences
from needledrop.streaming.jobs import JobSettings, StreamJob, start_materialized_view
from needledrop.streaming.keyed_state import foreach_batch_with_totals
from needledrop.streaming.ordering import BY_ARRIVAL, BatchState

_RECOMMENDER_NAME = "recommendations"


class _CatalogCache:
    """TTL cache of the ranked tracks per artist (`shelves`) and their checksum (`digest`)."""

    def __init__(self, loader: Callable[[], DataFrame], seconds: float):
        self._load = loader
        self._seconds = seconds
        self._due = None
        self._reload()

    def refresh(self) -> None:
        if self._due is not None and time.monotonic() >= self._due:
            self._reload()
        self._due = self._due or time.monotonic() + self._seconds

    def _reload(self) -> None:
        self.shelves, self._due = rank_tracks_by_artist(self._load()), None
        self.digest = self.shelves.items.selectExpr(
            "nvl(bit_xor(xxhash64(*)), 0)"
        ).first()[0]


def recommendation_table(spark: SparkSession, output_dir: str) -> View:
    """Return the per-user recommendations view under `output_dir`, readable from any process."""
    path = f"{output_dir}/{_RECOMMENDER_NAME}/offers"
    table = KeyedTable(
        spark, path, offers.OFFER_SCHEMA, USER_ARTIST_KEYS, offers.OFFER_MERGE_EXPRS
    )
    return View(table, recommendations)


def start_recommender(
    records: DataFrame,
    load_catalog: Callable[[], DataFrame],
    settings: JobSettings,
    saved: DataFrame | None = None,
    scores: Mapping[str, int] = ACTION_SCORES,
    min_events: int = MIN_INTERACTIONS,
    catalog_seconds: float = 600,
) -> StreamJob:
    """Start one query that builds `recommendations` and three preference views from interactions.

    The table is seeded from `saved`, if given. Regardless of batch boundaries, the result is the
    same as recomputing recommendations after every event. `load_catalog` returns the playable
    tracks. They are reloaded every `catalog_seconds`, and all offers are recomputed if they change.
    """
    job = StreamJob(records.sparkSession, _RECOMMENDER_NAME, settings)
    table, presenter_fn = recommendation_table(job.spark, settings.output)
    if saved is not None:
        table.seed(offers.recommendations_to_offers(saved))
    job.offer_view(job.name, table, presenter_fn)

    catalog = _CatalogCache(load_catalog, catalog_seconds)
    digest_state = BatchState(job, "catalog")
    events = _prepare_events(
        decode_interactions(records, scores), catalog.shelves.items
    )
    views = [
        preferences.user_view(min_events),
        preferences.artist_view(),
        preferences.track_view(),
    ]
    view_updaters = [view.attach(job, events) for view in views]

    def process_batch(batch: DataFrame, profiles: DataFrame, batch_id: int) -> None:
        digest = digest_state.before(batch_id)
        if event_count := BY_ARRIVAL.check(job, batch, batch_id):
            catalog.refresh()
            if digest not in (None, catalog.digest):
                profiles = _with_unchanged_pairs(profiles, table.read(before=batch_id))
            digest = catalog.digest
            with ThreadPoolExecutor(len(view_updaters)) as pool:
                inherit_context = inheritable_thread_target(job.spark)
                futures = [
                    pool.submit(inherit_context(update), batch, batch_id)
                    for update in view_updaters
                ]
                updates = offers.compute_offer_updates(
                    batch, profiles, catalog.shelves, min_events, event_count
                )
                table.upsert(
                    updates.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
                )
                for future in futures:
                    future.result()
        digest_state.save(batch_id, digest)

    return foreach_batch_with_totals(
        job, events, offers.profile_totals(events), process_batch
    )


def start_profile_summaries(
    scored: DataFrame, settings: JobSettings, order: Sequence[str] = ("seq",)
) -> StreamJob:
    """Start the `user_profiles` view. Each micro-batch writes only the profile rows it updated."""
    keys = [*USER_ARTIST_KEYS, "track_id"]
    activity = as_activity(scored, struct(*order)).groupBy(*keys)
    totals = activity.agg(
        F.sum("events").alias("events"),
        F.sum("score").alias("score"),
        F.min("position").alias("position"),
    )
    return start_materialized_view(
        "user_profiles", totals, keys, settings, summarize_profiles
    )


@presenter
def recommendations(stored: DataFrame) -> DataFrame:
    return offers.best_offers(stored)


@presenter
def summarize_profiles(activity: DataFrame) -> DataFrame:
    """Return each user's event count, distinct track and artist counts, and top-scoring artist."""
    per_artist = activity.groupBy(*USER_ARTIST_KEYS).agg(
        F.sum("events").alias("events"),
        F.sum("score").alias("score"),
        F.min("position").alias("met"),
    )
    rank_key = struct((-col("score")).alias("negated_score"), "met", "artist_name")
    is_liked = (col("score") > 0) & col("artist_name").isNotNull()
    artist_stats = per_artist.groupBy(*USER_KEYS).agg(
        F.sum("events").alias("interaction_count"),
        count("artist_name").alias("artists_met"),
        F.min(when(is_liked, rank_key)).alias("top"),
    )
    track_counts = activity.groupBy(*USER_KEYS).agg(
        count_distinct("track_id").alias("seen_tracks")
    )
    return null_safe_join(artist_stats, track_counts, USER_KEYS).selectExpr(
        *USER_KEYS,
        "interaction_count",
        "seen_tracks",
        "artists_met",
        "top.artist_name AS top_artist",
        "-top.negated_score AS top_score",
    )


def _prepare_events(scored: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the catalog artist and ordering columns that `offers` expects.

    An event may misspell its artist, so its track is marked as seen under the catalog's artist
    name. Tracks released after the job started fall back to the event's artist name.
    """
    artist_lookup = tracks.selectExpr("track_id", "artist_name AS shelf_artist")
    events = scored.drop("client_time", "track_length_ms")
    return join_static(
        events, artist_lookup, "track_id", col("record_offset")
    ).withColumns(
        {
            "shelf_artist": coalesce("shelf_artist", "artist_name"),
            "position": offers.as_position(BY_ARRIVAL.columns()),
            "countdown": offers.as_position(BY_ARRIVAL.reversed_columns()),
        }
    )


def _with_unchanged_pairs(updated: DataFrame, stored: DataFrame) -> DataFrame:
    """Add stored user-artist pairs the batch did not update, so catalog changes apply to them."""
    updated_keys = updated.select(*USER_ARTIST_KEYS)
    unchanged = null_safe_join(
        offers.offers_to_profiles(stored), updated_keys, USER_ARTIST_KEYS, "left_anti"
    )
    return updated.unionByName(unchanged, allowMissingColumns=True)
