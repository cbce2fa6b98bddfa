"""Queries on listen events: counters, windows, audiences and sequences."""

from pyspark.sql import DataFrame, SparkSession

from needledrop.analytics import audience, lateness, sequences, subscriptions
from needledrop.plans.workspace import scratch_folder
from needledrop.queries.inputs import listen_topic
from needledrop.recommend.serving import answer_counts
from needledrop.sinks.tables import SnapshotTable
from needledrop.sources.events import decode_listens
from needledrop.sources.tables import read_table, stream_table
from needledrop.streaming import counters, listening, windows
from needledrop.streaming.jobs import JobSettings


def identified_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count plays per signed-in listener, skipping and reporting malformed records."""
    records = listen_topic(spark, folder).stream()
    return counters.start_identified_counts(
        records, JobSettings.scratch(spark)
    ).result()


def user_play_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: emit the listener's updated play count after each event."""
    records = listen_topic(spark, folder).stream()
    return counters.start_play_counter(
        records, JobSettings.scratch(spark), "user"
    ).result()


def artist_play_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: emit the artist's updated play count after each event."""
    records = listen_topic(spark, folder).stream()
    return counters.start_play_counter(
        records, JobSettings.scratch(spark), "artist"
    ).result()


def user_artist_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: maintain changelog-backed play counters per listener and per artist."""
    settings = JobSettings.scratch(spark)
    changelogs = counters.changelog_folders(spark, f"{settings.output}/changelogs")
    job = counters.start_counters(
        listen_topic(spark, folder).stream(), settings, changelogs
    )
    return job.result().drop("restored_count")


def counter_restore_continue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: restore both play counters from an existing changelog and resume from the topic."""
    job = counters.start_counters(
        listen_topic(spark, folder).stream(),
        JobSettings.scratch(spark),
        restore_from=read_table(spark, folder, "count_changelog"),
    )
    return job.result()


def lookup_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Serve play-count lookups from the listen topic, returning zero for unknown listeners."""
    counts = audience.count_plays_per_user(listen_topic(spark, folder).read())
    return answer_counts(read_table(spark, folder, "lookup_requests"), counts)


def user_song_counts_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count songs per listener using a SQL view over the schemaless topic."""
    records = listen_topic(spark, folder).stream()
    return counters.start_song_counts_view(records, JobSettings.scratch(spark)).result()


def live_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count events per location."""
    records = listen_topic(spark, folder).stream()
    return counters.start_location_counts(records, JobSettings.scratch(spark)).result()


def level_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count events per subscription level in one-minute tumbling event-time windows."""
    return windows.start_window_updates(
        _stream_listen_levels(spark, folder), JobSettings.scratch(spark)
    ).result()


def level_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count events per subscription level in one-minute windows sliding by 30 seconds."""
    listens = _stream_listen_levels(spark, folder)
    settings = JobSettings.scratch(spark)
    return windows.start_window_updates(listens, settings, slide="30 seconds").result()


def level_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: emit each minute's count per level once, when a two-minute watermark finalizes it."""
    return windows.start_closed_windows(
        _stream_listen_levels(spark, folder), JobSettings.scratch(spark)
    ).result()


def level_watermark_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count archived events per level and minute; a two-minute watermark bounds state."""
    listens = stream_table(spark, folder, "listens")
    settings = JobSettings.scratch(spark)
    job = windows.start_window_updates(
        listens, settings, watermark=windows.WATERMARK_DELAY
    )
    return job.result()


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find archived events a two-minute watermark may drop, and the delay needed to keep each."""
    return lateness.find_late_events(read_table(spark, folder, "listens"))


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the delay from event time to arrival, for watermark tuning."""
    return lateness.compute_delay_percentiles(listen_topic(spark, folder).read())


def traffic_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: count topic arrivals per minute and flag spikes against the previous 30 minutes."""
    records = listen_topic(spark, folder).stream()
    return listening.start_spike_alerts(records, JobSettings.scratch(spark)).result()


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: sessionize each listener's events with a 30-minute inactivity gap."""
    listens = stream_table(spark, folder, "listens")
    return listening.start_sessions(listens, JobSettings.scratch(spark)).result()


def hourly_trending_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: rank each hour's top ten artists by plays, with their previous hour's counts."""
    listens = stream_table(spark, folder, "listens")
    return listening.start_hourly_chart(listens, JobSettings.scratch(spark)).result()


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: estimate distinct listeners per artist using bounded state."""
    listens = stream_table(spark, folder, "listens")
    return listening.start_artist_listeners(
        listens, JobSettings.scratch(spark)
    ).result()


def running_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Add the listener's running play count to each archived listen event."""
    return audience.with_running_play_count(
        read_table(spark, folder, "listens"), "user_id"
    )


def running_artist_count(spark: SparkSession, folder: str) -> DataFrame:
    """Add the artist's running play count to each archived listen event."""
    return audience.with_running_play_count(
        read_table(spark, folder, "listens"), "artist"
    )


def daily_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and active, paying, new and returning listeners per day."""
    return audience.compute_daily_audience(read_table(spark, folder, "listens"))


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's free and paid periods with their validity intervals (SCD Type 2)."""
    return subscriptions.build_subscription_periods(
        read_table(spark, folder, "listens")
    )


def approx_audience_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save distinct-listener sketches per day and location to `output` and roll them up."""
    sketches = audience.build_day_location_sketches(
        read_table(spark, folder, "listens")
    )
    sketch_table = SnapshotTable(
        spark, output or scratch_folder(spark), sketches.schema
    )
    sketch_table.publish(sketches)
    return audience.roll_up_audience(sketch_table.read())


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter tracks with at least 0.5% of all listens, using fixed memory."""
    return audience.find_heavy_hitter_tracks(read_table(spark, folder, "listens"))


def next_track_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three tracks most often played immediately after each track."""
    return sequences.get_top_next_tracks(read_table(spark, folder, "listens"))


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return sequences.compute_artist_pagerank(read_table(spark, folder, "listens"))


def _stream_listen_levels(spark: SparkSession, folder: str) -> DataFrame:
    return decode_listens(listen_topic(spark, folder).stream(), "ts", "level")
