"""Tests that streaming job output is independent of micro-batch boundaries and restarts.

Each job first processes two thirds of its edge-case input in two micro-batches. The last batch's
checkpoint commit is then deleted to simulate a crash right after the outputs were written, and
the job is restarted with an empty file followed by the remaining third.
"""

from pathlib import Path

import pytest

from needledrop import schemas
from needledrop.analytics.changelog import restore_counts
from needledrop.functions.scoring import with_scores
from needledrop.queries.statements import expected_sql
from needledrop.sinks import tables
from needledrop.sources.events import decode_interactions, decode_listens
from needledrop.sources.tables import read_table, stream_table
from needledrop.streaming import (
    counters,
    ingest,
    listening,
    preferences,
    recommender,
    windows,
)
from needledrop.streaming.reactions import start_reaction_matches
from needledrop.streaming.retries import start_retry_filter
from tests import awkward
from tests.support import append_parquet_file, assert_matches_sql, to_multiset

LISTEN_RECORD_JOBS = {
    "identified_play_counts": counters.start_identified_counts,
    "user_play_counter": counters.start_play_counter,
    "user_song_counts_view": counters.start_song_counts_view,
    "live_location_counts": counters.start_location_counts,
    "listen_stream_ingest": ingest.start_listen_ingest,
    "traffic_spike_alerts": listening.start_spike_alerts,
}
OTHER_TABLE_JOBS = {
    "dedupe_retried_records": ("interaction_records", start_retry_filter),
    "seen_tracks_upsert": ("interactions", preferences.start_seen_tracks),
    "play_reaction_matches": ("player_actions", start_reaction_matches),
    "listening_sessions": ("listens", listening.start_sessions),
    "hourly_trending_artists": ("listens", listening.start_hourly_chart),
}


@pytest.fixture
def interrupted(spark, settings, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)

    def run_with_restart(table: str, start):
        def process_batches(*batches):
            for batch in batches:
                append_parquet_file(
                    tmp_path / f"{table}.parquet", batch[::-1], schemas.TABLES[table]
                )
            return start(
                stream_table(spark, str(tmp_path), table, files_per_batch=1)
            ).wait()

        rows = awkward.tables()[table]
        batch_size = len(rows) // 3
        process_batches(rows[:batch_size], rows[batch_size : 2 * batch_size])
        commit_files = list(Path(settings.checkpoint).glob("*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return process_batches([], rows[2 * batch_size :])

    return run_with_restart


@pytest.fixture
def expect(awkward_folder):
    return lambda result_df, query: assert_matches_sql(
        result_df, expected_sql(query), awkward_folder
    )


@pytest.mark.parametrize("query", LISTEN_RECORD_JOBS)
def test_listen_record_jobs_match_sql_after_restart(
    interrupted, expect, settings, query
):
    job = interrupted(
        "listen_records",
        lambda stream_df: LISTEN_RECORD_JOBS[query](stream_df, settings),
    )
    expect(job.read(), query)


@pytest.mark.parametrize("query", OTHER_TABLE_JOBS)
def test_other_table_jobs_match_sql_after_restart(interrupted, expect, settings, query):
    table, start = OTHER_TABLE_JOBS[query]
    expect(
        interrupted(table, lambda stream_df: start(stream_df, settings)).read(), query
    )


@pytest.mark.parametrize(
    ("table", "start"),
    [
        ("listen_records", counters.start_identified_counts),
        ("interaction_records", start_retry_filter),
        ("player_actions", start_reaction_matches),
    ],
)
def test_stateful_jobs_use_state_store(spark, settings, awkward_folder, table, start):
    job = start(stream_table(spark, awkward_folder, table), settings).wait()
    assert (
        sum(operator.numRowsTotal for operator in job.query.lastProgress.stateOperators)
        > 0
    )


@pytest.mark.parametrize(
    ("query", "start"),
    [
        ("recommendation_unlocks", preferences.start_unlock_notices),
        ("user_profile_state", recommender.start_profile_summaries),
    ],
)
def test_per_user_state_is_recovered_after_restart(
    interrupted, expect, settings, query, start
):
    job = interrupted(
        "interactions", lambda stream_df: start(with_scores(stream_df), settings)
    )
    expect(job.read(), query)


def test_backfill_is_merged_exactly_once(
    spark, interrupted, expect, settings, awkward_folder
):
    def start(stream_df):
        archive_df = with_scores(read_table(spark, awkward_folder, "interactions"))
        return preferences.start_backfilled_scores(
            archive_df, decode_interactions(stream_df), settings
        )

    expect(
        interrupted("interaction_records", start).read(), "preference_backfill_merge"
    )


def test_sliding_windows_match_sql_after_restart(interrupted, expect, settings):
    def start(stream_df):
        return windows.start_window_updates(
            decode_listens(stream_df), settings, slide="30 seconds"
        )

    expect(interrupted("listen_records", start).read(), "level_sliding_counts")


def test_complete_output_mode_matches_sql_after_restart(interrupted, expect, settings):
    def start(stream_df):
        return counters.start_location_counts(stream_df, settings, mode="complete")

    expect(interrupted("listen_records", start).read(), "live_location_counts")


def test_counters_can_be_rebuilt_from_changelogs(spark, interrupted, expect, settings):
    changelogs = counters.changelog_folders(spark, f"{settings.output}/changelogs")
    job = interrupted(
        "listen_records",
        lambda stream_df: counters.start_counters(stream_df, settings, changelogs),
    )
    expect(job.read().drop("restored_count"), "user_artist_counters")
    for counter, topic in changelogs.items():
        rebuilt_df = restore_counts(topic.read()).drop("topic")
        assert to_multiset(rebuilt_df) == to_multiset(spark.table(f"{counter}_plays"))


def test_restored_counts_are_applied_exactly_once(
    spark, interrupted, expect, settings, awkward_folder
):
    def start(stream_df):
        changelog_df = read_table(spark, awkward_folder, "count_changelog")
        return counters.start_counters(stream_df, settings, restore_from=changelog_df)

    expect(interrupted("listen_records", start).read(), "counter_restore_continue")


def test_every_interaction_is_either_scored_or_rejected(
    spark, interrupted, expect, settings, awkward_folder
):
    job = interrupted(
        "interaction_records",
        lambda stream_df: ingest.start_interaction_ingest(stream_df, settings),
    )
    expect(job.read("scored"), "interaction_stream_ingest")
    input_df = read_table(spark, awkward_folder, "interaction_records")
    unscored_df = input_df.join(
        job.read("scored"), list(schemas.RECORD_POSITION), "left_anti"
    )
    assert to_multiset(job.read("rejects")) == to_multiset(
        unscored_df, *schemas.RECORD.names
    )


def test_every_record_is_passed_or_quarantined(
    spark, interrupted, settings, awkward_folder
):
    job = interrupted(
        "listen_records", lambda stream_df: ingest.start_quarantine(stream_df, settings)
    )
    output_rows = to_multiset(job.read("passed")) + to_multiset(
        job.read("quarantined").drop("reason")
    )
    assert output_rows == to_multiset(
        read_table(spark, awkward_folder, "listen_records")
    )
