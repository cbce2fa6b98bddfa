"""Tests for streaming job behavior across micro-batches, startup and shutdown.

All events, including the malformed payloads, are synthetic.
"""

import dataclasses
import threading
import time
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from needledrop import schemas
from needledrop.functions.times import arrival_order
from needledrop.sinks import tables
from needledrop.sinks.tables import VersionedTable
from needledrop.sinks.views import open_view
from needledrop.sources.events import decode_interactions, decode_listens
from needledrop.sources.topics import FolderTopic
from needledrop.streaming import counters, ingest, listening, preferences, windows
from needledrop.streaming.console import start_console_sink
from needledrop.streaming.jobs import StreamJob, start_materialized_view
from needledrop.streaming.processors import start_keyed_processor
from needledrop.streaming.retries import start_retry_filter
from tests.support import (
    append_parquet_file,
    to_multiset,
    configured,
    frame,
    make_topic_record,
    records,
    collect_shuffle_metrics,
)


class FakeTopic:
    """A file-backed topic that delivers each `send` call as one micro-batch."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder, self.sent = folder, 0
        self.stream = FolderTopic(spark, str(folder), files_per_batch=1).stream()

    def send(self, *payloads) -> None:
        append_parquet_file(self.folder, records(payloads, self.sent))
        self.sent += len(payloads)

    def send_times(self, *batches: list[int]) -> None:
        for timestamps in batches:
            self.send(*[{"ts": ts, "userId": "7"} for ts in timestamps])


@pytest.fixture
def feed(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


def counts_by_window_start(df) -> dict[int, int]:
    window_counts = df.select(unix_seconds("window_start"), "event_count").collect()
    assert len(dict(window_counts)) == len(window_counts)
    return dict(window_counts)


def count_state_rows(job: StreamJob) -> int:
    return job.query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_closed_window_is_emitted_once_and_evicted_from_state(feed, settings):
    def run_job() -> StreamJob:
        return windows.start_closed_windows(
            decode_listens(feed.stream), settings
        ).wait()

    feed.send_times([10, 70, 1_741_000_000_000], [20, 240])
    assert counts_by_window_start(run_job().read()) == {0: 2, 60: 1}
    feed.send_times([30, 130], [600])
    job = run_job()
    assert counts_by_window_start(job.read()) == {0: 2, 60: 1, 120: 1, 240: 1}
    assert count_state_rows(job) == 1


@pytest.mark.parametrize(
    ("watermark", "first_minute", "kept"), [(None, 2, 5), ("2 minutes", 1, 1)]
)
def test_late_events_are_dropped_only_with_watermark(
    feed, settings, watermark, first_minute, kept
):
    feed.send_times([10, 70, 400], [401], [30, 290, 600])
    listens_df = decode_listens(feed.stream)
    job = windows.start_window_updates(listens_df, settings, watermark=watermark).wait()
    assert counts_by_window_start(job.read()) == {
        0: first_minute,
        60: 1,
        240: 1,
        360: 2,
        600: 1,
    }
    assert count_state_rows(job) == kept


def test_window_length_and_time_unit_are_configurable(feed, settings):
    feed.send_times([1_000, 3_599_999, 3_600_000])
    listens_df = decode_listens(feed.stream)
    job = windows.start_window_updates(
        listens_df, settings, length="1 hour", unit="milliseconds"
    )
    assert counts_by_window_start(job.result()) == {0: 2, 3600: 1}


@pytest.mark.parametrize(
    ("mode", "published"), [("update", ["b"]), ("complete", ["a", "b"])]
)
def test_output_mode_selects_changed_rows_or_full_table(
    spark, feed, settings, mode, published
):
    feed.send({"location": "a"}, {"location": "b"})
    feed.send({"location": "b"})
    job = counters.start_location_counts(feed.stream, settings, mode).wait()
    [second_batch_path] = Path(job.folder).glob("v1_*")
    assert to_multiset(
        spark.read.parquet(str(second_batch_path)), "location"
    ) == to_multiset(zip(published))
    assert to_multiset(job.read()) == to_multiset([("a", 1), ("b", 2)])


def test_artist_view_drops_pair_when_score_is_no_longer_positive(spark, feed, settings):
    def send_and_read_view(*actions: tuple[str, str]) -> list[tuple]:
        feed.send(
            *[
                {"artist_name": artist, "action_type": action}
                for artist, action in actions
            ]
        )
        preferences.artist_view().start(
            decode_interactions(feed.stream), settings
        ).wait()
        view_df = spark.sql("SELECT artist_name, artist_score FROM artist_preferences")
        return [tuple(row) for row in view_df.collect()]

    assert send_and_read_view(("A", "play"), ("B", "like")) == [("B", 3), ("A", 1)]
    assert send_and_read_view(("B", "dislike")) == [("A", 1)]


def test_late_event_merges_two_sessions(feed, settings):
    def send_and_read_sessions(timestamps: list[int]):
        feed.send_times(timestamps)
        job = listening.start_sessions(decode_listens(feed.stream), settings)
        return to_multiset(job.result(), "first_ts", "last_ts", "event_count")

    assert send_and_read_sessions([0, 3600, 5401]) == to_multiset(
        [(0, 0, 1), (3600, 3600, 1), (5401, 5401, 1)]
    )
    assert send_and_read_sessions([1800]) == to_multiset(
        [(0, 3600, 3), (5401, 5401, 1)]
    )


def test_keyed_processor_maintains_custom_state(feed, settings):
    feed.send_times([1, 4], [2, 1])

    def add_flag(flags: int, event: dict) -> tuple[int, dict]:
        return flags | event["ts"], event | {"flags": flags | event["ts"]}

    output_schema = schemas.fields(record_offset=schemas.LONG, flags=schemas.LONG)
    listens_df = decode_listens(feed.stream)
    job = start_keyed_processor(
        "flags", listens_df, ["user_id"], 0, add_flag, output_schema, settings
    )
    assert to_multiset(job.result()) == to_multiset([(0, 1), (1, 5), (2, 7), (3, 7)])


def test_custom_state_survives_crash_and_distinguishes_null_from_empty_keys(
    feed, settings
):
    def emit_previous_ts(history: list, event: dict) -> tuple[list, dict | None]:
        history.append(event["ts"])
        return history, (
            {"user": event["user_id"], "ts": history[-2]} if history[1:] else None
        )

    def start_job() -> StreamJob:
        output_schema = schemas.fields(user=schemas.TEXT, ts=schemas.LONG)
        listens_df = decode_listens(feed.stream)
        return start_keyed_processor(
            "lag",
            listens_df,
            ["user_id"],
            [],
            emit_previous_ts,
            output_schema,
            settings,
        )

    feed.send({"ts": 2**62 + 1}, {"ts": 2, "userId": ""}, {"ts": 3})
    for commit_file in Path(start_job().wait().checkpoint).glob("commits/*"):
        commit_file.unlink()
    feed.send({"userId": ""}, {})
    assert to_multiset(start_job().result()) == to_multiset(
        [(None, 2**62 + 1), ("", 2), (None, 3)]
    )


def start_listen_history_job(stream_df, settings, **options) -> StreamJob:
    """Start a job that emits the user's running count and previous offset for each listen."""

    def update_history(state: dict, event: dict) -> tuple[dict, dict]:
        previous_offset = state["offset"]
        state.update(number=state["number"] + 1, offset=event["record_offset"])
        return state, state | {"before": previous_offset}

    output_schema = schemas.fields(
        **dict.fromkeys(["offset", "number", "before"], schemas.LONG)
    )
    listens_df = decode_listens(stream_df, "userId")
    initial_state = {"number": 0, "offset": None}
    return start_keyed_processor(
        "trails",
        listens_df,
        ["user_id"],
        initial_state,
        update_history,
        output_schema,
        settings,
        **options,
    )


def test_key_groups_bound_state_updates_for_high_cardinality_keys(feed, settings):
    feed.send(*[{"userId": str(user)} for user in range(5000)])
    job = start_listen_history_job(feed.stream, settings)
    assert to_multiset(job.result()) == to_multiset(
        (offset, 1, None) for offset in range(5000)
    )
    assert job.query.lastProgress.stateOperators[0].numRowsUpdated <= 4096


def test_key_group_preserves_per_key_state_and_order_across_restarts(feed, settings):
    batches = [
        ["a", None, "", "idle", "a"],
        ["hot", "a", "hot", None] * 6000,
        ["idle", "", "hot"],
    ]
    for users in batches:
        append_parquet_file(
            feed.folder, records([{"userId": user} for user in users], feed.sent)[::-1]
        )
        feed.sent += len(users)
        job = start_listen_history_job(feed.stream, settings, key_groups=1).wait()

    expected = []
    listen_counts = Counter()
    last_offsets = {}
    for offset, user in enumerate(user for users in batches for user in users):
        listen_counts[user] += 1
        expected.append((offset, listen_counts[user], last_offsets.get(user)))
        last_offsets[user] = offset
    assert to_multiset(job.read()) == to_multiset(expected)


def test_rejects_checkpoint_with_mismatched_or_missing_key_groups(feed, settings):
    feed.send_times([1])
    job = start_listen_history_job(feed.stream, settings, key_groups=2).wait()
    with pytest.raises(ValueError, match="has 2 key groups, not 3"):
        start_listen_history_job(feed.stream, settings, key_groups=3)
    Path(job.checkpoint, "key-groups.json").unlink()
    with pytest.raises(ValueError, match="has no key groups"):
        start_listen_history_job(feed.stream, settings, key_groups=2)


@pytest.mark.parametrize("order", [[], ["id"]])
def test_counters_on_published_topic_are_independent_of_batching(
    spark, tmp_path, settings, order
):
    messages_df = spark.range(0, 900, 1, 3).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 40)) AS record_key",
        "to_json(struct(string(id % 7) AS artist)) AS record_value",
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert len(topic.publish(messages_df, order).inputFiles()) > 1
    topic.publish(messages_df.limit(50))

    play_counts, expected = Counter(), []
    for row in decode_listens(topic.read()).orderBy(*arrival_order()).collect():
        play_counts[row.artist] += 1
        expected.append((row.record_offset, play_counts[row.artist]))
    result_df = counters.start_play_counter(topic.stream(), settings, "artist").result()
    assert to_multiset(result_df, "record_offset", "songplays") == to_multiset(expected)


def test_order_sensitive_job_fails_on_out_of_order_offsets(feed, settings):
    append_parquet_file(
        feed.folder, [make_topic_record({}, 0), make_topic_record({}, 5)]
    )
    counters.start_play_counter(feed.stream, settings).wait()
    append_parquet_file(
        feed.folder, [make_topic_record({}, 3), make_topic_record({}, 9)]
    )
    with pytest.raises(
        StreamingQueryException, match="went back from 5 to 3 in partition 0"
    ):
        counters.start_play_counter(feed.stream, settings).wait()


def test_updates_state_only_for_keys_in_batch(feed, settings):
    feed.send(*[{"userId": user} for user in range(500)])
    feed.send({"userId": 7})
    job = counters.start_play_counter(feed.stream, settings).wait()
    [state_metrics] = job.query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (500, 1)


def test_micro_batch_catalog_join_splits_skewed_partition(spark, feed, settings):
    def enrich(batch_df, batch_id):
        joined_df = batch_df.join(
            spark.range(9000).selectExpr("id AS track_id"), "track_id", "left"
        )
        joined_df.collect()
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())

    plans = []
    for _ in range(4):
        feed.send(*[{"track_id": i if i % 3 else 0} for i in range(3000)])
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    listens_df = decode_listens(
        FolderTopic(spark, str(feed.folder)).stream(), "track_id"
    )
    with configured(spark, skew_join_conf):
        StreamJob(spark, "enriching", settings).each_batch(listens_df, enrich).wait()
    assert "skew=true" in plans[0]


def test_retry_in_lagging_partition_is_deduplicated(feed, settings, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    for record in [
        make_topic_record("a", 0),
        make_topic_record("b", 1, at=9 * 86_400),
        make_topic_record("a", 0, partition=1, at=5),
    ]:
        append_parquet_file(feed.folder, [record])
    assert to_multiset(
        start_retry_filter(feed.stream, settings).result(), "partition_id"
    ) == {(0,): 2}


def test_retry_filter_expires_old_fingerprints_and_keeps_late_records(feed, settings):
    seconds_per_day = 86_400
    append_parquet_file(
        feed.folder,
        [make_topic_record("a", 0), make_topic_record("b", 1, at=seconds_per_day)],
    )
    append_parquet_file(
        feed.folder, [make_topic_record("b", 2, at=seconds_per_day + 1)]
    )
    append_parquet_file(
        feed.folder,
        [
            make_topic_record("a", offset, partition=1, at=seconds)
            for offset, seconds in enumerate([590, 610])
        ],
    )
    job = start_retry_filter(feed.stream, settings, memory_seconds=3600)
    assert to_multiset(job.result(), "partition_id", "record_offset") == to_multiset(
        [(0, 0), (0, 1), (1, 0)]
    )


@pytest.mark.parametrize("memory_seconds", [None, 3600])
def test_retry_filter_shuffles_payloads_once(spark, feed, settings, memory_seconds):
    feed.send("twice", "twice", *range(20))
    with patch.object(tables.AppendTable, "append") as mock_append:
        start_retry_filter(feed.stream, settings, memory_seconds=memory_seconds).wait()
    shuffles = collect_shuffle_metrics(
        spark, lambda: mock_append.call_args_list[0].args[0]
    )
    expected_row_count = 1 if memory_seconds is None else 21
    assert [
        row_count for columns, row_count in shuffles if "record_value" in columns
    ] == [expected_row_count]
    if memory_seconds is None:
        assert [
            row_count for columns, row_count in shuffles if "all_copies" in columns
        ] == [1]


@pytest.mark.parametrize("memory_seconds", [None, 3600])
def test_retry_filter_handles_null_and_empty_fields_across_restart(
    feed, settings, memory_seconds
):
    null_broker_time = {"broker_time": None}
    first_batch = [
        make_topic_record(None, 0),
        make_topic_record(b"", 1),
        make_topic_record(None, 2, key=b""),
        make_topic_record("a", 3) | null_broker_time,
    ]
    duplicates = [
        make_topic_record(None, 0),
        make_topic_record(None, 4, at=600),
        make_topic_record("a", 5) | null_broker_time,
    ]
    append_parquet_file(feed.folder, duplicates + first_batch)
    start_retry_filter(feed.stream, settings, memory_seconds=memory_seconds).wait()

    second_batch = [
        make_topic_record("a", 6),
        make_topic_record(b"", 7, at=602),
        make_topic_record(None, 10, at=1801),
    ]
    duplicates = [
        make_topic_record("a", 8) | null_broker_time,
        make_topic_record(None, 9, at=1200),
        make_topic_record(None, 2, key=b""),
    ]
    append_parquet_file(feed.folder, duplicates + second_batch)
    job = start_retry_filter(feed.stream, settings, memory_seconds=memory_seconds)
    assert to_multiset(job.result()) == to_multiset(
        frame(job.spark, first_batch + second_batch, schemas.RECORD)
    )


@pytest.mark.parametrize("buckets", [1, 8, 2**20])
def test_unique_records_are_emitted_once_despite_bucket_collisions(
    feed, settings, monkeypatch, buckets
):
    monkeypatch.setattr("needledrop.streaming.retries._BUCKETS", buckets)
    unique_records = [
        *records(range(20)),
        make_topic_record(b"", 20),
        make_topic_record("a", 21) | {"broker_time": None},
    ]
    retried_records = [
        make_topic_record(None, 22),
        make_topic_record("b", 23, at=599),
        make_topic_record("c", 24) | {"broker_time": None},
    ]
    append_parquet_file(
        feed.folder,
        [
            *unique_records,
            *retried_records,
            *retried_records,
            make_topic_record("b", 25, at=601),
        ],
    )
    job = start_retry_filter(feed.stream, settings)
    assert to_multiset(job.result()) == to_multiset(
        frame(job.spark, unique_records + retried_records, schemas.RECORD)
    )


def test_new_session_opens_materialized_view_by_path_and_name(spark, feed, settings):
    like_event = {"artist_name": "A", "action_type": "like", "unit_price": 0.99}
    feed.send(
        like_event,
        like_event | {"unit_price": 1.0},
        {"artist_name": "B", "action_type": "skip"},
    )
    preferences.artist_view().start(decode_interactions(feed.stream), settings).wait()
    view = open_view(spark.newSession(), settings.output, "artist_preferences")
    assert to_multiset(view.read()) == to_multiset([(None, "A", 2, 6, 1.0)])
    with pytest.raises(FileNotFoundError, match="no view"):
        open_view(spark, settings.output, "unknown")


def test_open_view_rejects_unregistered_presenter(spark, feed, settings):
    totals_df = feed.stream.groupBy("topic").count()
    start_materialized_view(
        "private", totals_df, ["topic"], settings, lambda df: df
    ).wait()
    with pytest.raises(LookupError, match="presenter"):
        open_view(spark, settings.output, "private")


@pytest.mark.parametrize(
    ("mode", "second"), [("update", ("b", 2)), ("complete", ("a", 1))]
)
def test_console_sink_records_first_rows_of_each_batch(feed, settings, mode, second):
    feed.send({"location": "a"})
    feed.send({"location": "b"}, {"location": "b"})
    counts_df = decode_listens(feed.stream).groupBy("location").count()
    counts_df = counts_df.orderBy("location") if mode == "complete" else counts_df
    result_df = start_console_sink(
        "locations", counts_df, settings, mode, rows=1
    ).result()
    assert to_multiset(result_df) == to_multiset([(1, 1, "a", 1), (2, 1, *second)])


def test_malformed_records_are_reported_in_separate_table(feed, settings):
    feed.send({"userId": 7}, b"oops", {"userId": "7"}, {"userId": ""}, [1])
    job = counters.start_identified_counts(feed.stream, settings).wait()
    assert to_multiset(job.read()) == to_multiset([("7", 2)])
    malformed_df = job.read("unreadable_records")
    assert to_multiset(malformed_df, "record_value", "reason") == to_multiset(
        [(b"oops", "not_json")]
    )


def test_continuous_job_is_readable_between_batches_and_stops_cleanly(
    spark, feed, settings
):
    def wait_for_rows(expected: list[tuple]) -> bool:
        deadline = time.monotonic() + 120
        while to_multiset(spark.table("user_song_counts")) != to_multiset(expected):
            if time.monotonic() > deadline:
                return False
            time.sleep(0.2)
        return True

    continuous_settings = dataclasses.replace(
        settings, continuous=True, interval="200 milliseconds"
    )
    job = counters.start_song_counts_view(feed.stream, continuous_settings)
    try:
        assert wait_for_rows([])
        for total in (1, 2):
            feed.send({"userId": 7})
            assert wait_for_rows([("7", total)])
    finally:
        job.stop()
    assert not job.query.isActive and job.query.exception() is None
    assert Path(job.checkpoint, "commits", "1").exists()


def test_job_with_backlog_stops_on_request_and_resumes(feed, settings):
    feed.send_times(*[[1]] * 6)
    stop_event = threading.Event()
    stop_event.set()
    continuous_settings = dataclasses.replace(
        settings, continuous=True, interval="0 seconds"
    )
    job = counters.start_location_counts(feed.stream, continuous_settings)
    while job.query.isActive and not job.query.lastProgress:
        time.sleep(0.05)
    assert job.wait(until=stop_event).query.exception() is None
    assert job.read().first().event_count < 6
    assert (
        counters.start_location_counts(feed.stream, settings)
        .result()
        .first()
        .event_count
        == 6
    )


def test_job_terminates_when_any_sink_fails(spark, feed, settings):
    def failing_sink(batch_df, batch_id):
        raise OSError("the disk is gone")

    feed.send({})
    job = StreamJob(
        spark, "two_outputs", dataclasses.replace(settings, continuous=True)
    )
    job.each_batch(feed.stream, lambda batch_df, batch_id: None, failing_sink)
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        job.wait()
    assert not job.query.isActive


def test_ingest_raises_on_malformed_payload_in_fail_mode(feed, settings):
    feed.send(b"oops")
    with pytest.raises(StreamingQueryException, match="no JSON object"):
        ingest.start_listen_ingest(feed.stream, settings, on_bad="fail").wait()


@pytest.mark.parametrize(
    ("moved", "complaint"),
    [("checkpoint", "was not written with"), ("output", "is missing")],
)
def test_restart_rejects_mismatched_output_and_checkpoint(
    feed, settings, moved, complaint
):
    feed.send({})
    ingest.start_listen_ingest(feed.stream, settings).wait()
    mismatched_settings = dataclasses.replace(
        settings, **{moved: f"{settings.output}-elsewhere"}
    )
    with pytest.raises(ValueError, match=complaint):
        ingest.start_listen_ingest(feed.stream, mismatched_settings)


@pytest.mark.parametrize("failing_write", ["/v0_", "/v1_"])
def test_output_is_exactly_once_after_mid_batch_crash(feed, settings, failing_write):
    original_commit = VersionedTable.commit

    def commit_or_crash(table, part):
        if failing_write in part.path:
            raise OSError("the disk is gone")
        return original_commit(table, part)

    feed.send_times([1, 2], [3], [4])
    with patch.object(VersionedTable, "commit", commit_or_crash):
        with pytest.raises(StreamingQueryException, match="the disk is gone"):
            counters.start_play_counter(feed.stream, settings).wait()
    result_df = counters.start_play_counter(feed.stream, settings).result()
    assert to_multiset(result_df, "record_offset", "songplays") == to_multiset(
        [(0, 1), (1, 2), (2, 3), (3, 4)]
    )


def test_each_batch_skips_empty_batches(spark, feed, settings):
    feed.send_times([1], [], [2, 3])
    batch_sizes = {}
    job = StreamJob(spark, "sizes", settings)
    job.each_batch(
        feed.stream,
        lambda batch_df, batch_id: batch_sizes.update({batch_id: batch_df.count()}),
    ).wait()
    assert batch_sizes == {0: 1, 2: 2}


def test_show_writes_batches_to_console(spark, feed, settings):
    feed.send_times([1, 2])
    job = (
        StreamJob(spark, "console", settings)
        .show(decode_listens(feed.stream, "ts"))
        .wait()
    )
    assert job.query.lastProgress["sink"]["numOutputRows"] == 2
