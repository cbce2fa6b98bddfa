"""Tests for topic publishing, seeking, starting offset policies and named consumers.

All records, including the malformed payloads, are synthetic.
"""

import hashlib
import json
import os
import time
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from needledrop import schemas
from needledrop.analytics.changelog import compact
from needledrop.files import Location
from needledrop.functions.headers import header_text
from needledrop.publishing.files import publish_folder
from needledrop.queries import topics as queries
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.topics import FolderTopic, KafkaTopic
from needledrop.streaming.consumers import start_json_consumer, start_reader
from tests.support import (
    append_parquet_file,
    to_multiset,
    get_data_dir,
    frame,
    make_topic_record,
    records,
    read_table_rows,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "events"


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, str(folder), partitions=3)


def collect_sorted_offsets(df) -> list[int]:
    return sorted(row.record_offset for row in df.collect())


def test_publish_preserves_partition_and_order_per_key(spark, folder):
    for first_id in (0, 300):
        messages_df = spark.range(first_id + 299, first_id - 1, -1).selectExpr(
            "array('hot', 'hot', NULL, string(id % 5))[id % 4] AS record_key",
            "string(id) AS record_value",
            "id",
        )
        topic = FolderTopic(spark, str(folder), partitions=3)
        assert topic.publish(messages_df, ["id"]).count() == 300

    published_rows = topic.read().orderBy("record_offset").collect()
    for partition in range(3):
        offsets = [
            row.record_offset for row in published_rows if row.partition_id == partition
        ]
        assert offsets == sorted(set(offsets))
    for key in {row.record_key for row in published_rows} - {None}:
        key_rows = [row for row in published_rows if row.record_key == key]
        assert len({row.partition_id for row in key_rows}) == 1
        assert key_rows == sorted(key_rows, key=lambda row: int(row.record_value))
    assert {row.partition_id for row in published_rows if row.record_key is None} == {
        0,
        1,
        2,
    }


def test_failed_publish_raises(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where the topic's parent folder should be")
    messages_df = frame(spark, [(b"x",)], "record_value binary")
    with pytest.raises(Exception, match="taken"):
        FolderTopic(spark, str(tmp_path / "taken" / "events")).publish(messages_df)


def test_reading_missing_topic_raises(topic):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        topic.read()


def test_read_uses_per_partition_starting_offsets(topic, folder):
    append_parquet_file(
        folder,
        [
            make_topic_record({}, offset, partition)
            for partition in range(3)
            for offset in (0, 4, 9)
        ],
    )
    result_df = topic.read({0: 4, 2: 5, 7: 0})
    assert to_multiset(result_df, "partition_id", "record_offset") == to_multiset(
        [(0, 4), (0, 9), (2, 9)]
    )


def test_starting_offset_policy_applies_only_without_checkpoint(
    topic, folder, settings
):
    def consume_offsets(reader_name: str, start_policy: str) -> list[int]:
        return collect_sorted_offsets(
            start_reader(reader_name, topic, settings, start_policy).result()
        )

    append_parquet_file(folder, records([1, 2]))
    with pytest.raises(LookupError, match="no position"):
        consume_offsets("oldest", "none")
    assert consume_offsets("oldest", "earliest") == [0, 1]
    assert consume_offsets("newest", "latest") == []

    append_parquet_file(
        folder, [make_topic_record(None, 2), make_topic_record(b"\xff", 0, partition=1)]
    )
    assert consume_offsets("oldest", "latest") == [0, 0, 1, 2]
    assert consume_offsets("newest", "earliest") == [0, 2]
    assert consume_offsets("newest", "none") == [0, 2]
    assert consume_offsets("replaying", "earliest") == [0, 0, 1, 2]


def test_latest_policy_skips_existing_records_in_folder_and_single_file_topics(
    spark, topic, settings
):
    topic.publish(frame(spark, [(b"before",)], "record_value binary"))
    assert start_reader("late", topic, settings, "latest").result().isEmpty()
    topic.publish(frame(spark, [(b"after",)], "record_value binary"))
    assert to_multiset(
        start_reader("late", topic, settings).result(), "record_value"
    ) == to_multiset([(b"after",)])

    single_file_topic = FolderTopic(
        spark, f"{get_data_dir('sf0.001')}/listen_records.parquet"
    )
    assert (
        start_reader("archive", single_file_topic, settings, "latest")
        .result()
        .isEmpty()
    )


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_new_files_are_consumed_regardless_of_name_or_mtime(
    topic, folder, settings, start
):
    def write_and_consume(subfolder: str, offset: int, days_old: int) -> list[int]:
        append_parquet_file(folder / subfolder, [make_topic_record({}, offset)])
        os.utime(
            next((folder / subfolder).iterdir()), (0, time.time() - days_old * 86_400)
        )
        return collect_sorted_offsets(
            start_reader("reader", topic, settings, start).result()
        )

    initial_offsets = write_and_consume("first", 0, days_old=0)
    assert write_and_consume("same file name", 1, days_old=0) == [*initial_offsets, 1]
    assert write_and_consume("written long ago", 2, days_old=9) == [
        *initial_offsets,
        1,
        2,
    ]


def test_alternating_publishers_preserve_record_order(spark, folder):
    publishers = [FolderTopic(spark, str(folder), partitions=1) for _ in range(2)]
    for i in range(4):
        publishers[i % 2].publish(frame(spark, [], "record_value binary"))
        publishers[i % 2].publish(frame(spark, [(bytes([i]),)], "record_value binary"))
    published_df = publishers[0].read()
    for sort_column in ("record_offset", "broker_time"):
        assert (
            b"".join(
                row.record_value for row in published_df.orderBy(sort_column).collect()
            )
            == b"\0\1\2\3"
        )


def test_unordered_publish_runs_in_single_stage(spark, topic):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "publishing")
    try:
        topic.publish(spark.range(1000).selectExpr("string(id) AS record_value"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    [job_id] = sc.statusTracker().getJobIdsForGroup("publishing")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1


def test_uncommitted_publish_is_not_visible_to_readers(spark, topic, settings):
    topic.publish(frame(spark, [(b"whole",)], "record_value binary"))
    with patch.object(Location, "rename", side_effect=OSError), pytest.raises(OSError):
        topic.publish(frame(spark, [(b"cut short",)], "record_value binary"))
    for result_df in (topic.read(), start_reader("reader", topic, settings).result()):
        assert to_multiset(result_df, "record_value") == to_multiset([(b"whole",)])


def test_consumer_skips_failed_records_and_resumes(topic, folder, settings):
    def run_consumer():
        return start_json_consumer(
            "inverter",
            topic,
            lambda payload: {
                "share": 12 // payload["parts"],
                "note": payload.get("note"),
            },
            schemas.fields(share=schemas.INT, note=schemas.TEXT),
            settings,
        ).wait()

    append_parquet_file(
        folder,
        records([{"parts": 3}, {"parts": 0}, b"{", {"parts": 4, "note": ["no text"]}]),
    )
    assert to_multiset(
        run_consumer().read("handled"), "record_offset", "share"
    ) == to_multiset([(0, 4)])
    append_parquet_file(
        folder,
        records([{"parts": 2, "note": "\ud800"}, {"parts": 6, "note": "\u00e9"}], 4),
    )
    job = run_consumer()
    assert to_multiset(job.read("handled")) == to_multiset(
        [(0, 0, 4, None), (0, 5, 2, "\u00e9")]
    )
    assert collect_sorted_offsets(job.read("skipped")) == [1, 2, 3, 4]


def test_player_events_serialize_all_fields_including_nulls(
    spark, awkward_folder, caplog
):
    caplog.set_level("INFO", "needledrop")
    catalog = {
        row.track_id: row for row in playable_tracks(spark, awkward_folder).collect()
    }
    actions = {
        row["action_id"]: row
        for row in read_table_rows(awkward_folder, "player_actions")
    }
    published_rows = queries.player_event_publish(spark, awkward_folder).collect()
    playable_action_ids = [
        action_id
        for action_id, action in actions.items()
        if action["track_id"] in catalog
    ]
    assert sorted(row.action_id for row in published_rows) == sorted(
        playable_action_ids
    )
    assert sum(int(message.split()[0]) for message in caplog.messages) == len(
        playable_action_ids
    )
    for row in published_rows:
        action, track = actions[row.action_id], catalog[row.track_id]
        timestamp = action["acted_at"].isoformat(timespec="microseconds")
        source_fields = action | track.asDict() | {"timestamp": timestamp}
        source_fields["unit_price"] = (
            None if track.unit_price is None else float(track.unit_price)
        )
        expected = {
            name: source_fields[name] for name in schemas.INTERACTION_PAYLOAD.names
        }
        assert json.loads(row.record_value) == expected
        assert (row.record_key, *row[3:]) == (action["user_id"], *expected.values())


def test_binary_payloads_are_published_unchanged_without_keys(spark, awkward_folder):
    images = [
        row["image_bytes"] for row in read_table_rows(awkward_folder, "camera_frames")
    ]
    expected = [
        (hashlib.sha256(image).hexdigest(), len(image), images.count(image), 0)
        for image in set(images) - {None}
    ]
    assert to_multiset(
        queries.binary_file_publish(spark, awkward_folder)
    ) == to_multiset(expected)


def test_publish_folder_publishes_files_matching_glob(topic, tmp_path):
    (tmp_path / "photos" / "march").mkdir(parents=True)
    (tmp_path / "photos" / "march" / "a.png").write_bytes(b"\x00\xff")
    (tmp_path / "photos" / "notes.txt").write_bytes(b"left out")
    published_df = publish_folder(str(tmp_path / "photos"), topic, "*.png")
    [(key, value, path)] = to_multiset(
        published_df.select("record_key", "record_value", header_text("path"))
    )
    assert (key, value, path.split("/")[-1]) == (None, b"\x00\xff", "a.png")


def test_publish_folder_includes_empty_and_hidden_files(topic, tmp_path):
    contents = {"empty.jpg": b"", "_DSC0001.jpg": b"a", ".cache/50% [é].gz": b"b"}
    (tmp_path / "my photos" / ".cache").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "my photos" / name).write_bytes(content)
    published_df = publish_folder(str(tmp_path / "my photos"), topic)
    expected = [
        (f"{tmp_path}/my photos/{name}", content) for name, content in contents.items()
    ]
    assert to_multiset(
        published_df.select(header_text("path"), "record_value")
    ) == to_multiset(expected)


def test_changelog_compaction_is_idempotent(spark, awkward_folder):
    compacted_df = queries.changelog_compaction(spark, awkward_folder)
    assert to_multiset(compact(compacted_df)) == to_multiset(compacted_df)


def test_kafka_topic_passes_expected_connector_options(spark, monkeypatch, tmp_path):
    calls = []
    columns_ddl = "key binary, value binary, topic string, partition int, offset long"
    connector_df = frame(
        spark, [], f"{columns_ddl}, timestamp timestamp, headers string"
    )

    def capture_options(_, **options):
        calls.append(options)
        return connector_df

    monkeypatch.setattr(DataFrameReader, "load", capture_options)
    monkeypatch.setattr(DataStreamReader, "load", capture_options)
    monkeypatch.setattr(DataFrameWriter, "save", capture_options)
    # The broker address and client settings are placeholders; no connection is made.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "plays", {"security.protocol": "SSL"}, 500
    )
    assert topic.read({2: 40}).schema == schemas.RECORD
    assert topic.stream("latest", str(tmp_path)).schema == schemas.RECORD
    topic.publish(frame(spark, [(b"x", 1)], "record_value binary, at int"), ["at"])

    read_options, stream_options, write_options, _ = calls
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    common_options["format"] = "kafka"
    assert read_options == common_options | {
        "assign": '{"plays": [2]}',
        "startingOffsets": '{"plays": {"2": 40}}',
    }
    assert stream_options == common_options | {
        "subscribe": "plays",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert write_options == common_options | {
        "topic": "plays",
        "mode": "append",
        "kafka.acks": "all",
    }
