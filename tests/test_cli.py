"""Tests for the command-line interface."""

import pytest

from needledrop import cli
from needledrop.analytics.changelog import restore_counts
from needledrop.functions.jpeg import encode_jpeg
from needledrop.sinks.archive import Archive
from needledrop.sources.topics import FolderTopic
from tests.images import random_pixels
from tests.support import append_parquet_file, to_multiset, get_data_dir, records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)


def test_list_command_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "track_leaderboard: The twenty tracks" in capsys.readouterr().out


def test_query_command_writes_result(spark, tmp_path):
    output_path = str(tmp_path / "board")
    cli.main(
        [
            "query",
            "track_leaderboard",
            "--tables",
            get_data_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 20


def test_counter_job_restores_state_from_previous_job_changelog(spark, tmp_path):
    def run_job(name: str, *extra_args: str) -> str:
        append_parquet_file(
            tmp_path / name / "topic", records([{"userId": "7"}, {"userId": name}])
        )
        path_args = [
            f"--{option}={tmp_path / name / option}"
            for option in ("topic", "output", "checkpoint")
        ]
        cli.main(["stream", "counters", *path_args, *extra_args])
        return str(tmp_path / name / "output" / "changelogs" / "user-counts")

    changelog = FolderTopic(spark, run_job("new", "--restore-from", run_job("lost")))
    counts_df = restore_counts(changelog.read()).drop("topic")
    assert to_multiset(counts_df) == to_multiset([("7", 2), ("lost", 1), ("new", 1)])


def test_publish_stream_and_read_actions_end_to_end(spark, tmp_path):
    topic_path, output_path, export_path = (
        str(tmp_path / name) for name in ("topic", "output", "copy")
    )
    path_args = [
        "--topic",
        topic_path,
        "--output",
        output_path,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    cli.main(["publish", "actions", get_data_dir("sf0.001"), "--topic", topic_path])
    cli.main(["stream", "user-interactions", *path_args])
    cli.main(
        [
            "read",
            f"{output_path}/user_interactions",
            "--stored",
            "--output",
            export_path,
        ]
    )
    total_interactions = sum(
        row.interaction_count for row in spark.read.parquet(export_path).collect()
    )
    assert total_interactions == FolderTopic(spark, topic_path).read().count() > 0

    cli.main(
        [
            "read",
            f"{output_path}/user_interactions",
            "--output",
            f"{export_path}-finished",
        ]
    )
    active_df = spark.read.parquet(export_path).filter("interaction_count >= 10")
    assert to_multiset(spark.read.parquet(f"{export_path}-finished")) == to_multiset(
        active_df
    )


@pytest.mark.parametrize(
    ("arguments", "shown", "times"),
    [
        (
            ["play-counter", "--counter=artist"],
            "Artist Kite has been played 2 times.",
            1,
        ),
        (["window-updates", "--window=1 hour", "--slide=20 minutes"], "|paid |2 ", 3),
        (["location-counts", "--mode=complete"], "location_counts after batch", 2),
    ],
)
def test_stream_command_accepts_job_flags_and_prints_watch_output(
    tmp_path, capsys, arguments, shown, times
):
    listen_event = {"artist": "Kite", "level": "paid", "ts": 9999}
    for offset in range(2):
        append_parquet_file(tmp_path / "topic", records([listen_event], offset))
    path_args = [
        f"--{option}={tmp_path / option}"
        for option in ("topic", "output", "checkpoint")
    ]
    cli.main(["stream", *arguments, *path_args, "--batch-size=1", "--watch=5"])
    assert capsys.readouterr().out.count(shown) == times


def test_publish_watch_and_archive_jpegs_end_to_end(spark, tmp_path):
    (tmp_path / "camera").mkdir()
    (tmp_path / "camera" / "frame.jpg").write_bytes(
        encode_jpeg(random_pixels(8, 8), 90)
    )
    path_args = [
        f"--{option}={tmp_path / option}"
        for option in ("topic", "output", "checkpoint")
    ]
    cli.main(["publish", "jpegs", str(tmp_path / "camera"), path_args[0]])
    cli.main(["stream", "watch-listens", "--rows=1", "--truncate", *path_args])
    cli.main(["archive", *path_args])
    [archived_record] = (
        Archive(spark, str(tmp_path / "output" / "archive")).read().collect()
    )
    assert archived_record.record_value.startswith(b"\xff\xd8")
