"""Tests for the date-partitioned topic archive. All records are synthetic test data."""

import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from needledrop import schemas
from needledrop.sinks.archive import Archive
from needledrop.sinks.tables import VersionedTable
from needledrop.sources.topics import FolderTopic
from needledrop.streaming.archiving import archive_topic
from tests.support import append_parquet_file, to_multiset, frame, make_topic_record

MONDAY = datetime.date(2025, 3, 10)
TUESDAY = datetime.date(2025, 3, 11)
SECONDS_TO_MIDNIGHT = 12 * 3600


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    """Build an archive from three batches, replaying one. Only the last has a Tuesday record."""
    archive = Archive(spark, str(tmp_path / "archive"))
    for version, offsets in [
        (0, [1]),
        (1, [2]),
        (1, [2]),
        (2, [SECONDS_TO_MIDNIGHT - 1, SECONDS_TO_MIDNIGHT]),
    ]:
        archive.append(
            frame(
                spark,
                [make_topic_record(None, offset) for offset in offsets],
                schemas.RECORD,
            ),
            version,
        )
    return archive


def test_compaction_preserves_rows_and_skips_already_compact_partitions(archive):
    rows = to_multiset(archive.read())
    tuesday_files = archive.read(TUESDAY).inputFiles()
    assert to_multiset(archive.read(), "arrival_date") == {(MONDAY,): 3, (TUESDAY,): 1}
    assert (archive.merge(), archive.merge()) == (1, 0)
    archive.free()
    assert (
        to_multiset(archive.read()) == rows
        and archive.read(TUESDAY).inputFiles() == tuesday_files
    )
    assert len(list(Path(archive.path).rglob("part-*"))) == 2


def test_failed_compaction_leaves_rows_unchanged(archive):
    rows = to_multiset(archive.read())
    with patch.object(VersionedTable, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive.merge()
    assert to_multiset(archive.read()) == rows


def test_compaction_skips_files_at_target_size(spark, archive):
    sizes = [
        file.stat().st_size for file in Path(archive.path).glob(f"*{MONDAY}/*/part-*")
    ]
    assert archive.merge(sum(sizes)) == 1
    compacted_files = set(archive.read(MONDAY).inputFiles())
    for version in (3, 4):
        archive.append(
            frame(spark, [make_topic_record(None, version)], schemas.RECORD), version
        )
    archive.merge(sum(sizes))
    assert len(set(archive.read(MONDAY).inputFiles()) - compacted_files) == 1
    assert archive.read(MONDAY).count() == 5


def test_job_resumes_after_compaction_and_lists_superseded_files(
    spark, tmp_path, settings
):
    def run_job(*offsets: int) -> Archive:
        for offset in offsets:
            append_parquet_file(
                tmp_path / "topic", [make_topic_record(b"\xff", offset)]
            )
        topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
        return archive_topic(topic.stream(), settings)

    assert not run_job(0, 1).superseded()
    archive = run_job(2, 3)
    assert to_multiset(archive.read(), "record_offset") == to_multiset(zip(range(4)))
    assert len(archive.read().inputFiles()) == len(archive.superseded()) == 1
