"""Tests for result tables: atomic writes, idempotent replays, compaction and cleanup."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from needledrop import schemas
from needledrop.sinks import tables
from needledrop.sinks.tables import AppendTable, KeyedTable, SnapshotTable, open_table
from tests.support import to_multiset, frame

KEY_VALUE_SCHEMA = schemas.fields(key=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table [1]")


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, rows, KEY_VALUE_SCHEMA).coalesce(1)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_read_returns_latest_committed_snapshot(spark, path, pairs, file_format):
    table = SnapshotTable(spark, path, KEY_VALUE_SCHEMA, file_format)
    assert table.read().collect() == []
    table.publish(pairs(("old", 1)))
    latest_rows = [(None, None), ("", 2**62), (' "\u00e9\n\r\u2028 ', 3)]
    table.publish(pairs(*latest_rows))
    table.stage(pairs(("unfinished", 4)), table.next_version())
    assert to_multiset(
        SnapshotTable(spark, path, KEY_VALUE_SCHEMA, file_format).read()
    ) == to_multiset(latest_rows)
    table.publish(pairs())
    assert table.read().collect() == []


def test_failed_write_raises_and_leaves_table_unchanged(spark, path, pairs):
    table = SnapshotTable(spark, path, KEY_VALUE_SCHEMA)
    table.publish(pairs(("kept", 1)))
    failing_df = spark.range(4).selectExpr(
        "'x' key", "if(id = 3, raise_error('full'), id) value"
    )
    with pytest.raises(Exception, match="full"):
        table.publish(failing_df)
    assert to_multiset(table.read()) == to_multiset([("kept", 1)])


def test_append_is_idempotent_per_version(spark, path, pairs):
    table = AppendTable(spark, path, KEY_VALUE_SCHEMA)
    for version in (0, 1, 1, 10):
        table.append(pairs(("a", version)), version)
    assert to_multiset(table.read()) == to_multiset([("a", 0), ("a", 1), ("a", 10)])


def test_append_compacts_batches_to_bound_directory_entries(
    spark, path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_GROUP", 3)
    table = AppendTable(spark, path, KEY_VALUE_SCHEMA)
    table.grace_versions = 1
    for version in [*range(8), 1, 7]:
        table.append(pairs(("a", version)), version)
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        ("a", version) for version in range(8)
    )
    assert [
        len(list(group_dir.iterdir())) for group_dir in sorted(Path(path).iterdir())
    ] == [1, 1, 2]


def test_upsert_replaces_matching_keys_and_preserves_others(spark, path, pairs):
    table = KeyedTable(spark, path, KEY_VALUE_SCHEMA, ["key"])
    table.seed(pairs((None, 1), ("", 2), ("a", 3)))
    table.upsert(pairs((None, None), ("b", 4)), 0)
    table.upsert(pairs(("replayed", 0)), 0)
    table.seed(pairs(("late seed", 0)))
    assert to_multiset(table.read()) == to_multiset(
        [(None, None), ("", 2), ("a", 3), ("b", 4)]
    )
    assert to_multiset(table.read(before=0)) == to_multiset(
        [(None, 1), ("", 2), ("a", 3)]
    )


@pytest.mark.parametrize("summed", [False, True])
def test_compaction_preserves_current_and_previous_versions(
    spark, path, pairs, monkeypatch, summed
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = KeyedTable(
        spark,
        path,
        KEY_VALUE_SCHEMA,
        ["key"],
        {"value": "sum(value)"} if summed else None,
    )
    table.grace_versions = 1
    expected = {}
    for version, key in enumerate(["once", None, "a", None, "a", "a", None, "a", "b"]):
        previous = dict(expected)
        table.upsert(pairs((key, version)), version)
        expected[key] = version + (expected.get(key, 0) if summed else 0)
        assert to_multiset(table.read(before=version)) == to_multiset(previous.items())
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_drops_rows_failing_retention_predicate(
    spark, path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = KeyedTable(spark, path, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(("a", 1), ("b", 1)), 0)
    table.upsert(pairs(("c", 1)), 1, retain=col("key") > "a")
    assert to_multiset(table.read(), "key") == to_multiset([("b",), ("c",)])


def test_writer_cleans_up_only_its_own_versions(spark, path, pairs):
    SnapshotTable(spark, path, KEY_VALUE_SCHEMA).publish(pairs(("earlier run", 0)))
    table = SnapshotTable(spark, path, KEY_VALUE_SCHEMA)
    table.grace_versions = 1
    for version in range(1, 5):
        table.publish(pairs(("this run", version)))
    assert [part.version for part in table.parts()] == [0, 3, 4]


def test_open_table_loads_stored_table_definition(spark, path, pairs):
    with pytest.raises(FileNotFoundError):
        open_table(spark, path)
    table = KeyedTable(spark, path, KEY_VALUE_SCHEMA, ["key"], {"value": "max(value)"})
    table.upsert(pairs(("a", 5), ("a", 2)), 0)
    table.upsert(pairs(("a", 3)), 1)
    assert to_multiset(open_table(spark, path).read()) == to_multiset([("a", 5)])
