"""Helpers for building small tables and comparing results."""

import datetime
import json
import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needledrop import schemas
from needledrop.plans.workspace import materialize

NOON = datetime.datetime(2025, 3, 10, 12, tzinfo=datetime.UTC)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class ShuffleMetrics(NamedTuple):
    columns: str
    rows: int


def collect_shuffle_metrics(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> list[ShuffleMetrics]:
    """Run a query with AQE and auto-broadcast off; return its shuffle metrics, including checkpointed steps."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    dataframe_cls = type(spark.range(0))
    with (
        configured(spark, overrides),
        patch.object(
            dataframe_cls,
            "checkpoint",
            autospec=True,
            side_effect=dataframe_cls.checkpoint,
        ) as checkpoint_spy,
    ):
        materialize(query())
    nodes = [
        call.args[0]._jdf.queryExecution().executedPlan()
        for call in checkpoint_spy.call_args_list
    ]
    metrics = []
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append(
                ShuffleMetrics(node.schema().catalogString(), records_written)
            )
    return metrics


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    directory: Path, rows: Iterable, schema: StructType = schemas.RECORD
) -> None:
    """Add a Parquet file that a stream over the directory will read after all existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    time.sleep(0.01)
    staging_path = directory / ".incoming"
    pq.write_table(make_arrow_table(rows, schema), staging_path)
    staging_path.rename(directory / f"{len(list(directory.iterdir())):05}.parquet")


def make_topic_record(
    value: object,
    offset: int,
    partition: int = 0,
    key: bytes | None = None,
    at: float | None = None,
) -> dict:
    """Build a topic record with a broker time `at` seconds after `NOON` (default: `offset` seconds)."""
    return {
        "record_key": key,
        "record_value": (
            value if isinstance(value, bytes | None) else json.dumps(value).encode()
        ),
        "topic": "events",
        "partition_id": partition,
        "record_offset": offset,
        "broker_time": NOON + datetime.timedelta(seconds=offset if at is None else at),
    }


def records(values: Iterable, start_offset: int = 0) -> list[dict]:
    return [
        make_topic_record(value, offset)
        for offset, value in enumerate(values, start_offset)
    ]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = _to_row_tuples((rows.select(*columns) if columns else rows).toArrow())
    return Counter(rows)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing floats exactly."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = Counter(_to_row_tuples(actual))
    expected_rows = Counter(_to_row_tuples(expected))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_row_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))
