"""Persistent views over result tables, readable from any process by directory and name.

Jobs store partial aggregates that can be updated incrementally. Thresholds, averages and rankings
are applied at read time by a presenter function whose name is stored alongside the table.
"""

import importlib
import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from needledrop.files import Location
from needledrop.sinks.tables import VersionedTable, define_table

Transform = Callable[[DataFrame], DataFrame]

_PRESENTERS: dict[str, Callable[..., DataFrame]] = {}


def presenter(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function for use in stored views. Extra arguments must be bound by keyword."""
    _PRESENTERS[_qualified_name(func)] = func
    return func


def _qualified_name(func: Callable) -> str:
    return f"{func.__module__}:{func.__qualname__}"


@presenter
def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class View(NamedTuple):
    table: VersionedTable
    present: Transform

    def read(self) -> DataFrame:
        """Read the table as of its latest commit and apply the presenter."""
        return self.present(self.table.read())

    def announce(self, output_dir: str, name: str) -> None:
        """Save the view definition if new or changed. The table must be under `output_dir`."""
        bound = partial(self.present)
        definition = {
            "path": self.table.path.removeprefix(f"{output_dir}/"),
            "table": self.table.definition(),
            "presenter": _qualified_name(bound.func),
            "arguments": (
                bound.keywords if _qualified_name(bound.func) in _PRESENTERS else {}
            ),
        }
        version_count, latest = _read_latest_definition(
            self.table.spark, output_dir, name
        )
        if latest != json.loads(json.dumps(definition)):
            file = Location(
                self.table.spark, f"{output_dir}/_views/{name}/{version_count}.json"
            )
            file.write_json(definition)


def open_view(spark: SparkSession, output_dir: str, name: str) -> View:
    """Open a view from the output directory of a running or finished job."""
    _, definition = _read_latest_definition(spark, output_dir, name)
    if definition is None:
        raise FileNotFoundError(f"there is no view {name} in {output_dir}")
    func_name = definition["presenter"]
    if func_name.startswith("needledrop.streaming."):
        importlib.import_module(func_name.partition(":")[0])
    if func_name not in _PRESENTERS:
        raise LookupError(
            f"view {name} needs {func_name}; import it and mark it as a presenter"
        )
    table = define_table(
        spark, f"{output_dir}/{definition['path']}", definition["table"]
    )
    return View(table, partial(_PRESENTERS[func_name], **definition["arguments"]))


def _read_latest_definition(
    spark: SparkSession, output_dir: str, name: str
) -> tuple[int, dict | None]:
    """Return the number of saved definitions for a view and the latest one, if any."""
    version_count = len(Location(spark, f"{output_dir}/_views/{name}").find("*.json"))
    latest_file = Location(
        spark, f"{output_dir}/_views/{name}/{version_count - 1}.json"
    )
    return version_count, latest_file.read_json() if version_count else None
