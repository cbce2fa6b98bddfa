"""File-based result tables that stay consistent across crashes and batch replays.

Each write goes to a new directory named after its version, usually the micro-batch ID, and becomes
visible once its commit marker is added. Writes are therefore atomic, and idempotent per version.
A table supports only one writer at a time.
"""

import itertools
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct, substring_index
from pyspark.sql.types import StructType

from needledrop.files import Location, escape_glob
from needledrop.sources.tables import empty_table

SEED_VERSION = -1
MERGE_FAN_IN = 8
BATCHES_PER_GROUP = 256

_COMMIT_MARKER = "_COMPLETE"


class Part(NamedTuple):
    """The output of one write. `level` is the number of times its rows have been compacted."""

    version: int
    level: int
    path: str


class VersionedTable:
    """A table stored as directories of Spark output, each visible only once committed."""

    # Number of versions for which a superseded part is retained for in-flight queries.
    grace_versions = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._written: list[Part] = []

    def parts(self, before: int | None = None) -> list[Part]:
        """List committed parts, oldest first, optionally limited to versions below `before`."""
        committed = self._find(f"{self._folder(None)}v*")
        return [part for part in committed if before is None or part.version < before]

    def has(self, version: int) -> bool:
        return bool(self._find(f"{self._folder(version)}v{version}_*"))

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. The result is empty if there are no commits."""
        return self._scan(self._current(self.parts()))

    def superseded(self) -> list[Part]:
        """List the parts that readers no longer need and that are safe to delete."""
        return self._superseded(self.parts())

    def new_part(self, version: int, level: int) -> Part:
        name = f"{self._folder(version)}v{version}_{level}_{uuid.uuid4().hex}"
        return Part(version, level, f"{self.path}/{name}")

    def stage(self, rows: DataFrame, version: int, level: int = 0) -> Part:
        """Write rows to a new part without committing it."""
        part = self.new_part(version, level)
        rows.select(*self.schema.names).write.format(self.file_format).save(part.path)
        return part

    def commit(self, part: Part) -> Part:
        """Write the commit marker that makes a staged part visible to readers."""
        Location(self.spark, f"{part.path}/{_COMMIT_MARKER}").write_json(
            self.definition()
        )
        self._written.append(part)
        return part

    def definition(self) -> dict:
        """Return the metadata that `define_table` needs to open this table in another process."""
        table_type = type(self).__name__
        schema = self.schema.jsonValue()
        return {"kind": table_type, "schema": schema, "options": self._options()}

    def _options(self) -> dict:
        return {"file_format": self.file_format}

    def _write(self, rows: DataFrame, version: int, level: int = 0) -> Part:
        return self.commit(self.stage(rows, version, level))

    def _folder(self, version: int | None) -> str:
        """Return the subdirectory for a version's parts, or a glob for all versions if None."""
        return ""

    def _find(self, pattern: str) -> list[Part]:
        parts = []
        for marker in Location(self.spark, self.path).find(
            f"{pattern}/{_COMMIT_MARKER}"
        ):
            segments = marker.split("/")[-2 - pattern.count("/") : -1]
            version, level, _ = segments[-1].removeprefix("v").split("_")
            parts.append(
                Part(int(version), int(level), "/".join([self.path, *segments]))
            )
        return sorted(parts)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        return reader.load([escape_glob(part.path) for part in parts], mode="FAILFAST")

    def _current(self, parts: Sequence[Part]) -> list[Part]:
        """Return the active parts. `parts` must be sorted oldest first."""
        return list(parts)

    def _superseded(self, parts: Sequence[Part]) -> list[Part]:
        past_grace = [
            p for p in parts if p.version <= parts[-1].version - self.grace_versions
        ]
        return sorted(set(past_grace) - set(self._current(past_grace)))

    def _clean_up(self, parts: Sequence[Part]) -> None:
        """Delete superseded parts written by this instance, leaving those from earlier runs."""
        for part in set(self._written) & set(self._superseded(parts)):
            Location(self.spark, part.path).delete()
            self._written.remove(part)


class SnapshotTable(VersionedTable):
    """A table that is fully overwritten by each version."""

    def next_version(self) -> int:
        return max((part.version for part in self.parts()), default=SEED_VERSION) + 1

    def publish(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table unless `version` already exists. Defaults to the next version."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            self._write(rows, version)
        self._clean_up(self.parts())

    def _current(self, parts: Sequence[Part]) -> list[Part]:
        return list(parts[-1:])


class AppendTable(VersionedTable):
    """An append-only table with exactly-once batch writes.

    Versions are grouped into subdirectories of BATCHES_PER_GROUP to bound per-batch listing cost.
    A group's small parts are compacted once, when the next group starts.
    """

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows unless the table has already reached this version."""
        group = self._group(version)
        if group and group[-1].version >= version:
            return
        self._write(rows, version)
        if (
            not group
            and len(
                prev_parts := self._current(self._group(version - BATCHES_PER_GROUP))
            )
            > 1
        ):
            self._write(
                self._scan(prev_parts).hint("rebalance"),
                prev_parts[-1].version,
                level=1,
            )
        # Parts older than the previous group are either already deleted or permanent.
        self._written = [
            p for p in self._written if p.version > version - 2 * BATCHES_PER_GROUP
        ]
        self._clean_up(sorted(self._written))

    def _group(self, version: int) -> list[Part]:
        return self._find(f"{self._folder(version)}v*")

    def _folder(self, version: int | None) -> str:
        return f"g{'*' if version is None else version // BATCHES_PER_GROUP}/"

    def _current(self, parts: Sequence[Part]) -> list[Part]:
        compacted_dirs = {self._folder(part.version) for part in parts if part.level}
        return [
            part
            for part in parts
            if part.level or self._folder(part.version) not in compacted_dirs
        ]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, including null keys, updated by batch upserts.

    An upsert writes only the incoming rows. On read, the latest row per key is returned, unless
    `merge` provides an associative SQL aggregate for every non-key column. Every MERGE_FAN_IN
    parts at the same level are compacted into one, so both the part count and write amplification
    grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.merge = list(keys), merge

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows into a new table. No-op if the table already has commits."""
        self.upsert(rows, SEED_VERSION)

    def upsert(
        self, rows: DataFrame, version: int, retain: Column | None = None
    ) -> None:
        """Upsert a batch unless the table has already reached this version.

        Without `merge`, the batch must contain at most one row per key. Rows whose keys fail the
        `retain` predicate are dropped during compaction.
        """
        parts = self.parts()
        if parts and parts[-1].version >= version:
            return
        parts.append(self._write(self._merged(rows) if self.merge else rows, version))
        for level in itertools.count():
            candidates = [part for part in self._current(parts) if part.level == level]
            if len(candidates) < MERGE_FAN_IN:
                break
            merged_df = (
                self._combine(candidates)
                if retain is None
                else self._combine(candidates).filter(retain)
            )
            # Sorting lets filters on the leading key skip most of the data in a large part.
            parts.append(
                self._write(
                    merged_df.sortWithinPartitions(*self.keys), version, level + 1
                )
            )
        self._clean_up(parts)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state of the table, or its state prior to version `before`."""
        return self._combine(self._current(self.parts(before)))

    def _current(self, parts: Sequence[Part]) -> list[Part]:
        """Return the active parts. Each part supersedes all earlier parts at a lower level."""
        active: list[Part] = []
        for part in parts:
            active = [earlier for earlier in active if earlier.level >= part.level] + [
                part
            ]
        return active

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        rows = self._scan(parts)
        if len(parts) <= 1:
            return rows
        if self.merge:
            return self._merged(rows)
        values = struct(*[name for name in self.schema.names if name not in self.keys])
        path_suffix = substring_index("_metadata.file_path", "/v", -1)
        version = substring_index(path_suffix, "_", 1).cast("bigint")
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(values, version).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(*self.schema.names)

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(aggregate).cast(self.schema.toNullable()[name].dataType).alias(name)
            for name, aggregate in self.merge.items()
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)

    def _options(self) -> dict:
        return {"keys": self.keys, "merge": self.merge}


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open another process's table using the definition in its latest commit marker."""
    markers = Location(spark, path).find(f"{{v*,g*/v*}}/{_COMMIT_MARKER}")
    if not markers:
        raise FileNotFoundError(f"no table has been published in {path}")
    return define_table(
        spark, path, Location(spark, max(markers, key=markers.get)).read_json()
    )


def define_table(spark: SparkSession, path: str, definition: Mapping) -> VersionedTable:
    table_types = {
        cls.__name__: cls for cls in (SnapshotTable, AppendTable, KeyedTable)
    }
    schema = StructType.fromJson(definition["schema"])
    return table_types[definition["kind"]](spark, path, schema, **definition["options"])
