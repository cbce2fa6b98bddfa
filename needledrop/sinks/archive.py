"""Topic archive partitioned by arrival date, with periodic small-file compaction.

Each date partition is a separate table, so it can be read and compacted independently.
"""

import datetime
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import DateType, StructType

from needledrop import schemas
from needledrop.files import Location, escape_glob
from needledrop.functions.times import utc_date
from needledrop.sinks.tables import Part, VersionedTable
from needledrop.sources.tables import empty_table

TARGET_FILE_BYTES = 128 * 2**20

# Compaction levels: uncompacted batch output, compacted but below the target size, and final.
_APPENDED, _MERGED, _FINAL = 0, 1, 2


class _DatePartition(VersionedTable):
    """Records for a single date. A compacted part supersedes all earlier non-final parts."""

    grace_versions = 0

    def current(self) -> list[Part]:
        return self._current(self.parts())

    def adopt(self, staging_dir: str, version: int) -> None:
        """Move in and commit a batch's staged files, unless this or a later version exists."""
        if all(part.version < version for part in self.parts()):
            part = self.new_part(version, _APPENDED)
            Location(self.spark, self.path).make_folder()
            Location(self.spark, staging_dir).move(part.path)
            self.commit(part)

    def merge(self, target_bytes: int) -> bool:
        candidates = [part for part in self.current() if part.level != _FINAL]
        sizes = [
            size
            for part in candidates
            for size in Location(self.spark, part.path).sizes("part-*")
        ]
        file_count = math.ceil(sum(sizes) / target_bytes)
        if len(sizes) <= file_count or candidates[-1].level != _APPENDED:
            return False
        level = _FINAL if sum(sizes) >= target_bytes else _MERGED
        self._write(
            self._scan(candidates).repartition(file_count),
            candidates[-1].version,
            level,
        )
        return True

    def free(self) -> None:
        self._clean_up(self.parts())

    def _current(self, parts: Sequence[Part]) -> list[Part]:
        last_compacted = max(
            (i for i, part in enumerate(parts) if part.level != _APPENDED), default=0
        )
        return [
            part
            for i, part in enumerate(parts)
            if i >= last_compacted or part.level == _FINAL
        ]


class Archive:
    """Rows of `schema` plus `arrival_date`, the UTC date of the required `broker_time` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.RECORD
    ):
        self.spark, self.path = spark, path
        self.schema = schemas.extend_schema(schema, arrival_date=DateType())
        self._days: dict[str, _DatePartition] = {}

    def append(self, df: DataFrame, version: int) -> None:
        """Append a batch in a single pass. A replay adds only partitions not yet committed."""
        staging_dir = f"{self.path}/.{uuid.uuid4().hex}"
        dated_df = df.withColumn("arrival_date", utc_date(unix_seconds("broker_time")))
        dated_df = dated_df.select(
            *self.schema.names, col("arrival_date").alias("date")
        )
        dated_df.write.partitionBy("date").parquet(staging_dir)
        for partition_dir in Location(self.spark, staging_dir).find("date=*"):
            self._day(partition_dir).adopt(partition_dir, version)
        Location(self.spark, staging_dir).delete()

    def read(self, date: datetime.date | None = None) -> DataFrame:
        """Read all records, or a single date partition without listing the others."""
        partitions = [self._day(f"date={date}")] if date else self._all_days()
        paths = [
            escape_glob(part.path)
            for partition in partitions
            for part in partition.current()
        ]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else empty_table(self.spark, self.schema)

    def merge(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact each partition's small files and return the number of partitions compacted.

        New files replace the old ones atomically for readers, so compaction is safe to interrupt.
        """
        return sum(partition.merge(target_bytes) for partition in self._all_days())

    def free(self) -> None:
        """Delete superseded files written by this instance. Call after their readers finish."""
        for partition in self._days.values():
            partition.free()

    def superseded(self) -> list[Part]:
        """List remaining superseded parts, including from earlier runs. All are safe to delete."""
        return [
            part for partition in self._all_days() for part in partition.superseded()
        ]

    def _all_days(self) -> list[_DatePartition]:
        return [
            self._day(path) for path in Location(self.spark, self.path).find("date=*")
        ]

    def _day(self, partition_dir: str) -> _DatePartition:
        name = partition_dir.rpartition("/")[2]
        return self._days.setdefault(
            name, _DatePartition(self.spark, f"{self.path}/{name}", self.schema)
        )
