"""Topics: partitioned, append-only record logs backed by Kafka or a Parquet directory.

Both backends return the columns of `schemas.RECORD`, so every job runs on either.
"""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftright,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from needledrop.files import Location, escape_glob
from needledrop.schemas import HEADERS, RECORD, extend_schema
from needledrop.sources.tables import empty_table, stream_files

START_POLICIES = ("earliest", "latest", "none")

_START_FILE = "start.json"
# Size of the offset range reserved for each write task. Spark uses 33 bits for a task's row index.
_OFFSETS_PER_TASK, _ROW_BITS = 2**28, 33
_RECORD_WITH_HEADERS = extend_schema(RECORD, headers=HEADERS)


class Topic(ABC):
    """Backend-independent interface for reading from and publishing to a topic."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def stream(
        self, start: str = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Subscribe from the 'earliest' or 'latest' offsets, or require saved offsets with 'none'.

        `checkpoint` is the consuming queries' checkpoint directory or its immediate parent.
        Offsets saved there override `start`.
        """
        if start not in START_POLICIES:
            raise ValueError(
                f"start must be one of {', '.join(START_POLICIES)}, not {start!r}"
            )
        if start != "earliest" and checkpoint is None:
            raise ValueError(
                f"start policy {start!r} needs the reader's checkpoint folder"
            )
        if start == "none" and not self._has_position(checkpoint):
            raise LookupError(
                f"no position in topic {self.name} is saved in {checkpoint}"
            )
        return self._subscribe(start == "latest", checkpoint)

    def publish(self, messages: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Append messages and return the published records. Raises if the write fails.

        `record_value` is required; `record_key` and `headers` are optional. Messages with the same
        key go to the same partition. Sorting within partitions by `order_by` costs a shuffle and,
        on Kafka, limits each key to one task, so use it only if consumers need ordering.
        """
        input_cols = {name: col(name) for name in messages.columns}
        message_cols = [
            input_cols.get(name, lit(None))
            .cast(_RECORD_WITH_HEADERS[name].dataType)
            .alias(name)
            for name in ("record_key", "record_value", "headers")
        ]
        return self._append(messages.select(*message_cols, *order_by), order_by)

    @abstractmethod
    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Batch-read all current records, or only the given partitions from their start offsets."""

    def _has_position(self, checkpoint: str) -> bool:
        return bool(
            Location(self.spark, checkpoint).find(
                f"{{{_START_FILE},offsets/*,*/offsets/*}}"
            )
        )

    @abstractmethod
    def _subscribe(self, from_latest: bool, checkpoint: str | None) -> DataFrame: ...

    @abstractmethod
    def _append(self, messages: DataFrame, order_by: Sequence[str]) -> DataFrame: ...


class KafkaTopic(Topic):
    """A Kafka-backed topic. Requires the spark-sql-kafka-0-10 package.

    `client_settings` are Kafka client properties, such as security.protocol or sasl.jaas.config.
    `publish` reads its result back by timestamp, so it includes newer records from other producers.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        client_settings: Mapping[str, str] | None = None,
        records_per_batch: int | None = None,
    ):
        super().__init__(spark, name)
        settings = {"bootstrap.servers": bootstrap_servers, **(client_settings or {})}
        self._client = {f"kafka.{key}": value for key, value in settings.items()}
        self._rate = (
            {"maxOffsetsPerTrigger": str(records_per_batch)}
            if records_per_batch
            else {}
        )

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        if start_offsets is None:
            options = {"subscribe": self.name}
        else:
            options = {
                "assign": json.dumps({self.name: sorted(start_offsets)}),
                "startingOffsets": json.dumps({self.name: dict(start_offsets)}),
            }
        return self._load(self.spark.read, options)

    def _subscribe(self, from_latest: bool, checkpoint: str | None) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
        }
        return self._load(self.spark.readStream, {**options, **self._rate})

    def _append(self, messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
        start_ms = time.time_ns() // 1_000_000
        if order_by:
            # Kafka only guarantees ordering per producer, so write each key from a single task.
            null_key_salt = when(col("record_key").isNull(), xxhash64(*order_by))
            messages = messages.repartition("record_key", null_key_salt)
            messages = messages.sortWithinPartitions(*order_by)
        writer = messages.selectExpr(
            "record_key AS key", "record_value AS value", "headers"
        ).write
        options = {"kafka.acks": "all", **self._client, "topic": self.name}
        writer.save(format="kafka", mode="append", **options)
        read_options = {
            "subscribe": self.name,
            "startingTimestamp": str(start_ms),
            "startingOffsetsByTimestampStrategy": "latest",
            "includeHeaders": "true",
        }
        return self._load(self.spark.read, read_options, "headers")

    def _load(self, reader, options: Mapping[str, str], *extra_cols: str) -> DataFrame:
        return reader.load(format="kafka", **self._client, **options).selectExpr(
            "key AS record_key",
            "value AS record_value",
            "topic",
            "partition AS partition_id",
            "offset AS record_offset",
            "timestamp AS broker_time",
            *extra_cols,
        )


class FolderTopic(Topic):
    """A Parquet-backed topic, such as an archived one.

    Supports one publisher at a time. Each publish adds a subdirectory atomically, so readers never
    see a key's later records before its earlier ones. File modification times follow arrival order,
    so a stream with `files_per_batch` reads in that order. Offsets increase but aren't contiguous.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        partitions: int = 8,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, name or _file_name(path))
        self.path = path
        self.partitions = partitions
        self.files_per_batch = files_per_batch
        self._end: dict[str, int] | None = None

    def read(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        records = self._load(self.path).drop("headers")
        if start_offsets is None:
            return records
        start_offset = _offset_for_partition(start_offsets)
        # The first two predicates can be pushed down to Parquet to skip row groups.
        return records.filter(
            col("partition_id").isin(*start_offsets)
            & (col("record_offset") >= min(start_offsets.values(), default=0))
            & (col("record_offset") >= start_offset)
        )

    def _subscribe(self, from_latest: bool, checkpoint: str | None) -> DataFrame:
        records = stream_files(self.spark, self.path, RECORD, self.files_per_batch)
        if checkpoint is None:
            return records
        start_file = Location(self.spark, f"{checkpoint}/{_START_FILE}")
        if from_latest and not self._has_position(checkpoint):
            max_offsets_df = (
                self.read().groupBy("partition_id").agg(F.max("record_offset"))
            )
            start_file.write_json(max_offsets_df.collect())
        if not start_file.exists():
            return records
        last_offset = _offset_for_partition(dict(start_file.read_json()))
        return records.filter(
            last_offset.isNull() | (col("record_offset") > last_offset)
        )

    def _append(self, messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Write in one pass, deriving offsets from task and row IDs and adding 1 ms per task."""
        log_end = self._find_end()
        start_ms = max(time.time_ns() // 1_000_000, log_end["millis"])
        if order_by:
            messages = messages.repartitionByRange(*order_by).sortWithinPartitions(
                *order_by
            )
        task_id = shiftright("_serial", _ROW_BITS)
        row_id = col("_serial") % 2**_ROW_BITS
        overflow_error = raise_error(
            f"a task may publish at most {_OFFSETS_PER_TASK} records"
        )
        row_id = when(row_id < _OFFSETS_PER_TASK, row_id).otherwise(overflow_error)
        partition_hash = when(isnull("record_key"), xxhash64("_serial", lit(start_ms)))
        partition_hash = partition_hash.otherwise(xxhash64("record_key"))
        records = messages.withColumn(
            "_serial", monotonically_increasing_id()
        ).withColumns(
            {
                "topic": lit(self.name),
                "partition_id": pmod(partition_hash, lit(self.partitions)).cast("int"),
                "record_offset": log_end["offset"]
                + task_id * _OFFSETS_PER_TASK
                + row_id,
                "broker_time": timestamp_millis(start_ms + task_id),
            }
        )

        staging_dir = f"{self.path}/.{uuid.uuid4().hex}"
        observation = Observation()
        records = records.select(*_RECORD_WITH_HEADERS.names).observe(
            observation, *_end_offset_columns()
        )
        records.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        if not observation.get.get("offset"):
            Location(self.spark, staging_dir).delete()
            return empty_table(self.spark, _RECORD_WITH_HEADERS)
        for file in Location(self.spark, staging_dir).find("part-*"):
            Location(self.spark, file).set_modified(
                start_ms + int(_file_name(file).split("-")[1])
            )
        Location(self.spark, staging_dir).rename(_file_name(self._publish_at(log_end)))
        self._end = observation.get
        return self._load(self._publish_at(log_end))

    def _find_end(self) -> dict[str, int]:
        """Return the next free offset and timestamp (ms), cached until another publisher writes."""
        if (
            self._end is None
            or Location(self.spark, self._publish_at(self._end)).exists()
        ):
            self._end = {"offset": 0, "millis": 0}
            if Location(self.spark, self.path).exists():
                self._end = self.read().agg(*_end_offset_columns()).first().asDict()
        return self._end

    def _publish_at(self, log_end: Mapping[str, int]) -> str:
        return f"{self.path}/publish={log_end['offset']}"

    def _load(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(_RECORD_WITH_HEADERS)
        return reader.parquet(escape_glob(path), recursiveFileLookup=True)


def _end_offset_columns() -> list[Column]:
    max_exprs = {
        "offset": F.max("record_offset"),
        "millis": F.max(unix_millis("broker_time")),
    }
    return [greatest(expr + 1, lit(0)).alias(name) for name, expr in max_exprs.items()]


def _file_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _offset_for_partition(offsets: Mapping[int, int]) -> Column:
    """Look up the offset for each record's partition, returning null if there is none."""
    offset_list = [
        offsets.get(partition) for partition in range(max(offsets, default=-1) + 1)
    ]
    return get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), "partition_id")
