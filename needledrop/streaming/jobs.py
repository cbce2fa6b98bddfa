"""Shared streaming job infrastructure: outputs, checkpoints, triggers and graceful shutdown."""

import threading
import time
import zlib
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from needledrop.files import Location, escape_glob
from needledrop.plans.workspace import cached, scratch_folder
from needledrop.sinks.tables import KeyedTable, SnapshotTable, VersionedTable
from needledrop.sinks.views import Transform, View, unchanged

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class JobSettings:
    """A job's output path, checkpoint path and trigger. Reusing both paths resumes the job.

    By default a job processes the available data and terminates. With `continuous`, it polls for
    new records every `interval` until it is stopped. With `watch`, it prints that many rows of
    each output after every batch.
    """

    output: str
    checkpoint: str
    continuous: bool = False
    interval: str = "3 seconds"
    watch: int = 0

    @classmethod
    def under(cls, folder: str, **options) -> Self:
        """Create settings with the output and checkpoint directories under `folder`."""
        return cls(f"{folder}/output", f"{folder}/checkpoint", **options)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create settings for a fresh one-off run in the cluster's shared scratch directory."""
        return cls.under(scratch_folder(spark))

    def checkpoint_of(self, job_name: str) -> str:
        return f"{self.checkpoint}/{job_name}"


class StreamJob:
    """A streaming query and the named outputs it maintains."""

    def __init__(self, spark: SparkSession, name: str, settings: JobSettings):
        self.spark = spark
        self.name = name
        self.settings = settings
        self.folder = f"{settings.output}/{name}"
        self.checkpoint = settings.checkpoint_of(name)
        self.query: StreamingQuery | None = None
        self.outputs: dict[str, Callable[[], DataFrame]] = {}
        self._views: list[str] = []
        self._stopping, self._interruptible = False, True

        # Without the checkpoint, existing tables would treat new batches as replays. Without the
        # tables, the job would resume from the checkpoint with its earlier results missing.
        output_dir = Location(spark, self.folder)
        checkpoint_dir = Location(spark, self.checkpoint)
        if output_dir.exists() and not checkpoint_dir.exists():
            raise ValueError(
                f"{self.folder} was not written with checkpoint {self.checkpoint}"
            )
        if not output_dir.exists() and checkpoint_dir.find("commits/*"):
            raise ValueError(
                f"{self.folder} is missing, but checkpoint {self.checkpoint} needs it"
            )
        checkpoint_dir.make_folder()
        output_dir.make_folder()

    def offer_view(
        self, name: str, table: VersionedTable, transform: Transform = unchanged
    ) -> None:
        """Register `transform(table)` as a job output, a SQL view and a view for `open_view`."""
        view = View(table, transform)
        view.announce(self.settings.output, name)
        self.outputs[name] = view.read
        self._views.append(name)

    def each_batch(
        self, stream: DataFrame, *handlers: BatchHandler, cache: bool = True
    ) -> Self:
        """Start a query that calls the handlers on each non-empty batch of a stateless stream.

        If a handler fails, the job terminates and the batch is replayed with the same ID on
        restart. `cache` can be disabled if the batch is read only once.
        """

        def process_if_nonempty(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) if cache else nullcontext():
                if not batch.isEmpty():
                    for handler in handlers:
                        handler(batch, batch_id)

        return self.each_result(stream, process_if_nonempty, "append")

    def each_result(self, stream: DataFrame, handler: BatchHandler, mode: str) -> Self:
        """Start passing each batch as is to `handler`, which must fully consume it exactly once."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            is_last = self._stopping
            handler(batch, batch_id)
            self._renew_views()
            for name in self.outputs if self.settings.watch else ():
                print(f"{name} after batch {batch_id}")
                self.read(name).show(self.settings.watch, truncate=False)
            # A stream with a backlog is never idle, so block here to let it stop between writes.
            self._interruptible = is_last
            while is_last and self.query.isActive:
                time.sleep(_POLL_SECONDS)

        self._interruptible = False
        self._renew_views()
        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def append_files(self, stream: DataFrame) -> Self:
        """Start appending each row exactly once to Parquet files in the job's output directory."""
        reader = self.spark.read.schema(stream.schema)
        self.outputs[self.name] = lambda: reader.parquet(escape_glob(self.folder))
        return self._start(
            stream.writeStream.format("parquet").option("path", self.folder)
        )

    def show(
        self,
        stream: DataFrame,
        mode: str = "append",
        rows: int = 20,
        truncate: bool = False,
    ) -> Self:
        """Start printing the first rows of each batch to the console, untruncated by default."""
        writer = stream.writeStream.format("console").outputMode(mode)
        return self._start(writer.options(numRows=rows, truncate=truncate))

    def read(self, output: str | None = None) -> DataFrame:
        """Read an output as of the last completed batch. `output` defaults to the job name."""
        return self.outputs[output or self.name]()

    def wait(self, until: threading.Event | None = None) -> Self:
        """Await termination, stopping gracefully once `until` is set. Raises if the job failed."""
        while not self.query.awaitTermination(_POLL_SECONDS):
            if until is not None and until.is_set():
                self.stop()
        return self

    def result(self, output: str | None = None) -> DataFrame:
        """Wait for the job to terminate, then read an output."""
        return self.wait().read(output)

    def stop(self) -> Self:
        """Stop without interrupting a running handler. A restart resumes without data loss."""
        self._stopping = True
        while self.query.status["isTriggerActive"] and not self._interruptible:
            if self.query.awaitTermination(_POLL_SECONDS):
                break
        self.query.stop()
        return self

    def _renew_views(self) -> None:
        for name in self._views:
            self.read(name).createOrReplaceTempView(name)

    def _start(self, writer: DataStreamWriter) -> Self:
        if self.settings.continuous:
            writer = writer.trigger(processingTime=self.settings.interval)
        else:
            writer = writer.trigger(availableNow=True)
        # Query names must be unique per session, and the same job may run on several topics.
        name = f"{self.name}-{zlib.crc32(self.checkpoint.encode()):08x}"
        self.query = writer.start(queryName=name, checkpointLocation=self.checkpoint)
        return self


def start_materialized_view(
    name: str,
    totals: DataFrame,
    keys: Sequence[str],
    settings: JobSettings,
    transform: Transform = unchanged,
    mode: str = "update",
) -> StreamJob:
    """Persist a streaming aggregate to a table and register `transform(table)` as the view `name`.

    Mode 'update' upserts only the groups that a batch changed, so its cost scales with batch size.
    Mode 'complete' rewrites all groups every time. Filters on aggregates belong in `transform`:
    if applied to the stream, a group that stops matching would leave a stale row in the table.
    """
    job = StreamJob(totals.sparkSession, name, settings)
    if mode == "update":
        table = KeyedTable(job.spark, job.folder, totals.schema, keys)
        write = table.upsert
    elif mode == "complete":
        table = SnapshotTable(job.spark, job.folder, totals.schema)
        write = table.publish
    else:
        raise ValueError(f"mode must be update or complete, not {mode!r}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            drain(batch)
        else:
            write(batch, batch_id)

    job.offer_view(name, table, transform)
    return job.each_result(totals, write_batch, mode)


def drain(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink; Spark commits state only as a batch is consumed."""
    batch.write.format("noop").mode("append").save()
