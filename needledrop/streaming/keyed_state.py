"""Per-key running totals for every event, backed by Spark's state store.

Spark's arbitrary stateful operators send all of a key's rows in a batch to one task. An aggregate
in update mode avoids this skew: it partially aggregates before the shuffle, looks up only the
batch's keys, and emits their updated totals. An event's running total is the updated total minus
the sum of the later events in the batch, which is computed in parallel slices.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import StructType

from needledrop.files import Location
from needledrop.operators.running import running_min, running_sum, with_running_values
from needledrop.plans.workspace import materialize
from needledrop.sinks.tables import AppendTable
from needledrop.sinks.views import Transform
from needledrop.sources.tables import empty_table, stream_files
from needledrop.streaming.jobs import BatchHandler, JobSettings, StreamJob
from needledrop.streaming.ordering import Ordering


def foreach_update(
    job: StreamJob, stream: DataFrame, handler: BatchHandler
) -> StreamJob:
    """Start passing a stateful stream's per-batch updates to `handler`, materialized for reuse."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Adaptive execution is disabled in a stateful stream's session, so use the job's session.
        handler(
            materialize(empty_table(job.spark, stream.schema).union(batch)), batch_id
        )

    return job.each_result(stream, process_batch, "update")


def foreach_batch_with_totals(
    job: StreamJob,
    events: DataFrame,
    totals: DataFrame,
    handler: Callable[[DataFrame, DataFrame, int], None],
) -> StreamJob:
    """Start calling `handler` with each batch's events, updated `totals` rows and batch ID."""
    combined = events.select(struct("*").alias("event")).unionByName(
        totals.select(struct("*").alias("total")), allowMissingColumns=True
    )

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        parts = (
            batch.filter(isnotnull(name)).select(f"{name}.*")
            for name in combined.columns
        )
        handler(*parts, batch_id)

    return foreach_update(job, combined, split_batch)


def start_running_totals(
    name: str,
    events: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    amounts: Mapping[str, Column],
    transform: Transform,
    settings: JobSettings,
    lowest: Sequence[str] = (),
) -> StreamJob:
    """Compute per-key running sums of the integer `amounts`, apply `transform` and append the rows.

    The `lowest` columns must increase in event order, and take the value of the key's first event.
    """
    job = StreamJob(events.sparkSession, name, settings)
    events = events.withColumns(
        {total: value.cast("bigint") for total, value in amounts.items()}
    )
    totals = events.groupBy(*keys).agg(
        *[F.sum(total).alias(total) for total in amounts],
        *[F.min(column).alias(column) for column in lowest],
    )
    table = AppendTable(job.spark, f"{job.folder}/emitted", transform(events).schema)
    job.outputs[name] = table.read

    is_event = isnotnull(ordering.position)
    reverse_aggs = {
        f"_before_{total}": running_sum(
            when(is_event, -col(total)).otherwise(col(total))
        )
        for total in amounts
    } | {column: running_min(when(~is_event, col(column))) for column in lowest}
    running_totals = {total: col(f"_before_{total}") + col(total) for total in amounts}

    def write_batch(batch: DataFrame, updated_totals: DataFrame, batch_id: int) -> None:
        if count := ordering.check(job, batch, batch_id):
            rows = updated_totals.unionByName(batch, allowMissingColumns=True)
            running_df = with_running_values(
                rows, keys, ordering.reversed_columns(), count, **reverse_aggs
            )
            table.append(
                transform(running_df.filter(is_event).withColumns(running_totals)),
                batch_id,
            )

    return foreach_batch_with_totals(job, events, totals, write_batch)


def initial_rows(
    job: StreamJob, seed_df: DataFrame | None, schema: StructType
) -> DataFrame:
    """Return a stream that emits `seed_df` in a new job's first batch, and nothing on restarts."""
    seed_dir = f"{job.folder}/initial"
    if not Location(job.spark, seed_dir).exists():
        staging_dir = f"{job.folder}/.{uuid.uuid4().hex}"
        Location(job.spark, staging_dir).make_folder()
        if seed_df is not None:
            seed_df.write.mode("append").parquet(staging_dir)
        Location(job.spark, staging_dir).rename("initial")
    return stream_files(job.spark, seed_dir, schema)
