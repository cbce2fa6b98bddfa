"""Apply a user-defined Python function to a stream, with per-key state in Spark's state store."""

import copy
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from needledrop.files import Location
from needledrop.plans.workspace import cached
from needledrop.sinks.tables import AppendTable
from needledrop.streaming.jobs import JobSettings, StreamJob
from needledrop.streaming.ordering import BY_ARRIVAL, Ordering

Step = Callable[[Any, Mapping[str, Any]], tuple[Any, Mapping[str, Any] | None]]

_OUTCOMES_PER_CHUNK = 10_000


def start_keyed_processor(
    name: str,
    events: DataFrame,
    keys: Sequence[str],
    initial: Any,
    step: Step,
    result: StructType,
    settings: JobSettings,
    ordering: Ordering = BY_ARRIVAL,
    key_groups: int = 4096,
) -> StreamJob:
    """Call `step(state, event)` for each key's events in order, and append the results.

    `step` returns the new state and a dict matching the `result` schema, or None to emit nothing.
    Events, states and results are serialized as JSON to preserve nulls and 64-bit numbers. An
    exception fails the job. An arbitrary function can't be parallelized, so a key's events in a
    batch go to one task: use a fine-grained key such as user and track, or `start_running_totals`
    for sums.

    Each call from Spark into Python costs far more than a step, so keys are hashed into
    `key_groups`. Each group shares one call and one state row, which holds each key's state. A
    batch rewrites every state row it touches: use one group per few thousand keys, and more for
    large states or small batches. The group count is fixed for the lifetime of a checkpoint.
    """
    if key_groups < 1:
        raise ValueError(f"key_groups must be positive, not {key_groups}")
    # A JSON-encoded key keeps null and empty values distinct and avoids pandas type conversion.
    serialized = events.select(
        to_json(struct(*keys)).alias("key"),
        to_json(array(*ordering.columns())).alias("order"),
        to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
            "event"
        ),
    ).withColumn("key_group", pmod(xxhash64("key"), lit(key_groups)))
    position_cols = [*ordering.lanes, ordering.position]

    def process_events(
        states: dict[str, str], rows: Iterable[Sequence]
    ) -> Iterator[str]:
        sorted_rows = sorted(rows, key=lambda row: (row[0], json.loads(row[1])))
        for key, key_rows in groupby(sorted_rows, itemgetter(0)):
            state = json.loads(states[key]) if key in states else copy.deepcopy(initial)
            for row in key_rows:
                event = json.loads(row[2])
                outcome = {column: event[column] for column in position_cols}
                state, outcome["result"] = step(state, event)
                yield json.dumps(outcome)
            states[key] = json.dumps(state)

    def process_group(
        _: tuple, pdfs: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = json.loads(group_state.get[0]) if group_state.exists else {}
        outcomes = process_events(
            states, (row for pdf in pdfs for row in pdf.to_numpy().tolist())
        )
        while chunk := list(islice(outcomes, _OUTCOMES_PER_CHUNK)):
            yield pd.DataFrame({"outcome": chunk})
        group_state.update((json.dumps(states),))

    output_schema = StructType(events.select(*position_cols).schema.fields).add(
        "result", result
    )
    processed = (
        serialized.groupBy("key_group")
        .applyInPandasWithState(
            process_group,
            "outcome string",
            "states string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            inline(array(from_json("outcome", output_schema, {"mode": "FAILFAST"})))
        )
    )
    job = StreamJob(events.sparkSession, name, settings)
    _validate_key_groups(job, key_groups)
    table = AppendTable(job.spark, job.folder, result)
    job.outputs[name] = table.read

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if ordering.check(job, batch, batch_id):
                table.append(
                    batch.where(isnotnull("result")).select("result.*"), batch_id
                )

    return job.each_result(processed, write_batch, "append")


def _validate_key_groups(job: StreamJob, key_groups: int) -> None:
    """Reject a checkpoint with a different key grouping, as keys would map to the wrong state row."""
    metadata_file = Location(job.spark, f"{job.checkpoint}/key-groups.json")
    if not metadata_file.exists():
        if Location(job.spark, job.checkpoint).find("offsets/*"):
            raise ValueError(
                f"{job.checkpoint} has no key groups; use a new checkpoint and output"
            )
        metadata_file.write_json(key_groups)
    elif (saved_key_groups := metadata_file.read_json()) != key_groups:
        raise ValueError(
            f"{job.checkpoint} has {saved_key_groups} key groups, not {key_groups}"
        )
