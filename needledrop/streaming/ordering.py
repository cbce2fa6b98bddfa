"""Event ordering definitions and out-of-order detection for order-dependent jobs."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, concat_ws

from needledrop.files import Location
from needledrop.functions.times import arrival_order
from needledrop.streaming.jobs import StreamJob


class Ordering(NamedTuple):
    """Event order by the integer `columns()`. `position` increases per partition key (`lanes`)."""

    columns: Callable[[], list[Column]]
    lanes: tuple[str, ...]
    position: str

    def reversed_columns(self) -> list[Column]:
        """Return sort keys whose ascending order is the reverse of the event order."""
        return [bitwise_not(column) for column in self.columns()]

    def check(self, job: StreamJob, events: DataFrame, batch_id: int) -> int:
        """Return the batch's event count. Raises if an event precedes one from an earlier batch."""
        state = BatchState(job, "positions")
        max_positions = state.before(batch_id) or {}
        grouped = events.groupBy(concat_ws(",", *self.lanes))
        stats = grouped.agg(
            F.min(self.position), F.max(self.position), F.count("*")
        ).collect()
        for partition, first, last, _ in stats:
            if first < max_positions.get(partition, first):
                message = f"{self.position} went back from {max_positions[partition]} to {first}"
                raise ValueError(
                    f"{message} in partition {partition}" if partition else message
                )
            max_positions[partition] = last
        state.save(batch_id, max_positions)
        return sum(count for *_, count in stats)


BY_ARRIVAL = Ordering(arrival_order, ("partition_id",), "record_offset")
BY_SEQ = Ordering(lambda: [col("seq")], (), "seq")


class BatchState(NamedTuple):
    """A small value persisted between batches in the job's checkpoint directory.

    Writes alternate between two files, so a replayed batch can still read the previous state.
    """

    job: StreamJob
    name: str

    def before(self, batch_id: int) -> Any:
        file = self._file(batch_id - 1)
        return file.read_json() if batch_id and file.exists() else None

    def save(self, batch_id: int, value: Any) -> None:
        self._file(batch_id).overwrite_json(value)

    def _file(self, batch_id: int) -> Location:
        return Location(
            self.job.spark, f"{self.job.checkpoint}/{self.name}-{batch_id % 2}.json"
        )
