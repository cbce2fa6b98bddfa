"""Named topic consumers. Each tracks its own offsets, independently of other consumers."""

import json
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from needledrop import schemas
from needledrop.functions.payloads import json_text
from needledrop.plans.tasks import pickle_modules_by_value
from needledrop.sinks.views import Transform, unchanged
from needledrop.sources.topics import Topic
from needledrop.streaming.ingest import start_routing
from needledrop.streaming.jobs import JobSettings, StreamJob

JsonHandler = Callable[[Any], Mapping[str, Any]]

_HandlerResult = tuple[Mapping[str, Any] | None, str | None]
_CONVERSION_ERRORS = (pa.ArrowException, OverflowError, TypeError, ValueError)

pickle_modules_by_value(__name__)


def start_reader(
    name: str,
    topic: Topic,
    settings: JobSettings,
    starting_offsets: str = "earliest",
    transform: Transform = unchanged,
) -> StreamJob:
    """Append unconsumed records to the output. `starting_offsets` applies only to the first run."""
    job = StreamJob(topic.spark, name, settings)
    return job.append_files(transform(topic.stream(starting_offsets, job.checkpoint)))


def start_json_consumer(
    name: str,
    topic: Topic,
    handler: JsonHandler,
    result_schema: StructType,
    settings: JobSettings,
    starting_offsets: str = "earliest",
) -> StreamJob:
    """Run a Python `handler` on each new record; outputs are `handled` and `skipped`."""
    records = topic.stream(starting_offsets, settings.checkpoint_of(name))
    position_cols = schemas.RECORD_POSITION
    return start_routing(
        name,
        apply_handler(records, handler, result_schema),
        settings,
        handled=lambda batch: batch.where("error IS NULL").select(
            *position_cols, "result.*"
        ),
        skipped=lambda batch: batch.where("error IS NOT NULL").select(
            *position_cols, "error"
        ),
    )


def apply_handler(
    records: DataFrame, handler: JsonHandler, result_schema: StructType
) -> DataFrame:
    """Return each record's partition and offset with the handler's `result` or an `error`.

    The handler runs on the executors, takes the parsed JSON and returns a dict matching
    `result_schema`. Invalid JSON, an exception or a result type mismatch affects only that record.
    Prefer column expressions where possible.
    """
    result_type = to_arrow_type(result_schema)
    position = list(schemas.RECORD_POSITION)
    schema = schemas.fields(
        partition_id=schemas.INT,
        record_offset=schemas.LONG,
        result=result_schema,
        error=schemas.TEXT,
    )

    def handle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                _try_handler(handler, text) for text in batch["document"].to_pylist()
            ]
            try:
                results = pa.array([value for value, _ in outcomes], result_type)
            except _CONVERSION_ERRORS:
                outcomes = [
                    _validate_result_type(outcome, result_type) for outcome in outcomes
                ]
                results = pa.array([value for value, _ in outcomes], result_type)
            errors = pa.array([error for _, error in outcomes], pa.string())
            yield pa.record_batch(
                [*batch.select(position).columns, results, errors], schema.names
            )

    documents = records.select(*position, json_text("record_value").alias("document"))
    return documents.mapInArrow(handle_batches, schema)


def _try_handler(handler: JsonHandler, text: str | None) -> _HandlerResult:
    if text is None:
        return None, "the payload isn't JSON"
    try:
        return handler(json.loads(text)), None
    except Exception as error:
        return None, ascii(error)


def _validate_result_type(
    outcome: _HandlerResult, result_type: pa.DataType
) -> _HandlerResult:
    try:
        pa.scalar(outcome[0], result_type)
    except _CONVERSION_ERRORS as error:
        return None, ascii(error)
    return outcome
