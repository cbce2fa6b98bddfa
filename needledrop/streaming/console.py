"""Console output for streaming queries, with a stored history of the displayed rows."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from needledrop import schemas
from needledrop.plans.workspace import materialize
from needledrop.sinks.tables import AppendTable
from needledrop.streaming.jobs import JobSettings, StreamJob


def start_tail(events: DataFrame, settings: JobSettings, **show_options) -> StreamJob:
    """Print the first new events of each batch without storing them. See `StreamJob.show`."""
    return StreamJob(events.sparkSession, "tail", settings).show(events, **show_options)


def start_console_sink(
    name: str,
    stream_df: DataFrame,
    settings: JobSettings,
    mode: str = "append",
    rows: int = 20,
    truncate: bool = False,
) -> StreamJob:
    """Write the first `rows` result rows to the console sink as each micro-batch completes.

    Output mode 'append' shows new rows, 'update' changed rows and 'complete' the full table. The
    job's output stores every displayed row with its `batch_number` and `place`, both 1-based.
    """
    job = StreamJob(stream_df.sparkSession, name, settings)
    position_fields = schemas.fields(batch_number=schemas.INT, place=schemas.INT)
    history = AppendTable(
        job.spark, job.folder, StructType([*position_fields, *stream_df.schema])
    )
    job.outputs[name] = history.read

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed if the whole batch is computed, so materialize before limiting.
        preview = materialize(batch_df).limit(rows).toArrow()
        row_numbers = pa.array(range(1, len(preview) + 1), pa.int32())
        preview_df = job.spark.createDataFrame(
            preview.add_column(0, "place", row_numbers)
        ).coalesce(1)
        print(f"{name}, batch {batch_id + 1}", flush=True)
        preview_df.write.save(format="console", numRows=rows, truncate=truncate)
        history.append(
            preview_df.withColumn("batch_number", lit(batch_id + 1)), batch_id
        )

    return job.each_result(stream_df, show_batch, mode)
