"""Stateless jobs that turn raw records into typed, validated and enriched tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from needledrop.functions.payloads import (
    payload_columns,
    payload_error,
    with_column_evaluated_once,
    with_payload,
)
from needledrop.functions.scoring import ACTION_SCORES, with_scores
from needledrop.plans.workspace import materialize
from needledrop.schemas import INTERACTION_PAYLOAD, RECORD, RECORD_POSITION
from needledrop.sinks.tables import AppendTable
from needledrop.sinks.views import Transform
from needledrop.sources.events import decode_listens
from needledrop.streaming.jobs import JobSettings, StreamJob


def start_listen_ingest(
    records: DataFrame, settings: JobSettings, on_bad: str = "keep"
) -> StreamJob:
    """Append each listen record exactly once, with its partition, offset and 18 typed columns."""
    listens = decode_listens(records, on_bad=on_bad).drop("broker_time")
    return StreamJob(records.sparkSession, "listens", settings).append_files(listens)


def start_interaction_ingest(
    records: DataFrame, settings: JobSettings, scores: Mapping[str, int] = ACTION_SCORES
) -> StreamJob:
    """Parse and score JSON objects into `scored`, and append all other records to `rejects`."""
    is_object = col("payload").isNotNull()

    def score_valid_records(batch: DataFrame) -> DataFrame:
        columns = [*RECORD_POSITION, *payload_columns(INTERACTION_PAYLOAD)]
        return with_scores(batch.filter(is_object).select(*columns), scores)

    def get_rejects(batch: DataFrame) -> DataFrame:
        return batch.filter(~is_object).select(*RECORD.names)

    decoded = with_payload(records, INTERACTION_PAYLOAD)
    return start_routing(
        "interactions",
        decoded,
        settings,
        scored=score_valid_records,
        rejects=get_rejects,
    )


def start_quarantine(records: DataFrame, settings: JobSettings) -> StreamJob:
    """Route records unchanged: valid JSON to `passed`, others to `quarantined` with a `reason`."""
    return start_routing(
        "payload_check",
        with_column_evaluated_once(records, "reason", payload_error("record_value")),
        settings,
        passed=lambda batch: batch.filter("reason IS NULL").drop("reason"),
        quarantined=lambda batch: batch.filter("reason IS NOT NULL"),
    )


def enrich(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join listen events to catalog track metadata, flagging matches with `in_catalog`."""
    metadata_cols = [
        "track_name",
        "album_title",
        "artist_name",
        "genre",
        "track_length_ms",
    ]
    track_lookup = catalog.selectExpr(
        "track_id",
        "true AS in_catalog",
        *metadata_cols,
        "double(unit_price) AS unit_price",
    )
    event_cols = ["seq", "ts", "user_id", "track_id"]
    return (
        listens.select(*event_cols)
        .join(track_lookup, "track_id", "left")
        .fillna({"in_catalog": False})
        .select(*event_cols, "in_catalog", *metadata_cols, "unit_price")
    )


def start_enrichment(
    listens: DataFrame, catalog: DataFrame, settings: JobSettings
) -> StreamJob:
    """Append each event exactly once, enriched from a catalog snapshot taken at job start.

    The stream is stateless, so adaptive query execution can split partitions skewed by hit tracks.
    """
    enriched = enrich(listens, materialize(catalog))
    return StreamJob(listens.sparkSession, "enriched_listens", settings).append_files(
        enriched
    )


def start_routing(
    name: str, stream: DataFrame, settings: JobSettings, **routes: Transform
) -> StreamJob:
    """Read each batch once and append each route's result to the output of the same name."""
    job = StreamJob(stream.sparkSession, name, settings)
    tables = {
        output: AppendTable(job.spark, f"{job.folder}/{output}", route(stream).schema)
        for output, route in routes.items()
    }
    job.outputs |= {output: table.read for output, table in tables.items()}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for output, route in routes.items():
            tables[output].append(route(batch), batch_id)

    return job.each_batch(stream, write_batch)
