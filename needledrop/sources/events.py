"""Decode topic records into typed events. Supports both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string
from pyspark.sql.types import StructType

from needledrop.functions.payloads import (
    json_text,
    payload_columns,
    with_column_evaluated_once,
    with_payload,
)
from needledrop.functions.scoring import ACTION_SCORES, with_scores
from needledrop.schemas import (
    INTERACTION_PAYLOAD,
    LISTEN_PAYLOAD,
    RECORD_POSITION,
    select_fields,
)

BAD_PAYLOAD_POLICIES = ("keep", "drop", "fail")


def decode_records(
    records: DataFrame, schema: StructType, on_bad: str = "keep"
) -> DataFrame:
    """Return each record's partition, offset, `broker_time` and the payload fields in `schema`.

    `on_bad` handles payloads that aren't JSON objects: keep as all-null fields, drop, or fail.
    """
    if on_bad not in BAD_PAYLOAD_POLICIES:
        raise ValueError(
            f"on_bad must be one of {', '.join(BAD_PAYLOAD_POLICIES)}, not {on_bad!r}"
        )
    decoded_df = with_payload(records, schema)
    is_object = col("payload").isNotNull()
    if on_bad == "drop":
        decoded_df = decoded_df.filter(is_object)
    elif on_bad == "fail":
        error_msg = format_string(
            "no JSON object at partition %d, offset %d", *RECORD_POSITION
        )
        decoded_df = decoded_df.filter(assert_true(is_object, error_msg).isNull())
    return decoded_df.select(*RECORD_POSITION, "broker_time", *payload_columns(schema))


def decode_listens(records: DataFrame, *fields: str, on_bad: str = "keep") -> DataFrame:
    """Decode listen events with the given payload fields, or all 18 by default."""
    return decode_records(records, select_fields(LISTEN_PAYLOAD, *fields), on_bad)


def decode_interactions(
    records: DataFrame, scores: Mapping[str, int] = ACTION_SCORES, on_bad: str = "keep"
) -> DataFrame:
    """Decode player interactions with all nine payload fields and add `action_score`."""
    return with_scores(decode_records(records, INTERACTION_PAYLOAD, on_bad), scores)


def decode_schemaless(records: DataFrame) -> DataFrame:
    """Return payloads as JSON strings in a single `data` column, with null for malformed ones."""
    return with_column_evaluated_once(
        records, "data", json_text("record_value")
    ).select("data")
