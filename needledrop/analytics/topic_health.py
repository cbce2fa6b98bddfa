"""Topic health reports: partition statistics, payload profiling and schema validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, when
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from needledrop.functions.payloads import (
    explode_fields,
    json_text,
    decode_utf8,
    with_column_evaluated_once,
)
from needledrop.operators.ranking import top_rows
from needledrop.schemas import RECORD_POSITION


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union records from multiple topics, tagging each with its `source_table`."""
    tagged_dfs = [
        df.select(lit(name).alias("source_table"), "*") for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def decode_as_text(records: DataFrame) -> DataFrame:
    """Decode keys and payloads as text for inspection; invalid UTF-8 becomes null."""
    return records.select(
        "topic",
        *RECORD_POSITION,
        "broker_time",
        decode_utf8("record_key").alias("key_text"),
        decode_utf8("record_value").alias("value_text"),
    )


def preview_records(records: DataFrame, size: int = 10) -> DataFrame:
    """Return the first `size` records by partition and offset, with JSON payloads in `data`."""
    # Computing the partition and offset bounds first lets the scan skip nearly all payloads.
    positions = records.select(*RECORD_POSITION).orderBy(*RECORD_POSITION).limit(size)
    max_partition, max_offset = positions.agg(*map(F.max, RECORD_POSITION)).first()
    in_bounds = (col("partition_id") <= max_partition) & (
        col("record_offset") <= max_offset
    )
    preview = top_rows(records.filter(in_bounds), RECORD_POSITION, size, "preview_rank")
    return preview.select(
        "preview_rank", *RECORD_POSITION, json_text("record_value").alias("data")
    )


def build_ingestion_report(records: DataFrame, *keys: str) -> DataFrame:
    """Report the record count, offset range and payload size by `keys` and partition."""
    return records.groupBy(*keys, "partition_id").agg(*_volume_aggregates())


def audit_partitions(records: DataFrame, *keys: str) -> DataFrame:
    """Report ingestion volume, offset gaps, key skew and latest arrival per topic partition."""
    group_keys = [*keys, "topic", "partition_id"]
    per_key = records.groupBy(*group_keys, "record_key").agg(
        *_volume_aggregates(), F.max("broker_time").alias("last_arrival")
    )
    measures = [
        "sum(record_count) AS record_count",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "max(last_offset) - min(first_offset) + 1 - sum(record_count) AS missing_offsets",
        "sum(payload_bytes) AS payload_bytes",
        "sum(if(record_key IS NULL, record_count, 0)) AS keyless_records",
        "max(if(record_key IS NULL, 0, record_count)) AS top_key_records",
        "max(last_arrival) AS last_arrival",
    ]
    return per_key.groupBy(*group_keys).agg(*map(expr, measures))


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.sum(coalesce(length("record_value"), lit(0))).alias("payload_bytes"),
    ]


def profile_fields(records: DataFrame, *keys: str) -> DataFrame:
    """Count the JSON objects containing each top-level field, by `keys` and JSON type."""
    return (
        explode_fields(records)
        .filter(col("field_name").isNotNull())
        .groupBy(*keys, "field_name", "json_type")
        .agg(count("*").alias("record_count"))
    )


def find_schema_violations(records: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record and schema field that is `missing` or has the `wrong_type`.

    A payload that is not a JSON object yields a single `not_object` violation for field '*'.
    """
    field_name = col("field_name")
    json_type = col("json_type")
    violation = (
        when(field_name.isNull(), "not_object")
        .when(json_type.isNull(), "missing")
        .when(json_type == "null", None)
    )
    for data_type in dict.fromkeys(field.dataType for field in schema):
        names = [field.name for field in schema if field.dataType == data_type]
        violation = violation.when(
            field_name.isin(names), when(~_matches_type(data_type), "wrong_type")
        )
    checked_fields = with_column_evaluated_once(
        explode_fields(records, schema.names), "problem", violation
    )
    return checked_fields.filter("problem IS NOT NULL").selectExpr(
        *RECORD_POSITION, "coalesce(field_name, '*') AS field_name", "problem"
    )


def _matches_type(data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return col("number_text").try_cast(data_type).isNotNull()
    return col("json_type") == (
        "string" if isinstance(data_type, StringType) else "number"
    )
