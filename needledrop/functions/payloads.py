"""Strict JSON decoding of record payloads, inside the JVM.

Spark's JSON functions stop reading after the first value, so `{"a": 1} junk` would be accepted.
Each payload is therefore parsed as the first element of an array, followed by a sentinel. The
sentinel is parsed as the second element only if the payload is exactly one document. Its value is
a random per-process token, so a payload cannot spoof it.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    substr,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from needledrop import schemas

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}
_SEAL_FIELD = "__seal"
_SEAL_VALUE = secrets.token_hex(12)
_SENTINEL = f'{{"{_SEAL_FIELD}":"{_SEAL_VALUE}"}}'
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# The parser rejects numbers over 1,000 digits long. Digits past this limit don't affect a double.
_MAX_DIGITS = 330
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"


def decode_utf8(data: Column | str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    column = col(data) if isinstance(data, str) else data
    return try_validate_utf8(column.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one standard JSON document of any type. Never null."""
    wrapped = concat(lit("["), _truncate_long_numbers(text), lit(f",{_SENTINEL}]"))
    elements = from_json(wrapped, "array<string>", _STANDARD_JSON)
    return F.slice(elements, 2, 2).eqNullSafe(lit([_SENTINEL]))


def json_text(col_name: str) -> Column:
    """Cast a binary column to string if it is a single UTF-8 JSON document, otherwise null."""
    return when(is_json(decode_utf8(col_name)), col(col_name).cast("string"))


def payload_error(col_name: str) -> Column:
    """Return the error code (null_payload, empty, not_utf8, not_json), or null for valid JSON."""
    text = col(col_name).cast("string")
    return (
        when(text.isNull(), "null_payload")
        .when(text == "", "empty")
        .when(~is_valid_utf8(text), "not_utf8")
        .when(~is_json(text), "not_json")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a projected expression into every filter it pushes down, which would parse
    each payload several times. Generator output is not inlined.
    """
    return df.select("*", explode(array(expr)).alias(name))


def with_payload(records: DataFrame, schema: StructType) -> DataFrame:
    """Add a `payload` struct parsed with `schema`, or null if the value is not a JSON object.

    A type mismatch in a numeric field nulls only that field. A string field receives non-string
    values as JSON text. Declare only the top-level fields you need; others are skipped.
    """
    schema_with_sentinel = schemas.extend_schema(schema, **{_SEAL_FIELD: schemas.TEXT})
    return _parse_json_object(
        records, _quote_numbers("record_value", schema), schema_with_sentinel
    )


def payload_columns(schema: StructType) -> list[Column]:
    """Return the `payload` fields as columns, aliased to their table column names."""
    payload = col("payload")
    return [
        payload[name].alias(schemas.COLUMN_NAMES.get(name, name))
        for name in schema.names
    ]


def explode_fields(records: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Explode to one row per top-level field, adding `field_name`, `json_type` and `number_text`.

    Duplicate keys keep their last value. A missing `required` field has a null type, and a
    payload that is not a JSON object yields one row with a null field name.
    """
    prefixed = when(
        decode_utf8("record_value").isNotNull(), _prefix_json_strings("record_value")
    )
    parsed = _parse_json_object(
        records, prefixed, MapType(schemas.TEXT, schemas.TEXT)
    ).selectExpr(
        *records.columns, "map_keys(payload) AS names", "map_values(payload) AS texts"
    )
    missing_fields = array_except(lit([f" {name}" for name in required]), "names")
    value = get("texts", "at")
    json_type = (
        when(col("at") >= F.size("names"), None)
        .when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return (
        parsed.selectExpr("*", "size(array_distinct(names)) < size(names) AS repeats")
        .select(
            "*", posexplode_outer(concat("names", missing_fields)).alias("at", "name")
        )
        .filter(
            "if(repeats, NOT array_contains(slice(names, at + 2, size(names)), name), true)"
        )
        .select(
            *records.columns,
            substr("name", lit(2)).alias("field_name"),
            json_type.alias("json_type"),
            when(json_type == "number", value).alias("number_text"),
        )
    )


def _prefix_json_strings(col_name: str) -> Column:
    """Prefix every JSON string with a space to distinguish "7" from 7 once both are strings.

    A space after a closing quote is harmless, so the regex is only needed for escaped quotes.
    """
    text = col(col_name).cast("string")
    regex_replaced = regexp_replace(text, _STRING_LITERAL, '" $1')
    literal_replaced = replace(text, lit('"'), lit('" '))
    return when(text.contains('\\"'), regex_replaced).otherwise(literal_replaced)


def _quote_numbers(col_name: str, schema: StructType) -> Column:
    """Quote numeric values in a payload's string fields to preserve their original formatting.

    The parser would otherwise round-trip floats through a double. Only the rare payloads that are
    long, or contain a float outside the schema's numeric fields, are rewritten.
    """
    fields = {re.escape(field.name): field.dataType == schemas.TEXT for field in schema}
    text_keys = "|".join(name for name, is_text in fields.items() if is_text)
    skip_numeric = "".join(
        f'(?<!"{name}":)' for name, is_text in fields.items() if not is_text
    )
    has_float = (
        col(col_name)
        .cast("string")
        .rlike(rf':(?=\s*+-?\d++[.eE])(?<=["\s]:){skip_numeric}')
    )
    pattern = rf'("(?:{text_keys})"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'
    text = decode_utf8(col_name)
    is_long = octet_length(col_name) > 3 * _MAX_DIGITS
    quoted = regexp_replace(text, pattern, '$1"$2"')
    return when(is_long | has_float, quoted).otherwise(text)


def _truncate_long_numbers(text: Column, size: Column | None = None) -> Column:
    """Truncate overlong digit sequences outside strings without affecting JSON validity."""
    size = octet_length(text) if size is None else size
    pattern = rf'(?s)("(?:[^"\\]++|\\.)*+"?)|(\d{{{_MAX_DIGITS}}})\d++'
    return when(
        size > 3 * _MAX_DIGITS, regexp_replace(text, pattern, "$1$2")
    ).otherwise(text)


def _parse_json_object(
    records: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    wrapper_schema = schemas.fields(elements=ArrayType(schema), irregular=schemas.TEXT)
    text = _truncate_long_numbers(text, octet_length("record_value"))
    wrapped = concat(lit('{"elements":['), text, lit(f",{_SENTINEL}]}}"))
    parsed = with_column_evaluated_once(
        records, "payload", from_json(wrapped, wrapper_schema, _STANDARD_JSON)
    )

    elements = col("payload.elements")
    corrupt_record = col("payload.irregular")
    has_sentinel = (F.size(elements) == 2) & (
        get(elements, 1)[_SEAL_FIELD] == _SEAL_VALUE
    )
    # Spark skips both mistyped and malformed fields and puts the text in the corrupt record column
    # (`irregular`). Only those rare payloads are parsed again to distinguish the two cases.
    is_well_formed = corrupt_record.isNull() | is_json(corrupt_record)
    return parsed.withColumn(
        "payload", when(has_sentinel & is_well_formed, get(elements, 0))
    )
