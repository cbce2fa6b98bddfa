"""Tests for strict JSON decoding. All payloads, including the corrupt ones, are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from needledrop import schemas
from needledrop.analytics.topic_health import profile_fields, find_schema_violations
from needledrop.functions.payloads import payload_error, with_payload
from needledrop.sources.events import decode_listens, decode_records
from tests.support import to_multiset, frame, records

PAYLOAD_SCHEMA = schemas.fields(
    id=schemas.LONG, small=schemas.INT, name=schemas.TEXT, price=schemas.DOUBLE
)


def topic(spark, payloads):
    return frame(spark, records(payloads), schemas.RECORD)


def collect_in_offset_order(df, *columns):
    return [
        tuple(row) for row in df.orderBy("record_offset").select(*columns).collect()
    ]


def parse_reference_document(payload: bytes):
    """Return the parsed JSON in a one-element list, or an empty list if the payload is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(payload.decode(), parse_constant=reject_constant)]
    except ValueError:
        return []


def generate_corrupt_payloads(count: int) -> list[bytes]:
    rng = random.Random(1)
    seed_payloads = [
        rb'{"id": -12, "name": "a\"\u00e9\\", "price": 1.5e2, "more": [true, {"id": null}]}',
        b'{"name": "x", "small": "3", "id": [1]}',
        b'[1, "two"]',
        b'"text"',
        b"0.5",
    ]
    tokens = [bytes([byte]) for byte in b"{}[]\",:\\'0.e-+ \t\n\x00\xff/xu"] + [
        b"",
        b"NaN",
        b"{}",
    ]
    payloads = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def test_json_validation_matches_standard_parser(spark):
    edge_cases = [b'{"name":"\t}', b'{"name":"\\x,"id":1}', b'{},{"__seal":"0"}]}']
    payloads = generate_corrupt_payloads(20_000) + edge_cases
    decoded = with_payload(topic(spark, payloads), PAYLOAD_SCHEMA)
    results = collect_in_offset_order(
        decoded, payload_error("record_value").isNull(), col("payload").isNotNull()
    )
    for payload, result in zip(payloads, results):
        documents = parse_reference_document(payload)
        assert result == (
            bool(documents),
            any(isinstance(doc, dict) for doc in documents),
        ), payload
    assert len(set(results)) == 3


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        b'{"id": 9223372036854775807, "name": " a ", "price": 2}': (
            2**63 - 1,
            None,
            " a ",
            2,
        ),
        b'{"id": 9223372036854775808, "small": 2147483648, "name": 7}': (
            None,
            None,
            "7",
            None,
        ),
        b'{"id": "1", "small": 1.0, "price": "NaN", "name": false}': (
            None,
            None,
            "false",
            None,
        ),
        b'{"id": [1], "price": {"price": 1}, "small": 3, "name": [1, 2]}': (
            None,
            3,
            "[1,2]",
            None,
        ),
        b'{"ID": 1, "Name": "x", "nested": {"id": 1}}': (None, None, None, None),
        b'{"id": 1, "id": 2, "name": "\\ud83c\\udfa7\\n"}': (
            2,
            None,
            "\U0001f3a7\n",
            None,
        ),
    }
    decoded = decode_records(topic(spark, cases), PAYLOAD_SCHEMA, on_bad="fail")
    assert collect_in_offset_order(decoded, *PAYLOAD_SCHEMA.names) == list(
        cases.values()
    )


def test_string_fields_preserve_numeric_literals_of_any_length(spark):
    digits = "7" * 1100
    numbers = [
        "12345678901234567890.5",
        "1e999",
        "-1.50",
        digits,
        f'"{digits}"',
        '"1.0"',
    ]
    payloads = [
        f'{{"extra": 0.{digits}, "name" : {text}, "id": 1}}'.encode()
        for text in numbers
    ]
    decoded = decode_records(topic(spark, payloads), PAYLOAD_SCHEMA)
    assert collect_in_offset_order(decoded, "name", "id") == [
        (text.strip('"'), 1) for text in numbers
    ]
    assert to_multiset(
        topic(spark, payloads).select(payload_error("record_value"))
    ) == {(None,): 6}


def test_on_bad_mode_keeps_drops_or_fails_on_malformed_payloads(spark):
    records_df = topic(spark, [{"userId": "7"}, b"oops", [{"userId": "8"}], {}])
    assert to_multiset(decode_listens(records_df), "user_id") == {("7",): 1, (None,): 3}
    assert collect_in_offset_order(
        decode_listens(records_df, on_bad="drop"), "record_offset"
    ) == [(0,), (3,)]
    with pytest.raises(
        PySparkException, match="no JSON object at partition 0, offset [12]"
    ):
        decode_listens(records_df, on_bad="fail").collect()
    with pytest.raises(ValueError, match="on_bad"):
        decode_listens(records_df, on_bad="ignore")


def test_payload_error_reports_each_failure_reason(spark):
    records_df = topic(spark, [None, b"", b"\xc3", b" ", b"\xef\xbb\xbf{}", b" null "])
    assert [
        reason
        for (reason,) in collect_in_offset_order(
            records_df, payload_error("record_value")
        )
    ] == [
        "null_payload",
        "empty",
        "not_utf8",
        "not_json",
        "not_json",
        None,
    ]


def test_profile_uses_last_value_for_duplicate_or_escaped_keys(spark):
    payloads = [
        rb'{"a": 1, "\u0061": "1", "": null, "s": {"x": 1, "x": 2}, "q\"": "true", "n": 1e999}',
        rb'{"a": "[", "s": false, "A": ["\\"]}',
        {"long": '"\\' * 20_000},
        b'{"a": 1} junk',
    ]
    assert to_multiset(profile_fields(topic(spark, payloads))) == to_multiset(
        [
            ("a", "string", 2),
            ("", "null", 1),
            ("s", "object", 1),
            ("s", "boolean", 1),
            ('q"', "string", 1),
            ("n", "number", 1),
            ("A", "array", 1),
            ("long", "string", 1),
        ]
    )


def test_schema_validation_distinguishes_missing_from_null_and_floats_from_integers(
    spark,
):
    payloads = [
        {"id": None, "small": -(2**31), "name": "", "price": 1, "extra": []},
        b'{"id": 1.0, "small": 1e2, "name": 7, "price": "1"}',
        {"id": 2**31, "small": 2**31, "Name": "x"},
        b"[]",
    ]
    violations = find_schema_violations(topic(spark, payloads), PAYLOAD_SCHEMA)
    assert to_multiset(
        violations, "record_offset", "field_name", "problem"
    ) == to_multiset(
        [(1, name, "wrong_type") for name in PAYLOAD_SCHEMA.names]
        + [(2, "small", "wrong_type"), (2, "name", "missing"), (2, "price", "missing")]
        + [(3, "*", "not_object")]
    )
