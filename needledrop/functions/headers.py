"""Helpers for record headers, which carry metadata alongside the payload."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct

from needledrop.schemas import HEADERS


def as_headers(columns: Sequence[str]) -> Column:
    """Build a message's `headers` array with one entry per column, cast to string."""
    entries = [struct(lit(name), col(name).cast("string")) for name in columns]
    return array(*entries).cast(HEADERS).alias("headers")


def header_text(name: str) -> Column:
    """Return the value of the first header with this name as a string, or null if absent."""
    matching = F.filter("headers", lambda header: header["key"] == name)
    return get(matching, 0)["value"].cast("string")
