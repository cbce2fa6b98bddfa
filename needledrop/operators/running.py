"""Skew-resistant running aggregates that split hot keys across tasks.

A plain window sorts all rows of a key in one task. This module samples the input to detect hot
keys and splits them into contiguous slices. Each slice is windowed independently and then
combined with the contribution of the key's other slices, using one summary row per slice.
Sampling only determines the slice boundaries: results are exact wherever they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from needledrop.operators.joins import null_safe_join
from needledrop.plans.tasks import parallelism

# Keyed input up to this size, such as a typical micro-batch, is not worth sampling.
SMALL_INPUT_ROWS = 10_000

# Bounds the sample, and therefore the boundaries and summary rows, regardless of input size.
_MAX_SAMPLES = 2**18
# A key is hot once it fills half a task. Slices are smaller so hash partitioning balances them.
_SAMPLES_PER_TASK = 64
_SAMPLES_OF_HOT_KEY = 32
_SAMPLES_PER_SLICE = 8
_POSITION, _SLICE = "_position", "_slice"


class RunningAggregate(NamedTuple):
    """Expressions that compute a running aggregate within a slice and merge it across slices."""

    over_rows: Callable[[WindowSpec], Column]
    summary: Column
    over_summaries: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


class _SliceBoundaries(NamedTuple):
    positions: Column
    count: int
    key_hashes: list[int]


def running_aggregate(
    value: Column | str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> RunningAggregate:
    """Build a cumulative aggregate from a function whose partial results can be re-aggregated.

    `combine_fn(later, earlier)` merges two partial results, either of which may be null.
    """
    start = Window.unboundedPreceding
    return RunningAggregate(
        lambda window: agg_fn(value).over(window.rowsBetween(start, 0)),
        agg_fn(value),
        lambda summary, window: agg_fn(summary).over(window.rowsBetween(start, -1)),
        combine_fn,
    )


def running_sum(value: Column | str) -> RunningAggregate:
    return running_aggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_count() -> RunningAggregate:
    """Build a 1-based, 64-bit row number within each key."""
    return running_sum(lit(1))


def running_min(value: Column | str) -> RunningAggregate:
    return running_aggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return running_aggregate(value, F.max, greatest)


def next_value(value: Column | str) -> RunningAggregate:
    """Build a `lead` over a column that must be non-null. Each key's last row gets null."""
    return RunningAggregate(
        lambda window: lead(value).over(window),
        min_by(value, _POSITION),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates per key, sorted ascending by `order_by`.

    With empty `keys`, the aggregates run over all rows. `rows` is scanned more than once, so
    materialize it first if it is expensive or nondeterministic. Passing an approximate
    `row_count` saves one scan.
    """
    order_by = [F.col(col) if isinstance(col, str) else col for col in order_by]
    sort_cols = [col.alias(f"order_{index}") for index, col in enumerate(order_by)]
    positioned_df = rows.withColumn(
        _POSITION, struct(_key_hash(keys).alias("key_hash"), *sort_cols)
    )

    row_count = rows.count() if row_count is None else row_count
    boundaries = (
        None
        if keys and row_count <= SMALL_INPUT_ROWS
        else _choose_slice_boundaries(positioned_df, row_count)
    )
    if boundaries is None:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: agg.over_rows(key_window) for name, agg in aggs.items()}
        )
    return _scan_in_slices(positioned_df, keys, order_by, aggs, boundaries).select(
        *rows.columns, *aggs
    )


def _scan_in_slices(
    positioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, RunningAggregate],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    sliced_df = _with_slice(positioned_df, boundaries)
    slice_keys = [*keys, _SLICE]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    partial_df = sliced_df.withColumns(
        {name: agg.over_rows(slice_window) for name, agg in aggs.items()}
    )

    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = [
        agg.over_summaries(F.col(name), summary_window).alias(name)
        for name, agg in aggs.items()
    ]
    carry_df = (
        sliced_df.filter(_key_hash(keys).isin(boundaries.key_hashes))
        .groupBy(*slice_keys)
        .agg(*[agg.summary.alias(name) for name, agg in aggs.items()])
        .select(*slice_keys, struct(*carry_cols).alias("_carried"))
    )
    # Safe to broadcast: at most two rows per boundary, and boundaries come from a bounded sample.
    return null_safe_join(
        partial_df, broadcast(carry_df), slice_keys, "left"
    ).withColumns(
        {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in aggs.items()
        }
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _choose_slice_boundaries(
    positioned_df: DataFrame, row_count: int
) -> _SliceBoundaries | None:
    """Return evenly spaced sample positions within hot keys, or None if there are none."""
    sample_size = min(
        _SAMPLES_PER_TASK * parallelism(positioned_df.sparkSession), _MAX_SAMPLES
    )
    boundaries_df = (
        positioned_df.select(_POSITION)
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .selectExpr(f"sort_array(collect_list({_POSITION})) AS sample")
        .selectExpr(
            f"""filter(sample, (position, at) -> at % {_SAMPLES_PER_SLICE} = 0
                AND position.key_hash = get(sample, at - {_SAMPLES_OF_HOT_KEY}).key_hash) AS cuts"""
        )
    )
    positions_json, count, key_hashes = boundaries_df.selectExpr(
        "to_json(cuts)", "size(cuts)", "array_distinct(cuts.key_hash)"
    ).first()
    positions = from_json(lit(positions_json), boundaries_df.schema["cuts"].dataType)
    return _SliceBoundaries(positions, count, key_hashes) if count else None


def _with_slice(positioned_df: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
    """Add each row's slice index: the number of boundaries at or before its position.

    Uses a binary search with one projection per step.
    """
    sliced_df = positioned_df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(boundaries.count.bit_length())):
        candidate = F.col(_SLICE) + (1 << bit)
        boundary_reached = get(boundaries.positions, candidate - 1) <= F.col(_POSITION)
        sliced_df = sliced_df.withColumn(
            _SLICE, when(boundary_reached, candidate).otherwise(F.col(_SLICE))
        )
    return sliced_df
