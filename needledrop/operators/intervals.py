"""Point-in-interval minimum lookups without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, shiftright, when

from needledrop.operators.joins import null_safe_join
from needledrop.plans.workspace import materialize

# A block is a cell of 64 points. Each smaller cell size costs one pass over the block's rows.
_BLOCK_BITS = 6
_BLOCK = 2**_BLOCK_BITS


def min_over_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each point the minimum `value_col` over the covering intervals with the same key.

    `points` must have distinct rows with a positive integer in `point_col`. `intervals` must have
    integer `start` (inclusive, positive) and `stop` (exclusive) columns and a non-null `value_col`.
    Points not covered by any interval are dropped.

    A range join is quadratic within a key. Instead, positions are divided into cells of 1, 4,
    16, ... points, as in a segment tree. An interval is the union of at most six cells per size,
    and a point lies in one cell per size. Large cells are equi-joined to whole blocks of points.
    Small cells are generated only after one shuffle has co-located a block's points with the
    intervals that start or end inside it. The cost is O(n log n), and hot keys are split by block.
    """
    intervals = materialize(
        intervals.filter("start < stop").select(*keys, "start", "stop", value_col)
    )
    block_points = points.selectExpr("*", f"{point_col} div {_BLOCK} AS block")
    by_block = (
        _partial_block_intervals(intervals)
        .unionByName(_full_block_intervals(block_points, intervals, keys, value_col))
        .unionByName(block_points, allowMissingColumns=True)
        .repartition(*keys, "block")
    )
    return _min_within_blocks(by_block, keys, point_col, value_col).select(
        *points.columns, value_col
    )


def open_ended_stop(last_point: Column) -> Column:
    """Return a block-aligned `stop` for open-ended intervals, to avoid skew in the last block."""
    return last_point.bitwiseOR(_BLOCK - 1) + 1


def _partial_block_intervals(intervals: DataFrame) -> DataFrame:
    """Clip intervals to their first and last `block`, keeping segments shorter than a block."""
    boundary_blocks = (
        f"array_distinct(array(start div {_BLOCK}, (stop - 1) div {_BLOCK}))"
    )
    return (
        intervals.selectExpr("*", f"explode({boundary_blocks}) AS block")
        .withColumn("start", expr(f"greatest(start, block * {_BLOCK})"))
        .withColumn("stop", expr(f"least(stop - 1, start | {_BLOCK - 1}) + 1"))
        .filter(f"stop - start < {_BLOCK}")
    )


def _full_block_intervals(
    block_points: DataFrame, intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each `block` of points as an interval, once per enclosing large cell with a value."""
    cell_keys = [*keys, "bits", "cell"]
    long_intervals = intervals.filter(f"stop - start >= {_BLOCK}")
    cells = (
        _split_into_cells(long_intervals, _BLOCK_BITS)
        .groupBy(*cell_keys)
        .agg(F.min(value_col).alias(value_col))
    )
    probes = (
        block_points.filter("block > 0")
        .select(*keys, "block")
        .distinct()
        .selectExpr(
            "*", f"block * {_BLOCK} AS start", f"(block + 1) * {_BLOCK} AS stop"
        )
        .selectExpr("*", _cell_bits_expr("start", _BLOCK_BITS))
        .selectExpr("*", "start >> bits AS cell")
    )
    return null_safe_join(probes, cells, cell_keys).drop("bits", "cell")


def _min_within_blocks(
    df: DataFrame, keys: Sequence[str], point_col: str, value_col: str
) -> DataFrame:
    """Compute each point's minimum value from a union of points and single-block intervals."""
    # Points need only one cell, as do intervals that reach the end of the block: a running minimum
    # propagates their value forward.
    df = df.withColumn("to_end", expr(f"stop % {_BLOCK} = 0"))
    df = df.withColumn("start", coalesce("start", point_col))
    df = _split_into_cells(
        df.withColumn("stop", expr("if(NOT to_end, stop, start + 1)")), 0
    )

    # Cells are nested, so all windows can reuse one sort from the largest size to the smallest.
    levels = {f"cell_{bits}": bits for bits in reversed(range(0, _BLOCK_BITS, 2))}
    cell_start = expr("shiftleft(cell, bits)")
    df = df.withColumns(
        {name: shiftright(cell_start, bits) for name, bits in levels.items()}
    )
    window_keys = [*keys, "block"]
    running_min = F.min(when(col("to_end"), col(value_col)))
    df = df.withColumn(
        "best", running_min.over(Window.partitionBy(*window_keys).orderBy(*levels))
    )
    df = df.filter(f"{point_col} IS NOT NULL OR best IS NULL OR {value_col} < best")
    for name, bits in levels.items():
        window_keys.append(name)
        cell_min = F.min(when(col("bits") == bits, col(value_col))).over(
            Window.partitionBy(*window_keys)
        )
        df = df.withColumn("best", least("best", cell_min))
    return df.filter(f"{point_col} IS NOT NULL AND best IS NOT NULL").withColumn(
        value_col, col("best")
    )


def _split_into_cells(intervals: DataFrame, min_bits: int) -> DataFrame:
    """Explode intervals into one row per aligned `cell` of 2**`bits` points, from `min_bits` up."""
    return (
        intervals.selectExpr("*", _cell_bits_expr("stop - start", min_bits))
        .selectExpr(
            "*",
            "shiftright(start - 1, bits) + 1 AS low",
            "shiftright(stop, bits) AS high",
        )
        .selectExpr("*", "explode(sequence(0, 5)) AS nth")
        .filter("nth < high - low")
        .selectExpr("*", "if(nth < 3, low + nth, high + 2 - nth) AS cell")
        # If all four sibling cells are inside the interval, their parent cell covers them.
        .filter("(cell & ~3) < low OR (cell | 3) >= high")
    )


def _cell_bits_expr(max_size: str, min_bits: int) -> str:
    """Build SQL that generates `bits`, the log2 of each cell size from 2**min_bits to `max_size`."""
    return f"explode(sequence({min_bits}, length(bin({max_size})) - 1, 2)) AS bits"
