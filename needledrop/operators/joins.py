"""Null-safe joins and size-aware broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

from needledrop.plans.workspace import materialize_with_metric

MAX_BROADCAST_BYTES = 32 * 2**20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: bool = False,
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys.

    Spark shuffles both sides of a null-safe join, even right after a groupBy on the same keys.
    That plan shape lets adaptive query execution (AQE) split skewed partitions. With `never_null`,
    keys use plain equality, so a side already grouped by them is not reshuffled.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    op = "=" if never_null else "<=>"
    condition = expr(
        " AND ".join(f"`{key}` {op} `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and mark it for broadcast if its measured size allows.

    Without the hint, Spark shuffles the entire other side before it learns this side's size.
    """
    materialized, can_broadcast = _materialize_and_check_size(rows)
    return broadcast(materialized) if can_broadcast else materialized


def join_static(
    stream: DataFrame, table: DataFrame, key: str, spread: Column, salt_count: int = 16
) -> DataFrame:
    """Left-join a stateful stream, where AQE is disabled, to a snapshot of a static table.

    A table too large to broadcast is partitioned, sorted and cached once, so that no micro-batch
    shuffles it. To mitigate skew, it is replicated `salt_count` times and stream rows are salted
    by the hash of `spread`.
    """
    snapshot, can_broadcast = _materialize_and_check_size(table)
    if can_broadcast:
        return stream.join(broadcast(snapshot), key, "left")
    replicated = snapshot.withColumn("_copy", explode(lit(list(range(salt_count)))))
    partition_count = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [key, "_copy"]
    partitioned = (
        replicated.repartition(partition_count, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    partitioned.count()
    salted_stream = stream.withColumn("_copy", pmod(F.hash(spread), lit(salt_count)))
    return salted_stream.join(partitioned.hint("merge"), keys, "left").drop("_copy")


def semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a null-safe semi join on all columns of `keys`."""
    return null_safe_join(
        table, broadcast_if_small(keys.distinct()), keys.columns, "left_semi"
    )


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    row_bytes = octet_length(to_json(struct(*rows.columns)))
    materialized, total_bytes = materialize_with_metric(rows, F.sum(row_bytes))
    return materialized, total_bytes <= MAX_BROADCAST_BYTES
