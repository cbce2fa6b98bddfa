"""Matrix factorization for sparse implicit feedback."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, pmod, xxhash64

from needledrop.operators.joins import null_safe_join
from needledrop.operators.running import running_sum, with_running_values
from needledrop.plans.tasks import partition_count_for
from needledrop.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

MAX_CELLS_PER_SHARD = 100_000
MAX_IDS = 2**32
# Cap the block count because ALS shuffles data between every pair of blocks.
_MAX_BLOCKS = 2_000


class Factors(NamedTuple):
    """Row and column factors as (key, `vector`) tables; their dot product estimates preference."""

    rows: DataFrame
    columns: DataFrame


def factorize(
    entries: DataFrame,
    row_key: str,
    column_key: str,
    dimensions: int,
    shard_size: int = MAX_CELLS_PER_SHARD,
    **als_params: object,
) -> Factors:
    """Run implicit ALS on distinct (`row_key`, `column_key`, `strength`) matrix entries.

    Keys can have any type. ALS requires 32-bit IDs, so keys are mapped to dense IDs, raising
    OverflowError if there are too many. ALS also processes all entries of an ID in one task. To
    limit skew, a key with more than `shard_size` entries is salted across several IDs, and their
    vectors are averaged.
    """
    entries, entry_count = materialize_with_count(entries)
    if not entry_count:
        empty_vec = array().cast("array<float>").alias("vector")
        return Factors(
            entries.select(row_key, empty_vec), entries.select(column_key, empty_vec)
        )

    id_maps = {
        key: _assign_dense_ids(entries, key, shard_size)
        for key in (row_key, column_key)
    }
    ratings = entries.withColumnRenamed("strength", "rating")
    salted_id = (col("first_id") + pmod(xxhash64(row_key, column_key), "shards")).cast(
        "int"
    )
    for id_col, key in [("user", row_key), ("item", column_key)]:
        ratings = null_safe_join(ratings, id_maps[key], [key]).withColumn(
            f"_{id_col}", salted_id
        )
        ratings = ratings.drop("first_id", "shards")
    ratings = ratings.selectExpr("_user AS user", "_item AS item", "rating")

    als = ALS(rank=dimensions, implicitPrefs=True, seed=0, **als_params)
    num_blocks = min(
        partition_count_for(entries.sparkSession, entry_count), _MAX_BLOCKS
    )
    model = als.setNumBlocks(num_blocks).fit(materialize(ratings))

    def merge_shards(key: str, factors: DataFrame) -> DataFrame:
        ids = id_maps[key].selectExpr(
            key, "explode(sequence(first_id, first_id + shards - 1)) id"
        )
        mean_exprs = [f"float(avg(features[{i}]))" for i in range(dimensions)]
        return (
            ids.join(factors, "id")
            .groupBy(key)
            .agg(expr(f"array({', '.join(mean_exprs)})").alias("vector"))
        )

    return Factors(
        merge_shards(row_key, model.userFactors),
        merge_shards(column_key, model.itemFactors),
    )


def _assign_dense_ids(entries: DataFrame, key: str, shard_size: int) -> DataFrame:
    """Assign each key a range of `shards` consecutive IDs starting at `first_id`."""
    shard_count = ceil(count("*") / shard_size).alias("shards")
    keys, key_count = materialize_with_count(entries.groupBy(key).agg(shard_count))
    cumulative = with_running_values(
        keys, [], [key], key_count, ids=running_sum("shards")
    )
    first_id = (col("ids") - col("shards") - 2**31).alias("first_id")
    id_map, id_count = materialize_with_metric(
        cumulative.select(key, "shards", first_id), F.sum("shards")
    )
    if id_count > MAX_IDS:
        raise OverflowError(f"{key} needs {id_count} ids, but ALS has only {MAX_IDS}")
    return id_map


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vector columns."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
