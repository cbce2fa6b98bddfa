"""Approximate nearest neighbor search for sparse vectors, linear in the number of entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import top_per_group
from needledrop.operators.running import running_count, with_running_values
from needledrop.plans.workspace import materialize, materialize_with_count

_TABLES_PER_BREADTH, _HASHES_PER_TABLE = 4, 6
_PAIR_COLUMNS = ["id", "size", "neighbor", "neighbor_size"]


def cosine_neighbors(vectors: DataFrame, k: int, breadth: int = 3) -> DataFrame:
    """Find each vector's approximate `k` nearest neighbors by cosine similarity.

    Takes (`id`, `feature`, positive `weight`) rows and returns (`id`, `place`, `neighbor`,
    `similarity`). Locality-sensitive hashing (LSH) generates candidates that share many features,
    and champion lists add the best of those that share only one or two. All candidates are then
    scored exactly. Increase `breadth` for higher recall.
    """
    vectors = materialize(vectors)
    norms = vectors.groupBy("id").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm"), count("*").alias("size")
    )
    normalized = null_safe_join(vectors, norms, ["id"]).withColumn(
        "weight", col("weight") / col("norm")
    )
    entries = materialize(normalized.drop("norm"))

    lsh_pairs = _lsh_candidate_pairs(entries, breadth * _TABLES_PER_BREADTH, k + 1)
    candidates = lsh_pairs.union(_champion_list_pairs(entries, k * breadth)).distinct()

    # Join the shorter vector first to avoid replicating a very long one for each of its candidates.
    oriented_pairs = candidates.selectExpr(
        "id",
        "neighbor",
        "if(size <= neighbor_size, id, neighbor) AS shorter",
        "if(size <= neighbor_size, neighbor, id) AS longer",
    )
    similarities = (
        oriented_pairs.join(
            entries.selectExpr("id AS shorter", "feature", "weight AS a"), "shorter"
        )
        .join(
            entries.selectExpr("id AS longer", "feature", "weight AS b"),
            ["longer", "feature"],
        )
        .groupBy("id", "neighbor")
        .agg(expr("least(sum(a * b), 1D)").alias("similarity"))
    )
    top_neighbors = top_per_group(
        similarities, ["id"], [desc("similarity"), "neighbor"], k
    )
    return top_neighbors.select("id", "place", "neighbor", "similarity")


def _lsh_candidate_pairs(
    entries: DataFrame, table_count: int, bucket_size: int
) -> DataFrame:
    """Return pairs that share a bucket in any LSH table. Every vector is hashed into every table.

    Each hash samples one of a vector's features by squared weight (Moulton and Jiang, "Maximally
    Consistent Sampling", 2018). Vectors are sorted by hash signature and split into fixed-size
    buckets, so bucket members share more hashes in denser regions.
    """
    feature_hash = xxhash64("feature")

    def weighted_minhash(seed: int) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("table", lit(seed), feature_hash), 11) + 0.5
        )
        return max_by(feature_hash, log(uniform / 2**53) / F.pow("weight", 2))

    signatures, row_count = materialize_with_count(
        entries.withColumn("table", explode(lit(list(range(table_count)))))
        .groupBy("table", "id", "size")
        .agg(array(*map(weighted_minhash, range(_HASHES_PER_TABLE))).alias("hashes"))
        .withColumn("first", col("hashes")[0])
    )
    order_by = ["hashes", xxhash64("table", "id")]
    ranked = with_running_values(
        signatures, ["table", "first"], order_by, row_count, number=running_count()
    )
    return (
        ranked.groupBy("table", "first", ceil(col("number") / bucket_size))
        .agg(collect_list(struct("id", "size")).alias("members"))
        .selectExpr("members", "inline(members)")
        .selectExpr("id", "size", "inline(members) AS (neighbor, neighbor_size)")
        .filter("id <> neighbor")
    )


def _champion_list_pairs(entries: DataFrame, max_candidates: int) -> DataFrame:
    """Pair vectors with each feature's top-weighted vectors, keeping the top partial dot products.

    See Manning et al., "Introduction to Information Retrieval", section 7.1.3.
    """
    champions = top_per_group(
        entries, ["feature"], [desc("weight"), "id"], max_candidates + 1
    )
    champions = champions.selectExpr(
        "feature",
        "id AS neighbor",
        "size AS neighbor_size",
        "weight AS neighbor_weight",
    )
    candidates = (
        null_safe_join(entries, champions, ["feature"])
        .filter("id <> neighbor")
        .groupBy("id", "size", "neighbor", "neighbor_size")
        .agg(expr("sum(weight * neighbor_weight)").alias("at_least"))
    )
    top_pairs = top_per_group(
        candidates, ["id"], [desc("at_least"), "neighbor"], max_candidates
    )
    return top_pairs.select(*_PAIR_COLUMNS)
