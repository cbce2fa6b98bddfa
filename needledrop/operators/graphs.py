"""Iterative graph algorithms built on joins and aggregations, with a checkpoint per iteration."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, pmod, xxhash64

from needledrop.operators.joins import null_safe_join
from needledrop.plans.tasks import pickle_modules_by_value, partition_count_for
from needledrop.plans.workspace import cached, materialize, materialize_with_metric

MAX_EDGES_PER_SHARD = 10_000
_EDGES_PER_FOREST = 2**20

pickle_modules_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an undirected (`source`, `target`) graph to its component's minimum node.

    The minimum node of each `component` gets no row of its own. Implements the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge list never grows, and long chains converge in a logarithmic number
    of iterations.
    """
    oriented_edges = materialize(
        edges.filter("source <> target")
        .selectExpr("greatest(source, target) AS high", "least(source, target) AS low")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS component")


def spanning_forests(edges: DataFrame) -> DataFrame:
    """Reduce (`source`, `target`) edges without a shuffle, preserving connected components.

    Within each partition, every node becomes the `source` of an edge to its local component root.
    """

    def reduce_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_FOREST:
                buffer = [_build_spanning_forest(buffer)]
                if len(buffer[0]) >= _EDGES_PER_FOREST // 2:
                    yield buffer.pop()
        if buffer:
            yield _build_spanning_forest(buffer)

    edges = edges.select("source", "target")
    return edges.mapInArrow(reduce_edges, edges.schema)


def find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum node in each node's component, given a 2 x E array of 0-based node ids."""
    roots = np.arange(node_count)
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(0), endpoint_roots.min(0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_spanning_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    encoded = pa.concat_arrays(pa.concat_batches(batches).columns).dictionary_encode()
    roots = find_component_roots(
        encoded.indices.to_numpy().reshape(2, -1), len(encoded.dictionary)
    )
    return pa.record_batch(
        {"source": encoded.dictionary, "target": encoded.dictionary.take(roots)}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbor, if smaller."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = null_safe_join(edges, min_neighbors, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = null_safe_join(edges, min_neighbors, ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(points_down)").alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `rank` of each `node` from (`source`, `target`, `weight`) edges.

    Nodes must be distinct. Rank mass from teleportation and dangling nodes is redistributed
    uniformly. That mass is a scalar, measured while each iteration's inflows are materialized.
    Edges are partitioned once, with high-degree nodes sharded, so only the ranks are shuffled.
    """
    nodes, node_count = materialize_with_metric(nodes.select("node"), count("*"))
    inflows, total_inflow = nodes.selectExpr("node", "0L AS shard", "0D AS inflow"), 0.0

    def with_rank(df: DataFrame) -> DataFrame:
        base_rank = (1.0 - total_inflow) / (node_count or 1)
        rank = coalesce("inflow", lit(0.0)) + base_rank
        return df.join(inflows.hint("merge"), ["node", "shard"], "left").withColumn(
            "rank", rank
        )

    with cached(_normalize_edge_weights(edges, damping)) as normalized_edges:
        for _ in range(iterations):
            inflows, total_inflow = materialize_with_metric(
                with_rank(normalized_edges)
                .groupBy("target", "shards")
                .agg(expr("sum(rank * share)").alias("inflow"))
                .selectExpr(
                    "target AS node",
                    "explode(sequence(0L, shards - 1)) shard",
                    "inflow",
                ),
                expr("sum(if(shard = 0, inflow, 0))"),
            )
    return with_rank(nodes.withColumn("shard", lit(0))).select("node", "rank")


def _normalize_edge_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's `share` of its source's rank, its `shard`, and its target's `shards`."""
    edges, edge_count = materialize_with_metric(edges, count("*"))
    sources = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("outflow"),
            ceil(count("*") / MAX_EDGES_PER_SHARD).alias("source_shards"),
        )
    )
    targets = sources.selectExpr("source AS target", "source_shards AS shards")
    joined = edges.join(sources, "source").join(targets, "target", "left")
    return (
        joined.select(
            col("source").alias("node"),
            pmod(xxhash64("target"), "source_shards").alias("shard"),
            (col("weight") / col("outflow") * damping).alias("share"),
            "target",
            coalesce("shards", lit(1)).alias("shards"),
        )
        .repartition(
            partition_count_for(edges.sparkSession, edge_count), "node", "shard"
        )
        .sortWithinPartitions("node", "shard")
    )
