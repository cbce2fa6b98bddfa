"""Exact Jaccard similarity between items' fan sets, without a self-join on high-degree fans.

Counting shared fans requires enumerating the item pairs that co-occur for each fan. A shared
account that likes a third of all items would generate a ninth of all possible pairs. The
highest-degree fans (hubs) are therefore excluded from the self-join and stored in a bitmask per
item instead:

* Items that share a non-hub fan are paired through that fan, and their bitmasks give the exact
  number of hubs they also share.
* For items that share only hubs, similarity is determined by their bitmasks and fan counts. These
  pairs are found by a similarity join with a lower bound per item: the similarity threshold, or
  the item's current k-th best score. Prefix filtering probes only as many of an item's rarest hubs
  as are needed to find every match (Bayardo et al., "Scaling Up All Pairs Similarity Search",
  2007). Pairs are scored tile by tile without being materialized, and only the best are kept.

No fan or qualifying pair is omitted. The cost is still quadratic in the number of items per
non-hub fan, and that work is split into equal-sized tiles.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from needledrop.operators.graphs import spanning_forests
from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import top_per_group, top_rows
from needledrop.plans.tasks import parallelism, partition_count_for
from needledrop.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

MAX_HUBS = 1024
HUB_MIN_ITEMS = 128
TILE_SIZE = 128
# Bitmask comparisons are not materialized, so their tiles can be wider by this factor.
_MASK_TILE_FACTOR = 16

# Items with equal values in these columns have the same hub-only similarity to every other item.
_SIGNATURE_COLUMNS = ["hubs", "fans"]
_SIMILARITY_COLUMNS = ["item", "other", "shared_fans", "similarity"]


class FanOverlap:
    """Item similarity over distinct (`fan`, `item`) rows. Pairs must share `min_shared` fans."""

    def __init__(
        self, fans: DataFrame, min_shared: int, hub_min_items: int = HUB_MIN_ITEMS
    ):
        self._min_shared = min_shared
        fans = materialize(fans)
        hub_candidates = (
            fans.groupBy("fan").count().filter(col("count") >= hub_min_items)
        )
        top_fans = top_rows(hub_candidates, [desc("count"), "fan"], MAX_HUBS)
        hubs, hub_count = materialize_with_count(
            top_fans.selectExpr("fan", "place - 1 AS hub")
        )
        self._words = range(math.ceil(hub_count / 64) or 1)
        self._fans = fans.join(broadcast(hubs), "fan", "left")
        words = [
            expr(f"bit_or(if(hub div 64 = {i}, 1L << hub % 64, 0))")
            for i in self._words
        ]
        self.items = materialize(
            self._fans.groupBy("item").agg(
                F.count("*").alias("fans"), array(words).alias("hubs")
            )
        )
        self._masked = self.items.filter(
            f"{self._common('hubs', 'hubs')} >= {min_shared}"
        )

    def nearest(self, count: int) -> DataFrame:
        """Return the `count` most similar `other` items for each `item`, ranked by `place`.

        `similarity` is the Jaccard index of the two fan sets. Ties are broken by ascending `other`.
        """
        order_by = [desc("similarity"), "other"]
        symmetric_pairs = self._through_ordinary_fans().selectExpr(
            "stack(2, item, other, other, item) AS (item, other)",
            "shared_fans",
            "similarity",
        )
        non_hub_pairs = top_per_group(symmetric_pairs, ["item"], order_by, count)
        candidates, candidate_count = materialize_with_count(
            self._smallest_per_mask(count + 1)
        )
        if not candidate_count:
            return non_hub_pairs

        def find_top_matches(queries: DataFrame, targets: DataFrame) -> DataFrame:
            # Keep one extra match, since an item may match itself.
            return top_per_group(
                self._through_hubs(queries, targets),
                _SIGNATURE_COLUMNS,
                order_by,
                count + 1,
            )

        non_hub_pairs = materialize(non_hub_pairs)
        signatures = materialize(
            self._masked.join(
                non_hub_pairs.filter(col("place") == count), "item", "left"
            )
            .groupBy(*_SIGNATURE_COLUMNS)
            .agg(F.min(zeroifnull("similarity")).alias("bound"))
        )
        # Search a sample of candidates first to tighten the bounds that prune the full search.
        stride = math.ceil(math.sqrt(candidate_count / (count + 1)))
        sample_matches = find_top_matches(
            signatures, candidates.filter(F.hash("item") % stride == 0)
        )
        bounds = sample_matches.filter(col("place") > count).select(
            *_SIGNATURE_COLUMNS, "similarity"
        )
        signatures = materialize(
            signatures.union(bounds)
            .groupBy(*_SIGNATURE_COLUMNS)
            .agg(F.max("bound").alias("bound"))
        )

        hub_pairs = null_safe_join(
            self._masked, find_top_matches(signatures, candidates), _SIGNATURE_COLUMNS
        ).filter("item <> other")
        pairs = (
            hub_pairs.select(*_SIMILARITY_COLUMNS)
            .union(non_hub_pairs.select(*_SIMILARITY_COLUMNS))
            .groupBy("item", "other")
            .agg(*[F.max(name).alias(name) for name in ("shared_fans", "similarity")])
        )
        return top_per_group(pairs, ["item"], order_by, count)

    def links(self, min_similarity: float) -> DataFrame:
        """Return (`item`, `other`) edges that span the connected components at `min_similarity`.

        If two items are linked by hubs alone, so are the items with the fewest fans for their two
        bitmasks, and each of the two is linked to the other bitmask's smallest item. Items with
        the same signature are attached to the minimum item among them.
        """
        non_hub_pairs = self._through_ordinary_fans().filter(
            col("similarity") >= min_similarity
        )
        signatures = self._masked.groupBy(*_SIGNATURE_COLUMNS).agg(
            F.min("item").alias("source")
        )
        signatures = materialize(signatures.withColumn("bound", lit(min_similarity)))
        hub_pairs = self._through_hubs(
            signatures, self._smallest_per_mask(1), min_similarity
        )
        forests = materialize(
            spanning_forests(hub_pairs.withColumnRenamed("other", "target"))
        )
        members = null_safe_join(
            self._masked,
            signatures.join(forests, "source", "left_semi"),
            _SIGNATURE_COLUMNS,
        )
        hub_edges = forests.union(members.select("item", "source"))
        return non_hub_pairs.select("item", "other").union(hub_edges)

    def _through_ordinary_fans(self) -> DataFrame:
        eligible_items = self.items.filter(col("fans") >= self._min_shared)
        non_hubs = self._fans.filter("hub IS NULL").join(eligible_items, "item")
        return (
            _co_occurrences(
                non_hubs.selectExpr("fan AS owner", "struct(item, fans, hubs) member")
            )
            .groupBy("one", "other")
            .count()
            .withColumn(
                "shared_fans", expr(f"count + {self._common('one.hubs', 'other.hubs')}")
            )
            .filter(col("shared_fans") >= self._min_shared)
            .selectExpr(
                "one.item AS item",
                "other.item AS other",
                "shared_fans",
                "shared_fans / (one.fans + other.fans - shared_fans) AS similarity",
            )
        )

    def _through_hubs(
        self, signatures: DataFrame, candidates: DataFrame, min_bound: float = 0
    ) -> DataFrame:
        """Match each signature to the `other` items whose hub-only similarity meets its `bound`.

        Every bound must be at least `min_bound`. Pairs are emitted only for their rarest shared hub.
        """
        others = candidates.selectExpr(
            "item AS other", "fans AS other_fans", "hubs AS other_hubs"
        )
        rarer_mask = """transform(hubs, (word, at) ->
            CASE WHEN at > hub div 64 THEN word WHEN at = hub div 64 THEN word & (-2L << hub % 64)
            ELSE 0 END)"""
        pairs = _join_in_tiles(
            self._by_rare_hub(signatures, "hubs", "bound * fans").withColumn(
                "rarer", expr(rarer_mask)
            ),
            self._by_rare_hub(others, "other_hubs", f"{min_bound} * other_fans"),
        )
        return (
            pairs.filter(f"{self._common('rarer', 'other_hubs')} = 0")
            .withColumn(
                "shared_fans", expr(self._common("hubs", "other_hubs")).cast("bigint")
            )
            .withColumn(
                "similarity", expr("shared_fans / (fans + other_fans - shared_fans)")
            )
            .filter(f"shared_fans >= {self._min_shared} AND similarity >= bound")
            .select(*signatures.columns, *_SIMILARITY_COLUMNS[1:])
        )

    def _by_rare_hub(
        self, rows: DataFrame, mask_col: str, min_overlap: str
    ) -> DataFrame:
        """Explode rows by `hub`, skipping the most frequent, which alone can't meet `min_overlap`."""
        required = f"greatest({self._min_shared}, ceil({min_overlap} - 1e-6))"
        hub_ids = f"""filter(sequence({64 * len(self._words) - 1}, 0),
            hub -> getbit({mask_col}[int(hub div 64)], hub % 64) = 1)"""
        return rows.withColumn("listed", expr(hub_ids)).selectExpr(
            *rows.columns,
            f"explode(slice(listed, 1, int(greatest(size(listed) - {required} + 1, 0)))) AS hub",
        )

    def _common(self, one: str, other: str) -> str:
        return " + ".join(f"bit_count({one}[{i}] & {other}[{i}])" for i in self._words)

    def _smallest_per_mask(self, count: int) -> DataFrame:
        """Return the `count` items with the fewest fans per bitmask, as these score highest."""
        return top_per_group(self._masked, ["hubs"], ["fans", "item"], count).drop(
            "place"
        )


def _join_in_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on `hub`, partitioning each hub's pairs into a grid of tiles to avoid skew."""
    tile_size = TILE_SIZE * _MASK_TILE_FACTOR
    sides = left.selectExpr("hub", "true AS is_left").union(
        right.selectExpr("hub", "false")
    )
    grid = sides.groupBy("hub").agg(
        ceil(count_if("is_left") / tile_size).alias("rows"),
        ceil(count_if(~col("is_left")) / tile_size).alias("columns"),
    )
    # Safe to broadcast: the grid has one row per hub, so at most MAX_HUBS rows.
    grid = broadcast(materialize(grid.filter("rows > 0 AND columns > 0")))

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        replicas = explode(expr(f"sequence(0L, {replica_axis}s - 1)")).alias(
            replica_axis
        )
        salt = pmod(xxhash64(*df.columns), f"{salt_axis}s").alias(salt_axis)
        return df.join(grid, "hub").select(*df.columns, salt, replicas)

    join_keys = ["hub", "row", "column"]
    left_tiles = assign_tiles(left, "row", "column").repartition(
        parallelism(left.sparkSession), *join_keys
    )
    return left_tiles.join(assign_tiles(right, "column", "row"), join_keys)


def _co_occurrences(members: DataFrame) -> DataFrame:
    """Emit an ascending (`one`, `other`) pair for each `owner` that two `member` values share.

    Each owner's members are split into tiles of about TILE_SIZE. The join key is a pair of tiles,
    so a task processes at most two tiles of one owner at a time.
    """
    tile_counts = members.groupBy("owner").agg(
        ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    tile = pmod(xxhash64("member"), "tiles")
    tiled, replica_count = materialize_with_metric(
        null_safe_join(members, tile_counts, ["owner"]).withColumn("tile", tile),
        F.sum("tiles"),
    )
    left = tiled.selectExpr(
        "owner",
        "member AS one",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
    )
    right = tiled.selectExpr(
        "owner", "member AS other", "explode(sequence(0L, tile)) AS low", "tile AS high"
    )
    # Repartition explicitly: AQE sizes tasks by the join's input, which is smaller than its output.
    join_keys = ["owner", "low", "high"]
    return (
        left.repartition(
            partition_count_for(members.sparkSession, replica_count), *join_keys
        )
        .join(right, join_keys)
        .filter("low < high OR one < other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
    )
