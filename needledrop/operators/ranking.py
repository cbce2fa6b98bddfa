"""Top-k selection and lookup of each user's top-ranked unseen items."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
)

from needledrop.operators.joins import null_safe_join, semi_join
from needledrop.operators.running import running_count, with_running_values
from needledrop.plans.workspace import materialize


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the global top `k` rows, with a 1-based rank in `rank_col`.

    The limit is applied per partition first, so the unpartitioned window sees at most `k` rows.
    """
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with a 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows. This
    applies for `k` up to spark.sql.optimizer.windowGroupLimitThreshold (default 1,000).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


@dataclass(frozen=True)
class RankedItems:
    """Items ranked within groups, such as each artist's tracks by descending price.

    `items` has a 1-based `shelf_rank` within each group defined by the `keys` columns. The ranking
    is computed once and shared by all users. An `item` appears at most once per group.
    """

    items: DataFrame
    keys: Sequence[str]
    item: str

    @classmethod
    def arrange(
        cls,
        items: DataFrame,
        keys: Sequence[str],
        item_col: str,
        order_by: Sequence[Column | str],
    ) -> Self:
        """Rank the items in each group by ascending `order_by`, which must not produce ties."""
        ranked = with_running_values(items, keys, order_by, shelf_rank=running_count())
        return cls(materialize(ranked), keys, item_col)

    def named_in(self, df: DataFrame) -> Self:
        """Keep only the groups referenced in `df`, so that later joins shuffle less data."""
        return replace(
            self, items=materialize(semi_join(self.items, df.select(*self.keys)))
        )

    def sizes(self) -> DataFrame:
        """Return the number of items in each group as `shelf_size`."""
        return self.items.groupBy(*self.keys).agg(count("*").alias("shelf_size"))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the group keys and `shelf_rank` of each row's item, dropping unmatched rows."""
        return df.join(
            self.items.select(self.item, *self.keys, "shelf_rank"), self.item
        )

    def fetch(self, df: DataFrame) -> DataFrame:
        """Look up each row's item by group keys and `shelf_rank`, dropping out-of-range ranks."""
        return null_safe_join(df, self.items, [*self.keys, "shelf_rank"])

    def first_unseen(
        self, requests: DataFrame, seen: DataFrame, k: int = 1
    ) -> DataFrame:
        """Join each (`user_id`, group) row of `requests` to its top `k` unseen items.

        Users are never joined to entire groups, so the cost scales with the number of seen items.
        """
        user_keys = ["user_id", *self.keys]
        seen_items = self.locate(seen.select("user_id", self.item))
        seen_ranks = seen_items.selectExpr(
            *user_keys, "explode(array(0, shelf_rank)) AS shelf_rank"
        )
        unseen_ranks = _first_free_ranks(seen_ranks, user_keys, k)
        # Users with no seen items in a group default to ranks 1 through k.
        rank_expr = f"explode(sequence(nvl(shelf_rank, 1), nvl(shelf_rank, {k})))"
        lookups = null_safe_join(requests, unseen_ranks, user_keys, "left").withColumn(
            "shelf_rank", expr(rank_expr)
        )
        return self.fetch(lookups)


def _first_free_ranks(seen_ranks: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the lowest `k` values of `shelf_rank` per key that are missing from `seen_ranks`.

    `seen_ranks` must include rank 0 for each key. Ranks are packed into a bitmap of 64-bit words.
    Each result is at most `k` positions after a seen rank, so only words in that range are needed.
    """
    bitmap_words = (
        seen_ranks.selectExpr(
            "*",
            f"explode(sequence(shelf_rank div 64, (shelf_rank + {k}) div 64)) AS word",
        )
        .withColumn(
            "mark", expr("if(word = shelf_rank div 64, 1L << int(shelf_rank % 64), 0)")
        )
        .groupBy(*keys, "word")
        .agg(bitwise_not(bit_or("mark")).alias("free"))
        .filter("free <> 0")
    )
    preceding_window = Window.partitionBy(*keys).orderBy("word").rowsBetween(-k, -1)
    preceding_free_count = coalesce(
        F.sum(bit_count("free")).over(preceding_window), lit(0)
    )
    return (
        top_per_group(bitmap_words, keys, ["word"], k)
        .withColumn("needed", k - preceding_free_count)
        .filter("needed > 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(free, bit) = 1 AND bit_count(free << (63 - bit)) <= needed")
        .selectExpr(*keys, "word * 64 + bit AS shelf_rank")
    )
