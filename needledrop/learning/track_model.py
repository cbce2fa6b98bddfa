"""A collaborative filtering track recommender trained on all users' interactions.

A track's score has two components. ALS latent factors capture the preferences of similar users.
Most tracks have too few listeners for ALS alone, so its score is added to the user's artist
affinity multiplied by the track's share of that artist's fans.

Scoring every user-track pair does not scale. Instead, the model ranks tracks in candidate pools
(the `shelf` column): one per artist, one per factor and one global. It scores only the top unseen
tracks in each of a user's pools.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit

from needledrop.functions.scoring import (
    MIN_INTERACTIONS,
    has_user_id,
    is_positive_action,
)
from needledrop.learning.factors import dot, factorize
from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import RankedItems, top_per_group
from needledrop.plans.workspace import materialize
from needledrop.recommend.picks import USER_KEYS

_LATENT_WEIGHT = 0.1


class TrackModel(NamedTuple):
    """A model stored as three DataFrames, none of which has to fit on one machine.

    `users` holds each user's latent `vector`. `tastes` holds the user-artist affinity, `taste`,
    normalized per user. `tracks` holds each track's latent `vector`, its number of `fans`, and
    `appeal`, its smoothed share of the artist's fans.
    """

    users: DataFrame
    tastes: DataFrame
    tracks: DataFrame

    @classmethod
    def fit(
        cls, scored_events: DataFrame, playable_tracks: DataFrame, dimensions: int = 16
    ) -> Self:
        """Fit the model on identified users' action scores for playable tracks."""
        ratings = materialize(
            scored_events.filter(has_user_id())
            .groupBy(*USER_KEYS, "track_id")
            .agg(F.sum("action_score").alias("strength"))
            .join(playable_tracks.select("track_id", "artist_id"), "track_id")
        )
        positive_ratings = ratings.filter("strength > 0")
        factors = factorize(
            positive_ratings, "user_id", "track_id", dimensions, maxIter=5, alpha=2.0
        )

        artist_affinity = ratings.groupBy(*USER_KEYS, "artist_id").agg(
            F.sum("strength").alias("taste")
        )
        fan_count = count_if(col("strength") > 0).alias("fans")
        popularity = ratings.groupBy("track_id", "artist_id").agg(fan_count)
        tracks = _normalize_by_key(
            popularity.withColumn("appeal", col("fans") + 1), "appeal", "artist_id"
        )
        return cls(
            factors.rows,
            _normalize_by_key(artist_affinity.filter("taste > 0"), "taste", "user_id"),
            tracks.join(factors.columns, "track_id", "left"),
        )

    def save(self, folder: str) -> None:
        """Write the model as Parquet to a new folder that `load` can read."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))

    def recommend(
        self, history: DataFrame, count: int = 10, min_events: int = MIN_INTERACTIONS
    ) -> DataFrame:
        """Return the top `count` unseen tracks, ranked by `place`, per active user in `history`.

        The global pool contains every track, so a user gets fewer only if too few remain unseen.
        """
        history = history.filter(has_user_id())
        active_users = (
            history.groupBy(*USER_KEYS)
            .count()
            .filter(col("count") >= min_events)
            .select(*USER_KEYS)
        )
        weight_order = [-col("weight"), "track_id"]
        pools = RankedItems.arrange(self._stock(), ["shelf"], "track_id", weight_order)
        candidates = pools.first_unseen(
            materialize(self._shelves_of(active_users)), history, count
        )

        latent_score = coalesce(dot("user_vector", "vector"), lit(0.0))
        score = expr("nvl(taste, 0) * appeal") + _LATENT_WEIGHT * latent_score
        scored_candidates = (
            candidates.select(*USER_KEYS, "track_id")
            .distinct()
            .join(self.tracks, "track_id")
            .join(self.tastes, [*USER_KEYS, "artist_id"], "left")
            .join(
                self.users.withColumnRenamed("vector", "user_vector"), USER_KEYS, "left"
            )
            .withColumn("model_score", score)
        )
        score_order = [desc("model_score"), desc("fans"), "track_id"]
        top_tracks = top_per_group(scored_candidates, USER_KEYS, score_order, count)
        return top_tracks.select(*USER_KEYS, "place", "track_id", "model_score")

    def hit_rate(
        self, recommendations: DataFrame, history: DataFrame, holdout: DataFrame
    ) -> dict:
        """Compute the share of users with a positive holdout action on a recommended track.

        Only users with recommendations and a positive holdout action on an unseen track known to
        the model are evaluated.
        """
        join_keys = [*USER_KEYS, "track_id"]
        relevant_tracks = (
            holdout.filter(is_positive_action())
            .select(*join_keys)
            .distinct()
            .join(self.tracks, "track_id", "left_semi")
            .join(history.select(*join_keys).distinct(), join_keys, "left_anti")
            .join(recommendations.filter("place = 1"), USER_KEYS, "left_semi")
        )
        joined = relevant_tracks.join(recommendations, join_keys, "left")
        hits = joined.groupBy(*USER_KEYS).agg(F.count("place").alias("hits"))
        summary = hits.selectExpr(
            "count(*) AS testable_users", "avg(int(hits > 0)) AS hit_rate"
        )
        return summary.first().asDict()

    def _stock(self) -> DataFrame:
        return self.tracks.selectExpr(
            "track_id",
            """stack(3,
                'overall', double(fans),
                'artist ' || artist_id, double(fans),
                'factor ' || array_position(vector, array_max(vector)), double(array_max(vector))
            ) AS (shelf, weight)""",
        ).filter("shelf IS NOT NULL")

    def _shelves_of(self, users: DataFrame) -> DataFrame:
        """Return each user's candidate pools: liked artists, all factors and the global pool."""
        artist_pools = self.tastes.selectExpr(
            *USER_KEYS, "'artist ' || artist_id AS shelf"
        )
        factor_expr = "explode(transform(vector, (loading, at) -> 'factor ' || (at + 1))) AS shelf"
        factor_pools = self.users.selectExpr(*USER_KEYS, factor_expr)
        user_pools = artist_pools.unionByName(factor_pools).join(
            users, USER_KEYS, "left_semi"
        )
        return user_pools.unionByName(users.withColumn("shelf", lit("overall")))


def _normalize_by_key(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Divide a column by its sum per key."""
    totals = df.groupBy(key_col).agg(F.sum(value_col).alias("total"))
    normalized = col(value_col) / col("total")
    return (
        null_safe_join(df, totals, [key_col])
        .withColumn(value_col, normalized)
        .drop("total")
    )
