"""User segmentation by the genres they play and like."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)

from needledrop import schemas
from needledrop.functions.scoring import has_user_id, is_positive_action
from needledrop.operators.joins import null_safe_join
from needledrop.operators.running import running_count, with_running_values
from needledrop.plans.workspace import materialize, materialize_with_count

_CLUSTERS_PER_SEGMENT = 8

_Cluster = tuple[np.ndarray, int]


class Segmentation(NamedTuple):
    """Each user's `segment` (`members`) and each segment's genre `mean_share` (`mean_tastes`)."""

    members: DataFrame
    mean_tastes: DataFrame


def segment_users(
    interactions: DataFrame,
    tracks: DataFrame,
    segments: int = 8,
    min_rows: int = 5,
    seed: int = 0,
) -> Segmentation:
    """Cluster users by each genre's share of their plays and likes.

    `distance` is the exact squared Euclidean distance to the segment centroid, over all genres.
    """
    genre_shares = materialize(_compute_genre_shares(interactions, tracks, min_rows))
    assignments = _assign_segments(genre_shares, segments, seed)
    member_shares = materialize(genre_shares.join(assignments, "user_id"))

    genre_sums = member_shares.groupBy("segment", "genre").agg(
        F.sum("share").alias("share_sum")
    )
    # Each user's shares sum to 1, so a segment's total equals its member count.
    segment_totals = genre_sums.groupBy("segment").agg(
        F.round(F.sum("share_sum")).alias("size"),
        F.sum(F.pow("share_sum", 2)).alias("square_sum"),
    )
    centroids = materialize(
        genre_sums.join(broadcast(segment_totals), "segment").selectExpr(
            "segment",
            "genre",
            "share_sum / size AS mean_share",
            "square_sum / pow(size, 2) AS square",
        )
    )
    distance = expr("greatest(0D, sum(share * (share - 2 * mean_share)) + max(square))")
    members = (
        member_shares.join(centroids, ["segment", "genre"])
        .groupBy("user_id", "positive_rows", "segment")
        .agg(distance.alias("distance"))
    )
    return Segmentation(members, centroids.drop("square"))


def _compute_genre_shares(
    interactions: DataFrame, tracks: DataFrame, min_rows: int
) -> DataFrame:
    genre_counts = (
        interactions.filter(has_user_id() & is_positive_action())
        .join(tracks.select("track_id", "genre").dropna(), "track_id")
        .groupBy("user_id", "genre")
        .count()
    )
    totals = genre_counts.groupBy("user_id").agg(F.sum("count").alias("positive_rows"))
    eligible = null_safe_join(
        genre_counts, totals.filter(col("positive_rows") >= min_rows), ["user_id"]
    )
    return eligible.withColumn("share", col("count") / col("positive_rows")).drop(
        "count"
    )


def _assign_segments(shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign segments in two stages: fit many fine clusters on Spark, then merge their centroids.

    A single k-means run with a small k often converges to a poor local optimum, and each restart
    would rescan all users.
    """
    genres, genre_count = materialize_with_count(shares.select("genre").distinct())
    genre_index = with_running_values(
        genres, [], ["genre"], genre_count, axis=running_count()
    )
    indexed = materialize(
        shares.join(genre_index.selectExpr("genre", "int(axis - 1) AS axis"), "genre")
    )
    fine_clusters = _fit_fine_clusters(
        indexed, genre_count, segments * _CLUSTERS_PER_SEGMENT, seed
    )
    if not fine_clusters:
        return shares.select("user_id", lit(0).alias("segment"))

    centroids = np.array(_merge_clusters(fine_clusters, segments))
    centroid_table = pa.table(
        {"axis": np.arange(genre_count), "centers": centroids.T.tolist()}
    )
    # Omit the user's squared norm, which is the same for every centroid.
    distances = [
        float(centroid @ centroid) - 2 * F.sum(col("share") * col("centers")[segment])
        for segment, centroid in enumerate(centroids)
    ]
    return (
        indexed.join(shares.sparkSession.createDataFrame(centroid_table), "axis")
        .groupBy("user_id")
        .agg(array(*distances).alias("distances"))
        .selectExpr(
            "user_id",
            "int(array_position(distances, array_min(distances))) - 1 segment",
        )
    )


def _fit_fine_clusters(
    indexed_shares: DataFrame, size: int, k: int, seed: int
) -> list[_Cluster]:
    """Return up to `k` centroids with their user counts.

    Users with identical genre shares are deduplicated into one weighted point. Points are sparse
    vectors with `size` dimensions, one per genre. Spark has no SQL function to build a sparse
    vector, but can parse one from JSON.
    """
    entries = sort_array(collect_list(struct("axis", "share"))).alias("entries")
    points = indexed_shares.groupBy("user_id").agg(entries).groupBy("entries").count()
    sparse = f"struct(0 AS type, {size} AS size, entries.axis AS indices, entries.share AS values)"
    vector_json = expr(f"to_json(struct({sparse} AS features))")
    vector = from_json(vector_json, schemas.fields(features=VectorUDT()))["features"]
    features, point_count = materialize_with_count(
        points.select(vector.alias("features"), "count")
    )
    if point_count <= k:
        return [(point.toArray(), user_count) for point, user_count in features.take(k)]
    kmeans = KMeans(k=k, maxIter=5, initMode="random", weightCol="count", seed=seed)
    model = kmeans.fit(features)
    centroids = model.clusterCenters()
    cluster_sizes = model.transform(features).groupBy("prediction").sum("count").take(k)
    return [
        (centroids[cluster_id], user_count)
        for cluster_id, user_count in sorted(cluster_sizes)
    ]


def _merge_clusters(fine_clusters: Sequence[_Cluster], k: int) -> list[np.ndarray]:
    """Merge clusters by Ward's method until at most `k` remain, and return their centroids."""
    clusters = list(fine_clusters)

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (left, left_size), (right, right_size) = clusters[pair[0]], clusters[pair[1]]
        return (
            left_size
            * right_size
            / (left_size + right_size)
            * np.square(left - right).sum()
        )

    while len(clusters) > k:
        i, j = min(combinations(range(len(clusters)), 2), key=compute_merge_cost)
        centroids, weights = zip(clusters.pop(j), clusters.pop(i))
        clusters.append((np.average(centroids, axis=0, weights=weights), sum(weights)))
    return [centroid for centroid, _ in clusters]
