"""Artist similarity based on shared fans, and user similarity based on artist preferences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from needledrop.functions.scoring import has_user_id
from needledrop.operators.graphs import connected_components
from needledrop.operators.joins import null_safe_join
from needledrop.operators.neighbors import cosine_neighbors
from needledrop.operators.overlap import FanOverlap

MIN_SHARED_FANS = 2


def get_artist_fans(scored: DataFrame) -> DataFrame:
    """Return (`user_id`, `artist_name`, `score`) where a signed-in user's total is positive."""
    return (
        scored.filter(has_user_id() & col("artist_name").isNotNull())
        .groupBy("user_id", "artist_name")
        .agg(F.sum("action_score").alias("score"))
        .filter(col("score") > 0)
    )


def find_similar_artists(scored: DataFrame, top_k: int = 10) -> DataFrame:
    """Find each artist's exact nearest neighbors by Jaccard similarity of their fan sets."""
    return (
        _build_fan_overlap(scored)
        .nearest(top_k)
        .selectExpr(
            "item AS artist_name",
            "place",
            "other AS similar_artist",
            "shared_fans",
            "similarity",
        )
    )


def cluster_artists(scored: DataFrame, min_similarity: float = 0.2) -> DataFrame:
    """Cluster artists into connected components of the fan overlap graph.

    Each cluster (`scene`) is labeled with its lexicographically smallest artist name.
    """
    overlap = _build_fan_overlap(scored)
    edges = overlap.links(min_similarity).toDF("source", "target")
    components = connected_components(edges).selectExpr(
        "node AS artist_name", "component AS scene"
    )
    cluster_sizes = components.groupBy("scene").agg(
        (count("*") + 1).alias("scene_size")
    )
    members = (
        overlap.items.selectExpr("item AS artist_name")
        .join(components, "artist_name", "left")
        .selectExpr("artist_name", "coalesce(scene, artist_name) AS scene")
    )
    return null_safe_join(members, cluster_sizes, ["scene"], "left").fillna(
        {"scene_size": 1}
    )


def find_similar_users(scored: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each user's approximate nearest neighbors by cosine similarity of artist scores."""
    user_features = get_artist_fans(scored).selectExpr(
        "user_id AS id", "artist_name AS feature", "score AS weight"
    )
    return cosine_neighbors(user_features, top_k).selectExpr(
        "id AS user_id", "place", "neighbor AS neighbor_id", "similarity"
    )


def _build_fan_overlap(scored: DataFrame) -> FanOverlap:
    fans = get_artist_fans(scored).selectExpr("user_id AS fan", "artist_name AS item")
    return FanOverlap(fans, MIN_SHARED_FANS)
