"""Track embeddings learned from co-occurrence in listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
    xxhash64,
)

from needledrop.analytics.sequences import SESSION_KEYS
from needledrop.functions.scoring import has_user_id
from needledrop.learning.factors import dot, factorize


def train_session_embeddings(
    listens: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Return (`track_id`, `session_count`, `embedding`) for each track played in a user session.

    The session-track matrix is factorized with ALS, which keeps the vectors distributed, whereas
    Word2Vec would hold them all on one machine. Most tracks appear in few sessions, so each
    artist's plays form an extra pseudo-session. Embeddings are L2-normalized, so their dot product
    is the cosine similarity.
    """
    plays = listens.filter(has_user_id()).dropna(subset=["session_id", "track_id"])
    session_hash = xxhash64(*SESSION_KEYS)
    artist_hash = when(col("artist").isNotNull(), xxhash64("artist"))
    entries = (
        plays.select(
            "track_id", explode(array(session_hash, artist_hash)).alias("context")
        )
        .dropna()
        .groupBy("context", "track_id")
        .agg(log1p(count("*")).alias("strength"))
    )
    factors = factorize(
        entries, "context", "track_id", dimensions, maxIter=iterations, alpha=20.0
    )
    norm = greatest(sqrt(dot("vector", "vector")), lit(1e-30))
    return (
        plays.groupBy("track_id")
        .agg(count_distinct(*SESSION_KEYS).alias("session_count"))
        .join(factors.columns.withColumn("length", norm), "track_id")
        .selectExpr(
            "track_id",
            "session_count",
            "transform(vector, x -> x / length) AS embedding",
        )
    )
