"""Preference scores derived from user actions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

# Preference score per action; any other action scores 0.
ACTION_SCORES: Mapping[str, int] = {"like": 3, "play": 1, "skip": -1, "dislike": -3}
POSITIVE_ACTIONS = ("play", "like")
NEGATIVE_ACTIONS = ("skip", "dislike")

# Minimum number of interactions a user needs to receive recommendations.
MIN_INTERACTIONS = 10


def with_scores(
    events: DataFrame, scores: Mapping[str, int] = ACTION_SCORES
) -> DataFrame:
    """Add `action_score` based on an exact match of `action_type`."""
    score_expr = lit(0)
    for action, score in scores.items():
        score_expr = when(col("action_type") == action, score).otherwise(score_expr)
    return events.withColumn("action_score", score_expr)


def has_user_id() -> Column:
    """Check whether `user_id` is populated; signed-out clients send a null or empty value."""
    return col("user_id").isNotNull() & (col("user_id") != "")


def is_positive_action() -> Column:
    """Check whether `action_type` is a play or a like."""
    return col("action_type").isin(*POSITIVE_ACTIONS)
