"""Track and artist transitions within device sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from needledrop.functions.scoring import has_user_id
from needledrop.operators.graphs import page_rank
from needledrop.operators.ranking import top_per_group
from needledrop.operators.running import next_value, with_running_values

SESSION_KEYS = ("user_id", "session_id")


def get_session_plays(listens: DataFrame, item_col: str) -> DataFrame:
    """Return signed-in events with a non-null session ID, session position and `item_col`."""
    valid_plays = listens.filter(has_user_id()).dropna(
        subset=["session_id", "item_in_session", item_col]
    )
    return valid_plays.select(*SESSION_KEYS, "item_in_session", "seq", item_col)


def count_transitions(listens: DataFrame, item_col: str) -> DataFrame:
    """Count changes in `item_col` between consecutive plays as (`source`, `target`, `weight`)."""
    plays = get_session_plays(listens, item_col)
    return (
        with_running_values(
            plays, SESSION_KEYS, ["item_in_session", "seq"], target=next_value(item_col)
        )
        .filter(col(item_col) != col("target"))
        .groupBy(col(item_col).alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def get_top_next_tracks(listens: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the `top_k` tracks most often played immediately after each track."""
    transitions = count_transitions(listens, "track_id")
    return top_per_group(
        transitions, ["source"], [desc("weight"), "target"], top_k
    ).selectExpr(
        "source AS track_id",
        "place",
        "target AS next_track_id",
        "weight AS transitions",
    )


def compute_artist_pagerank(listens: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each artist's PageRank in the artist transition graph."""
    artists = (
        get_session_plays(listens, "artist").selectExpr("artist AS node").distinct()
    )
    ranks = page_rank(artists, count_transitions(listens, "artist"), iterations)
    return ranks.selectExpr("node AS artist", "rank AS flow_rank")
