"""End-to-end pipeline: publish player actions, run the recommender and serve recommendations."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from needledrop.publishing.player import publish_actions
from needledrop.recommend.serving import answer_recommendations
from needledrop.sources.topics import Topic
from needledrop.streaming.jobs import JobSettings
from needledrop.streaming.recommender import recommendation_table, start_recommender


def run_player_loop(
    actions: DataFrame,
    requests: DataFrame,
    topic: Topic,
    load_catalog: Callable[[], DataFrame],
    settings: JobSettings,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Publish `actions`, run the recommender to completion, and serve `requests` from its table.

    Calling this again with the same topic and settings resumes from the existing profiles.
    """
    if settings.continuous:
        raise ValueError(
            "requests are answered when the recommender ends, so it must not run on"
        )
    publish_actions(actions, load_catalog(), topic, ordered=True)
    start_recommender(topic.stream(), load_catalog, settings, saved).wait()
    recommendations = recommendation_table(topic.spark, settings.output).read()
    return answer_recommendations(requests, recommendations, with_score=True)
