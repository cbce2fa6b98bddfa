"""Tests for physical plan properties that affect scalability."""

import re
from unittest.mock import Mock

import pytest

from needledrop.plans.workspace import CHECKPOINT_SETTING, scratch_folder, shared_folder
from needledrop.queries.registry import named_queries
from tests.support import configured, get_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query: str) -> str:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            named_queries()[query](spark, get_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        "recommend_top_five",
        "recommend_blended",
        "unseen_candidate_supply",
        "recommendation_staleness",
        "lookup_user_counts",
        "event_catalog_drift",
        "listen_record_validation",
    ],
)
def test_plan_avoids_broadcasts_cross_joins_python_udfs_and_single_partitions(
    plan_of, query
):
    assert not re.findall(
        "Broadcast|Cartesian|NestedLoop|Python|SinglePartition", plan_of(query)
    )


def test_global_running_aggregate_is_partitioned(plan_of):
    plan = plan_of("late_event_audit")
    assert "hashpartitioning(_slice" in plan
    assert set(re.findall("ReadSchema: (.*)", plan)) <= {
        "struct<seq:bigint,ts:bigint,level:string>",
        "struct<seq:bigint,ts:bigint>",
    }


def test_blended_picks_plan_excludes_shelf_rank(plan_of):
    assert "shelf_rank" not in plan_of("recommend_blended")


def test_seek_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", plan_of("topic_seek_partition")
    )
    assert (
        "EqualTo(partition_id,0)" in pushed_filters
        and "GreaterThanOrEqual(record_offset,0)" in pushed_filters
    )


def test_top_k_is_limited_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of("priciest_track_per_artist")
    )
    assert "TakeOrderedAndProject" in plan_of("track_leaderboard")


def test_payloads_are_decoded_once_with_pruned_schema(plan_of):
    plan = plan_of("approx_arrival_delay")
    assert plan.count("StructField(level") == 1
    assert "userAgent" not in plan


def test_scratch_folder_is_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark)
    second_path = scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_SETTING, ""))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_spark)
