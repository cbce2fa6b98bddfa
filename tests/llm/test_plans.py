"""Tests that the corpus operators' physical plans have the properties needed at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from needledrop.llm import queries
from needledrop.llm.secrets import scan_secrets
from needledrop.llm.simhash import near_duplicates
from tests.llm.support import get_executed_plan
from tests.support import configured, get_data_dir

SMALL_LIMITS = {
    "spark.sql.shuffle.partitions": "120",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("query", [queries.secret_findings, queries.source_mix])
def test_secret_scan_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, query
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def write_spy(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_executed_plan(query(spark, get_data_dir("sf0.001"))))
    assert len(plans) > 1 and not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", str(plans)
    )


@pytest.mark.parametrize("operator", [scan_secrets, near_duplicates])
def test_heavily_duplicated_text_triggers_skew_join(spark, operator):
    # The password is synthetic test data.
    text_expr = "'password = ' || sha1(string(if(id % 3 = 0, 0, id))) AS text"
    with configured(spark, SMALL_LIMITS):
        result = operator(
            spark.range(0, 15_000, 1, 4).selectExpr("id AS doc_id", text_expr)
        )
        assert len(result.collect()) == 15_000
    assert "skew=true" in get_executed_plan(result)
