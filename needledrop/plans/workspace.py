"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint directory, setting it on the SparkContext if needed.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="needledrop-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/needledrop-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a small result of large shuffles and clean up the shuffle files immediately."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting at creation time.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
    return materialize(df)


def materialize_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float]:
    """Materialize a DataFrame and compute a numeric aggregate in the same pass (0 if empty)."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get.get("value") or 0


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(df, count("*"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block; lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
