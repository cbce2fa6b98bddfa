"""Helpers for choosing partition counts and shipping Python modules to executors."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_MIN_ROWS_PER_TASK = 10_000


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partition_count_for(spark: SparkSession, row_count: int) -> int:
    """Choose an explicit partition count by input size, since AQE won't coalesce it later."""
    return min(parallelism(spark), row_count // _MIN_ROWS_PER_TASK + 1)


def pickle_modules_by_value(*module_names: str) -> None:
    """Serialize these modules' code with each task, so executors need not install the package."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
