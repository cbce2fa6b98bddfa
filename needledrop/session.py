"""SparkSession builder with configuration tuned for these jobs.

None of the settings affects results, so every job also runs on an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Shared accounts and popular tracks skew most joins; handling skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-user counters never expire, so state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs truncate lineage every batch; the checkpoints would fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single recommender batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "needledrop",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on `local_cores` threads, or on the spark-submit master if unset."""
    local_config = _local_settings(local_cores) if local_cores else {}
    config = {**DEFAULT_SETTINGS, **local_config, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # On a local file system, the default manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
