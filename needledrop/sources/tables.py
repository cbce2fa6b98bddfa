"""Batch and streaming readers for the service's Parquet tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from needledrop.files import Location, escape_glob
from needledrop.schemas import TABLES

# By default, Spark ignores new files that are over a week older than the latest file it has read.
_NO_AGE_LIMIT = "10000000d"


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table. With `missing_ok`, return an empty DataFrame if it doesn't exist yet."""
    path = table_path(folder, name)
    if missing_ok and not Location(spark, path).exists():
        return empty_table(spark, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(escape_glob(path))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    return stream_files(spark, table_path(folder, name), TABLES[name], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or a directory's existing and new files, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pattern = escape_glob(path)
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        folder, separator, name = pattern.rpartition("/")
        pattern = f"{folder}{separator}{{{name}}}"
    return reader.parquet(pattern, recursiveFileLookup=True)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(lit(False))
