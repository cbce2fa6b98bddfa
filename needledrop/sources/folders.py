"""Recursively list and read a directory's files on the executors.

Spark's file sources skip empty files and names starting with '_' or '.', such as a camera's
_DSC0001.jpg. These functions use Arrow file systems instead: local, HDFS, S3, GCS and Azure.
"""

from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    count_if,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema

from needledrop import schemas
from needledrop.files import Location
from needledrop.plans.tasks import parallelism
from needledrop.plans.workspace import materialize_with_metric

_ENTRY_SCHEMA = schemas.fields(
    name=schemas.TEXT, size=schemas.LONG, is_folder=schemas.FLAG
)
_BYTES_PER_BATCH = 2**24


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the relative `name`, `path` and `size` of each file whose basename matches `pattern`.

    The tree is traversed breadth-first, listing each level's directories in parallel.
    """
    uri = folder_uri(spark, folder)
    entry_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                {"name": f"{parent}/{entry.base_name}".lstrip("/"), "size": entry.size}
                | {"is_folder": not entry.is_file}
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{parent}")
                )
                if entry.type == fs.FileType.Directory
                or (entry.is_file and fnmatchcase(entry.base_name, pattern))
            ]
            yield pa.RecordBatch.from_pylist(entries, entry_schema)

    file_dfs = []
    parents_df = spark.range(1).select(lit("").alias("name"))
    parent_count = 1
    while parent_count:
        repartitioned_df = parents_df.repartition(min(parent_count, parallelism(spark)))
        entries_df, parent_count = materialize_with_metric(
            repartitioned_df.mapInArrow(list_children, _ENTRY_SCHEMA),
            count_if("is_folder"),
        )
        file_dfs.append(entries_df.where("NOT is_folder"))
        parents_df = entries_df.where("is_folder")
    path = concat(lit(f"{folder.rstrip('/')}/"), "name").alias("path")
    files_df = reduce(DataFrame.union, file_dfs).select("name", path, "size")
    return files_df.repartition(parallelism(spark), "name")


def with_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a binary `content` column with the contents of each listed file."""
    uri = folder_uri(files_df.sparkSession, folder)
    batch_bytes = _BYTES_PER_BATCH

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, name in enumerate(batch["name"].to_pylist(), 1):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= batch_bytes or files_read == len(batch):
                    rows = batch[files_read - len(contents) : files_read]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return files_df.mapInArrow(
        read_files, schemas.extend_schema(files_df.schema, content=schemas.BYTES)
    )


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return an Arrow-compatible URI for the directory."""
    return Location(spark, folder).uri.replace("s3a://", "s3://", 1)


def relative_name(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a percent-encoded URI from a Spark file source to the `name` used by `list_files`."""

    def decode_path(encoded_uri: Column) -> Column:
        path = regexp_replace(encoded_uri, r"^[^:]+:(//[^/]*)?", "")
        return url_decode(replace(path, lit("+"), lit("%2B")))

    return substr(
        decode_path(uri), length(decode_path(lit(Location(spark, folder).uri))) + 2
    )
