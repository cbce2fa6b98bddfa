"""Resize and publish a folder of webcam JPEG files, decoded with Spark's `image` source."""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from needledrop import schemas
from needledrop.files import Location, escape_glob
from needledrop.operators.joins import broadcast_if_small
from needledrop.plans.tasks import pickle_modules_by_value
from needledrop.plans.workspace import materialize, scratch_folder
from needledrop.publishing.frames import Delivery, publish_converted_frames, to_jpeg
from needledrop.sources.folders import (
    folder_uri,
    list_files,
    relative_name,
    with_content,
)
from needledrop.sources.topics import Topic

# JPEG markers: start of image (SOI), start of scan (SOS) and end of image (EOI).
_START = b"\xff\xd8"
_SCAN = b"\xff\xda"
_END = b"\xff\xd9"

pickle_modules_by_value(__name__)


def publish_jpeg_folder(
    folder: str, topic: Topic, rejects_path: str | None = None
) -> Delivery:
    """Publish each complete JPEG under `folder` as a keyless record, resized to 360x240.

    Records have `name`, `source_width` and `source_height` headers. The names of all other files,
    including empty and truncated ones, are appended to `rejects_path` as Parquet, if set.
    """
    spark = topic.spark
    staging_dir = scratch_folder(topic.spark)
    Location(spark, staging_dir).make_folder()
    files = materialize(
        _validate_and_stage_files(
            with_content(list_files(spark, folder), folder), staging_dir
        )
    )
    images = _read_images(spark, folder).union(_read_images(spark, staging_dir))
    valid_df = broadcast_if_small(files.dropna())
    converted_df = (
        to_jpeg(images, "image", spread=False).join(valid_df, "read_as").drop("read_as")
    )
    invalid_df = files.filter(isnull("read_as")).select(
        "name", lit(False).alias("decoded")
    )
    return publish_converted_frames(
        converted_df.unionByName(invalid_df, allowMissingColumns=True),
        topic,
        rejects_path,
    )


def _read_images(spark: SparkSession, folder: str) -> DataFrame:
    images = spark.read.load(escape_glob(folder), "image", recursiveFileLookup=True)
    return images.withColumn(
        "read_as", relative_name(spark, folder, col("image.origin"))
    )


def _validate_and_stage_files(files: DataFrame, staging_dir: str) -> DataFrame:
    """Map each file's `name` to `read_as`, the name Spark loads (null if not a complete JPEG).

    Files whose names Spark's sources would skip are copied to `staging_dir` under hashed names.
    """
    staging_uri = folder_uri(files.sparkSession, staging_dir)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(staging_uri)

        def validate_and_stage(name: str, content: bytes) -> str | None:
            if not content.startswith(_START) or content.rfind(_END) <= content.rfind(
                _SCAN
            ):
                return None
            if (
                any(part.startswith(("_", ".")) for part in name.split("/"))
                or "._COPYING_" in name
            ):
                name = hashlib.sha256(name.encode()).hexdigest()
                with filesystem.open_output_stream(f"{root}/{name}") as staged_file:
                    staged_file.write(content)
            return name

        for batch in batches:
            names = map(
                validate_and_stage,
                batch["name"].to_pylist(),
                batch["content"].to_pylist(),
            )
            yield pa.record_batch(
                {"name": batch["name"], "read_as": pa.array(names, pa.string())}
            )

    return files.mapInArrow(
        process_batches, schemas.fields(name=schemas.TEXT, read_as=schemas.TEXT)
    )
