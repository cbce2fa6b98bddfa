"""Decode and resize camera frames on the executors and publish them as JPEG."""

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needledrop import schemas
from needledrop.functions import jpeg, png
from needledrop.plans.tasks import pickle_modules_by_value
from needledrop.plans.workspace import cached, materialize_with_count
from needledrop.publishing.files import publish_bytes
from needledrop.sources.topics import Topic

FRAME_SIZE = (360, 240)
JPEG_QUALITY = 70

# A small file can decompress to a large frame, so keep output batches small.
_FRAMES_PER_BATCH = 16
_DECODE_RESULT_SCHEMA = schemas.fields(
    decoded=schemas.FLAG, source_width=schemas.INT, source_height=schemas.INT
)

pickle_modules_by_value(__name__, png.__name__, jpeg.__name__)
logger = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """Published records (`landed`) and the identifying columns of invalid frames (`rejected`)."""

    landed: DataFrame
    rejected: DataFrame


def resize(
    frames: DataFrame, image: str, size: tuple[int, int] = FRAME_SIZE
) -> DataFrame:
    """Replace the `image` column with `pixels` resized to (width, height); add source dimensions.

    The column holds PNG bytes or structs from Spark's `image` source, which also reads JPEG.
    Pixels are BGR in row-major order, top row first. Frames that cannot be decoded have
    `decoded` set to false and nulls in the other added columns.
    """
    return _convert_frames(
        _repartition_if_small(frames),
        image,
        size,
        "pixels",
        lambda pixels: pixels.tobytes(),
    )


def to_jpeg(
    frames: DataFrame,
    image: str,
    size: tuple[int, int] = FRAME_SIZE,
    quality: int = JPEG_QUALITY,
    spread: bool = True,
) -> DataFrame:
    """Resize frames as in `resize`, but encode them into a `jpeg` column.

    `spread` repartitions small inputs across all cores. Disable it for already decoded images.
    """
    if not 1 <= quality <= 100:
        raise ValueError(f"quality must be from 1 to 100, not {quality}")
    frames = _repartition_if_small(frames) if spread else frames
    return _convert_frames(
        frames, image, size, "jpeg", lambda pixels: jpeg.encode_jpeg(pixels, quality)
    )


def publish_frames(
    frames: DataFrame, image: str, topic: Topic, rejects_path: str | None = None
) -> Delivery:
    """Publish each decodable frame as a keyless JPEG record, with its other columns as headers.

    For undecodable frames, those columns are appended to `rejects_path` as Parquet, if set.
    """
    return publish_converted_frames(to_jpeg(frames, image), topic, rejects_path)


def publish_converted_frames(
    converted_df: DataFrame, topic: Topic, rejects_path: str | None
) -> Delivery:
    """Publish the output of `to_jpeg`, counting and quarantining frames that failed to decode."""
    header_cols = converted_df.drop("decoded", "jpeg").columns
    with cached(converted_df):
        published_df = publish_bytes(converted_df, "jpeg", topic, header_cols)
        failed_df = converted_df.where("NOT decoded").drop(
            "jpeg", *_DECODE_RESULT_SCHEMA.names
        )
        rejected_df, rejected_count = materialize_with_count(failed_df)
    if rejects_path:
        rejected_df.write.mode("append").parquet(rejects_path)
    logger.info("%d frames could not be decoded", rejected_count)
    return Delivery(published_df, rejected_df)


def _repartition_if_small(frames: DataFrame) -> DataFrame:
    """Repartition the input only if it has too few partitions to use every core."""
    num_cores = frames.sparkSession.sparkContext.defaultParallelism
    return (
        frames
        if frames.rdd.getNumPartitions() >= num_cores
        else frames.repartition(num_cores)
    )


def _convert_frames(
    frames: DataFrame,
    image: str,
    size: tuple[int, int],
    output_col: str,
    encode: Callable[[np.ndarray], bytes],
) -> DataFrame:
    decode = (
        png.decode_png if frames.schema[image].dataType == schemas.BYTES else _unpack
    )
    schema = StructType([*frames.drop(image).schema, *_DECODE_RESULT_SCHEMA]).add(
        output_col, schemas.BYTES
    )
    arrow_schema = to_arrow_schema(schema)

    def convert_frame(frame: dict) -> dict:
        pixels = decode(frame.pop(image))
        frame["decoded"] = pixels is not None
        if pixels is not None:
            frame["source_height"], frame["source_width"], _ = pixels.shape
            frame[output_col] = encode(png.resize_bilinear(pixels, *size))
        return frame

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FRAMES_PER_BATCH):
                rows = list(
                    map(
                        convert_frame,
                        batch.slice(offset, _FRAMES_PER_BATCH).to_pylist(),
                    )
                )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return frames.mapInArrow(convert_batches, schema)


def _unpack(image: dict | None) -> np.ndarray | None:
    """Convert a Spark image struct to a BGR array, or return None if it has no pixel data."""
    if not image or not image["data"]:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels[:, :, [0, 1, 2] if image["nChannels"] >= 3 else [0, 0, 0]]
