"""Tests for decoding, resizing and encoding camera frames. The corrupt images are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from needledrop.functions.headers import header_text
from needledrop.functions.jpeg import encode_jpeg
from needledrop.functions.png import decode_png, resize_bilinear
from needledrop.publishing.frames import publish_frames, resize
from needledrop.publishing.webcam import publish_jpeg_folder
from needledrop.queries import topics
from needledrop.sources.tables import read_table
from needledrop.sources.topics import FolderTopic
from tests.images import bilinear_pixel, encode_png, random_pixels
from tests.support import to_multiset, get_data_dir, read_table_rows

SHAPES = st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 4))


def decode_with_java(spark, data: bytes) -> np.ndarray:
    """Decode PNG or JPEG bytes into a BGR array using Java ImageIO."""
    image = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(data)
    )
    width = image.getWidth()
    height = image.getHeight()
    samples = np.frombuffer(
        image.getRaster().getDataElements(0, 0, width, height, None), np.uint8
    )
    samples = samples.reshape(height, width, -1)
    return samples[:, :, [2, 1, 0] if samples.shape[2] >= 3 else [0, 0, 0]].astype(int)


@settings(deadline=None, database=None)
@given(arrays(np.uint8, SHAPES), st.lists(st.integers(0, 4), min_size=1, max_size=9))
def test_png_round_trip_with_any_filters(pixels, filters):
    expected = pixels[:, :, [2, 1, 0] if pixels.shape[2] >= 3 else [0, 0, 0]]
    assert np.array_equal(decode_png(encode_png(pixels, filters)), expected)


def test_decode_png_returns_none_for_corrupt_or_unsupported_input():
    pixels = random_pixels(4, 3)
    png = encode_png(pixels)
    truncated = [png[:length] for length in range(len(png))]
    bit_flipped = [
        png[:i] + bytes([png[i] ^ 1]) + png[i + 1 :] for i in range(len(png))
    ]
    unsupported = [
        None,
        encode_png(pixels, filters=[5]),
        encode_png(pixels, interlace=1),
    ]
    assert all(
        decode_png(data) is None for data in truncated + bit_flipped + unsupported
    )


@pytest.mark.parametrize("source", [(1, 1), (5, 31), (18, 12), (77, 40)])
def test_resize_matches_reference_bilinear_interpolation(source):
    pixels = random_pixels(*source)
    expected = [
        [bilinear_pixel(pixels, x, y, 18, 12) for x in range(18)] for y in range(12)
    ]
    assert np.abs(resize_bilinear(pixels, 18, 12) - np.array(expected)).max() <= 0.51


def test_resize_preserves_solid_color():
    solid = np.full((33, 77, 3), (255, 1, 127), np.uint8)
    assert (resize_bilinear(solid, 360, 240) == (255, 1, 127)).all()


@pytest.mark.parametrize("size", [(1, 1), (17, 9), (360, 240)])
def test_jpeg_at_max_quality_is_near_lossless_for_grayscale(spark, size):
    noise = random_pixels(*size, 1).repeat(3, axis=2)
    assert np.abs(decode_with_java(spark, encode_jpeg(noise, 100)) - noise).max() <= 2


def test_jpeg_encodes_long_runs_of_zero_coefficients(spark):
    high_freq_basis = np.cos((2 * np.arange(8) + 1) * 7 * np.pi / 16)
    block = np.rint(128 + 100 * np.outer(high_freq_basis, high_freq_basis)).astype(
        np.uint8
    )
    pixels = np.tile(block[:, :, None], (2, 2, 3))
    assert np.abs(decode_with_java(spark, encode_jpeg(pixels, 70)) - pixels).max() <= 6


def test_resized_frames_match_reference_decoder(spark):
    data_dir = get_data_dir("sf0.01")
    images = {
        row["frame_id"]: row["image_bytes"]
        for row in read_table_rows(data_dir, "camera_frames")
    }
    frames = topics.resize_frames(spark, data_dir).collect()
    assert sorted(row.frame_id for row in frames) == sorted(images)
    for row in frames:
        assert row.decoded == (b"IEND" in (images[row.frame_id] or b"")[-8:-4])
        if row.decoded:
            source = decode_with_java(spark, images[row.frame_id]).astype(np.uint8)
            assert (row.source_height, row.source_width) == source.shape[:2]
            assert row.pixels == resize_bilinear(source, 360, 240).tobytes()


def test_undecodable_frames_have_null_fields(spark, awkward_folder):
    frames = sorted(topics.resize_frames(spark, awkward_folder).collect())
    assert [len(row.pixels) for row in frames[:4]] == [360 * 240 * 3] * 4
    assert [row[1:] for row in frames[4:]] == [(False, None, None, None)] * 4


def test_resizes_jpegs_from_image_data_source(spark, tmp_path):
    orange = np.full((30, 50, 3), (20, 120, 240), np.uint8)
    (tmp_path / "orange.jpg").write_bytes(encode_jpeg(orange, 95))
    (tmp_path / "broken.jpg").write_bytes(b"no image")
    frames = resize(spark.read.load(str(tmp_path), "image"), "image")
    corrupt_row, valid_row = frames.orderBy("decoded").collect()
    assert corrupt_row == (False, None, None, None) and valid_row[:3] == (True, 50, 30)
    pixels = np.frombuffer(valid_row.pixels, np.uint8).reshape(240, 360, 3)
    assert np.abs(pixels.astype(int) - (20, 120, 240)).max() <= 2


def test_published_frames_are_resized_jpegs_with_null_keys(spark):
    data_dir = get_data_dir("sf0.01")
    frames = topics.resize_frames(spark, data_dir).filter("decoded")
    resized = dict(frames.select("frame_id", "pixels").collect())
    published = topics.camera_frame_publish(spark, data_dir).collect()
    assert sorted(row.frame_id for row in published) == sorted(resized)
    for row in published:
        expected = np.frombuffer(resized[row.frame_id], np.uint8).reshape(240, 360, 3)
        assert row.record_key is None and row.byte_count < expected.size / 10
        assert np.abs(decode_with_java(spark, row.record_value) - expected).mean() < 8


def test_every_frame_is_published_or_rejected(spark, awkward_folder, tmp_path):
    frames = read_table(spark, awkward_folder, "camera_frames")
    rejects_path = str(tmp_path / "rejects")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    published_df, _ = publish_frames(frames, "image_bytes", topic, rejects_path)
    published_ids = to_multiset(
        published_df.select(header_text("frame_id").cast("bigint"))
    )
    assert published_ids.total() == 4
    assert published_ids + to_multiset(
        spark.read.parquet(rejects_path), "frame_id"
    ) == to_multiset(frames, "frame_id")


def test_publishes_valid_jpegs_from_folder_and_rejects_other_files(spark, tmp_path):
    jpeg = encode_jpeg(random_pixels(50, 30), 90)
    valid_files = dict.fromkeys(["a+b 50%.jpg", "_DSC0001.jpg", "märz/é.jpg"], jpeg)
    invalid_files = {"empty.jpg": b"", "cut.jpg": jpeg[:-200], "notes": b"text"}
    invalid_files["markers only.jpg"] = jpeg[:2] + jpeg[-2:]
    (tmp_path / "web cam" / "märz").mkdir(parents=True)
    for name, content in (valid_files | invalid_files).items():
        (tmp_path / "web cam" / name).write_bytes(content)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")
    publish_jpeg_folder(str(tmp_path / "web cam"), topic, rejects_path)

    assert to_multiset(spark.read.parquet(rejects_path)) == to_multiset(
        zip(invalid_files)
    )
    [((key, value), count)] = to_multiset(
        topic.read(), "record_key", "record_value"
    ).items()
    assert (key, count, decode_with_java(spark, value).shape) == (
        None,
        len(valid_files),
        (240, 360, 3),
    )
