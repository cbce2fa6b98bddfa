"""Naive reference PNG encoder and bilinear interpolation for testing the vectorized helpers."""

import math
import struct
import zlib

import numpy as np


def random_pixels(width: int, height: int, channels: int = 3) -> np.ndarray:
    return np.random.default_rng(width).integers(
        0, 256, (height, width, channels), np.uint8
    )


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    pixels: np.ndarray, filters=(0, 1, 2, 3, 4), interlace: int = 0
) -> bytes:
    """Encode grayscale, RGB or RGBA pixels as a PNG, cycling through `filters` by scanline."""
    height, width, channels = pixels.shape
    filtered = bytearray()
    previous = [0] * (width * channels)
    for y, scanline in enumerate(pixels.reshape(height, -1).tolist()):
        filter_type = filters[y % len(filters)]
        filtered.append(filter_type)
        for i, value in enumerate(scanline):
            left, up_left = (
                (scanline[i - channels], previous[i - channels])
                if i >= channels
                else (0, 0)
            )
            up = previous[i]
            paeth = min(
                (left, up, up_left),
                key=lambda neighbor: abs(left + up - up_left - neighbor),
            )
            filtered.append(
                (value - (0, left, up, (left + up) // 2, paeth, 0)[filter_type]) % 256
            )
        previous = scanline
    color_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, interlace)
    compressed = zlib.compress(filtered)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


def bilinear_pixel(
    pixels: np.ndarray, x: int, y: int, width: int, height: int
) -> np.ndarray:
    src_height, src_width, _ = pixels.shape
    src_x = min(max((x + 0.5) * src_width / width - 0.5, 0), src_width - 1)
    src_y = min(max((y + 0.5) * src_height / height - 0.5, 0), src_height - 1)
    return sum(
        pixels[row, column] * (1 - abs(src_y - row)) * (1.0 - abs(src_x - column))
        for row in {math.floor(src_y), math.ceil(src_y)}
        for column in {math.floor(src_x), math.ceil(src_x)}
    )
