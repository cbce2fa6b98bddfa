"""PNG decoding and image resizing using only NumPy and zlib."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG color type: grayscale, grayscale with alpha, RGB, RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
# (left, up) predictor weights in units of 1/2, by filter type: None, Sub, Up, Average, Paeth.
_HALVES = [(0, 0), (2, 0), (0, 2), (1, 1), (0, 0)]
_PAETH = 4


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Decode a PNG into a (height, width, 3) BGR array, dropping any alpha channel.

    Return None unless the data is a complete 8-bit, non-interlaced PNG without a palette.
    """
    try:
        header, compressed = _read_chunks(data or b"")
        width, height, bit_depth, color_type, *methods = struct.unpack(
            ">IIBBBBB", header
        )
        if (
            bit_depth != 8
            or color_type not in _CHANNELS
            or any(methods)
            or not width
            or not height
        ):
            return None
        scanline_size = 1 + width * _CHANNELS[color_type]
        decompressor = zlib.decompressobj()
        raw = decompressor.decompress(compressed, height * scanline_size + 1)
        scanlines = np.frombuffer(raw, np.uint8).reshape(height, scanline_size)
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None
    if not decompressor.eof or scanlines[:, 0].max() > _PAETH:
        return None
    samples = _unfilter(scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1))
    return samples[:, :, [2, 1, 0] if _CHANNELS[color_type] >= 3 else [0, 0, 0]]


def resize_bilinear(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize an image using bilinear interpolation at each output pixel's center."""
    resized = pixels
    for axis, size in enumerate((height, width)):
        max_idx = pixels.shape[axis] - 1
        centers = np.clip(
            (np.arange(size) + 0.5) * (max_idx + 1) / size - 0.5, 0, max_idx
        )
        lower_idx = centers.astype(np.intp)
        weight = (
            (centers - lower_idx).astype(np.float32).reshape((-1,) + (1,) * (2 - axis))
        )
        lower = resized.take(lower_idx, axis).astype(np.float32, copy=False)
        resized = (
            lower
            + (resized.take(np.minimum(lower_idx + 1, max_idx), axis) - lower) * weight
        )
    return (resized + 0.5).astype(np.uint8)


def _read_chunks(data: bytes) -> tuple[bytes, bytes]:
    """Return the IHDR header and compressed IDAT data, validating each chunk's CRC up to IEND."""
    if not data.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks = {b"IHDR": [], b"IDAT": []}
    offset, chunk_type = len(_SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", data, end)[0] != zlib.crc32(data[offset + 4 : end]):
            raise ValueError("damaged chunk")
        chunks.get(chunk_type, []).append(data[offset + 8 : end])
        offset = end + 4
    return b"".join(chunks[b"IHDR"]), b"".join(chunks[b"IDAT"])


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters, which predict from the left, upper and upper-left pixels.

    Pixels on an anti-diagonal are independent, so each diagonal is decoded in one vectorized step.
    """
    height, width, channels = residuals.shape
    # Pad each scanline by one pixel so that a diagonal has a stride of exactly `width`.
    pixels = np.pad(residuals, [(0, 0), (0, 1), (0, 0)])
    flat = pixels.reshape(-1, channels).view(f"V{channels}").ravel()
    filter_types = filters.repeat(channels)
    left_weights, up_weights = np.array(_HALVES, np.int16)[filter_types].T.copy()
    is_paeth = filter_types == _PAETH
    prev_diag, prev2_diag = np.zeros((2, (height + 1) * channels), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        diag_slice = slice(diagonal + top * width, diagonal + bottom * width, width)
        rows = slice(top * channels, bottom * channels)
        left = prev_diag[channels:][rows]
        up = prev_diag[rows]
        up_left = prev2_diag[rows]
        linear_pred = (left * left_weights[rows] + up * up_weights[rows]) >> 1
        predicted = np.where(
            is_paeth[rows], _paeth_predictor(left, up, up_left), linear_pred
        )
        samples = flat[diag_slice].copy().view(np.uint8) + predicted.astype(np.uint8)
        flat[diag_slice] = samples.view(flat.dtype)
        prev2_diag[channels:][rows] = samples
        prev_diag, prev2_diag = prev2_diag, prev_diag
    return pixels[:, :-1]


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    """Return the neighbor closest to `left + up - up_left`."""
    dy, dx = up - up_left, left - up_left
    dist_left = np.abs(dy)
    dist_up = np.abs(dx)
    dist_up_left = np.abs(dy + dx)
    closest_above = np.where(dist_up <= dist_up_left, up, up_left)
    return np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, closest_above)
