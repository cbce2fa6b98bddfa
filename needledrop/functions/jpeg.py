"""Baseline JPEG encoder (ITU-T T.81) that depends only on NumPy."""

import heapq
import struct

import numpy as np

# Standard luminance and chrominance quantization tables (Annex K), equivalent to quality 50.
_LUMINANCE = """
    16 11 10 16  24  40  51  61
    12 12 14 19  26  58  60  55
    14 13 16 24  40  57  69  56
    14 17 22 29  51  87  80  62
    18 22 37 56  68 109 103  77
    24 35 55 64  81 104 113  92
    49 64 78 87 103 121 120 101
    72 92 95 98 112 100 103  99
"""
_CHROMINANCE = """
    17 18 24 47 99 99 99 99
    18 21 26 66 99 99 99 99
    24 26 56 99 99 99 99 99
    47 66 99 99 99 99 99 99
    99 99 99 99 99 99 99 99
    99 99 99 99 99 99 99 99
    99 99 99 99 99 99 99 99
    99 99 99 99 99 99 99 99
"""
# JFIF conversion matrix from BGR to YCbCr.
_TO_YCBCR = [
    [0.114, 0.587, 0.299],
    [0.5, -0.331264, -0.168736],
    [-0.081312, -0.418688, 0.5],
]

_ROW, _COLUMN = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort((np.where((_ROW + _COLUMN) % 2, _ROW, _COLUMN), _ROW + _COLUMN))
_DCT = (
    np.cos((2 * _COLUMN + 1) * _ROW * np.pi / 16) / np.where(_ROW, 2, 8**0.5)
).reshape(8, 8)
_AC, _END_OF_BLOCK = 256, 0


def encode_jpeg(pixels: np.ndarray, quality: int, subsampling: int = 2) -> bytes:
    """Encode a (height, width, 3) BGR array as a JPEG with a quality from 1 to 100.

    `subsampling` is the chroma subsampling factor per axis: 2 is the usual 4:2:0, and 1 is 4:4:4.
    """
    height, width, _ = pixels.shape
    scale_percent = 5000 // quality if quality < 50 else 200 - 2 * quality
    qtables = np.array([_LUMINANCE.split(), _CHROMINANCE.split()], int)[:, _ZIGZAG]
    qtables = np.clip((qtables * scale_percent + 50) // 100, 1, 255).astype(np.uint8)

    symbols, extra_bits, extra_lengths = _symbols(
        _quantize_blocks(pixels, qtables, subsampling)
    )
    frequencies = np.bincount(symbols, minlength=2 * _AC).reshape(2, _AC)
    codes, code_lengths, (dc_table, ac_table) = zip(
        *map(_build_huffman_code, frequencies)
    )
    codewords = np.concatenate(codes)[symbols] << extra_lengths | extra_bits
    components = [1, 0x11 * subsampling, 0, 2, 0x11, 1, 3, 0x11, 1]
    segments = {
        0xE0: b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0),
        0xDB: b"\x00" + qtables[0].tobytes() + b"\x01" + qtables[1].tobytes(),
        0xC0: struct.pack(">BHH10B", 8, height, width, 3, *components),
        0xC4: b"\x00" + dc_table + b"\x10" + ac_table,
        0xDA: bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0]),
    }
    header = b"".join(
        struct.pack(">BBH", 0xFF, m, len(s) + 2) + s for m, s in segments.items()
    )
    scan = _pack_bits(codewords, np.concatenate(code_lengths)[symbols] + extra_lengths)
    return b"\xff\xd8" + header + scan.replace(b"\xff", b"\xff\x00") + b"\xff\xd9"


def _quantize_blocks(
    pixels: np.ndarray, qtables: np.ndarray, factor: int
) -> np.ndarray:
    """Return quantized DCT coefficients in zigzag order, with delta-encoded DC terms.

    Each minimum coded unit (MCU) yields its luma blocks, then two chroma blocks subsampled by
    `factor`.
    """
    mcu_size, n_luma = 8 * factor, factor**2
    padding = [
        (0, -pixels.shape[0] % mcu_size),
        (0, -pixels.shape[1] % mcu_size),
        (0, 0),
    ]
    ycbcr = np.pad(pixels, padding, "edge") @ np.array(_TO_YCBCR, np.float32).T
    mcus = ycbcr.reshape(
        -1, mcu_size, ycbcr.shape[1] // mcu_size, mcu_size, 3
    ).transpose(0, 2, 4, 1, 3)
    mcus = mcus.reshape(-1, 3, mcu_size, mcu_size)
    luma = (
        (mcus[:, 0] - 128)
        .reshape(-1, factor, 8, factor, 8)
        .swapaxes(2, 3)
        .reshape(-1, n_luma, 8, 8)
    )
    chroma = (
        sum(mcus[:, 1:, y::factor, x::factor] for y, x in np.ndindex(factor, factor))
        / n_luma
    )
    coeffs = (_DCT @ np.concatenate([luma, chroma], axis=1) @ _DCT.T).reshape(
        -1, n_luma + 2, 64
    )
    blocks = np.rint(coeffs[:, :, _ZIGZAG] / qtables[[0] * n_luma + [1, 1]]).astype(
        np.int64
    )
    for component in (blocks[:, :n_luma, 0], blocks[:, -2, 0], blocks[:, -1, 0]):
        component[...] = np.diff(component.ravel(), prepend=0).reshape(component.shape)
    return blocks.reshape(-1, 64)


def _symbols(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run-length symbols (AC symbols offset by _AC), their extra bits and bit lengths."""
    pos = np.arange(64)
    last_nonzero = np.maximum.accumulate(np.where(blocks != 0, pos, 0), axis=1)
    is_trailing = pos > last_nonzero[:, -1:]
    # Emit a symbol for each DC term, non-zero AC term, run of 16 zeros (ZRL) and end of block.
    block, idx = np.nonzero(
        np.where(is_trailing, pos - last_nonzero == 1, (pos - last_nonzero) % 16 == 0)
    )
    values = blocks[block, idx]
    sizes = np.frexp(np.abs(values))[1].astype(np.int64)
    zero_runs = (idx - 1 - last_nonzero[block, idx - 1]) % 16
    ac_symbols = _AC + np.where(
        is_trailing[block, idx], _END_OF_BLOCK, zero_runs << 4 | sizes
    )
    return (
        np.where(idx == 0, sizes, ac_symbols),
        (values - (values < 0)) & ((1 << sizes) - 1),
        sizes,
    )


def _build_huffman_code(
    frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return the Huffman code and code length of each symbol, plus the serialized table."""
    used_symbols = np.flatnonzero(frequencies)
    # A minimum weight keeps codes within 16 bits; a dummy symbol reserves the all-ones code.
    weights = np.maximum(frequencies, frequencies.sum() // 512)
    heap = sorted(
        [(0, [_AC])] + [(weights[symbol], [symbol]) for symbol in used_symbols]
    )
    code_lengths = np.zeros(_AC + 1, np.int64)
    while len(heap) > 1:
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        code_lengths[left + right] += 1
        heapq.heappush(heap, (left_weight + right_weight, left + right))
    sorted_symbols = used_symbols[np.argsort(code_lengths[used_symbols], kind="stable")]
    code_spans = 1 << (16 - code_lengths[sorted_symbols])
    codes = np.zeros(_AC, np.int64)
    codes[sorted_symbols] = (np.cumsum(code_spans) - code_spans) // code_spans
    length_counts = np.bincount(code_lengths[sorted_symbols], minlength=17)[1:]
    return codes, code_lengths[:_AC], bytes([*length_counts, *sorted_symbols])


def _pack_bits(codewords: np.ndarray, lengths: np.ndarray) -> bytes:
    """Pack variable-length codewords into bytes, padding the last byte with 1 bits."""
    shifts = np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(lengths.sum())
    bits = np.repeat(codewords, lengths) >> shifts & 1
    return np.packbits(np.pad(bits, (0, -len(bits) % 8), constant_values=1)).tobytes()
