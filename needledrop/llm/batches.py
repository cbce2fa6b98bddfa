"""NumPy and Arrow helpers for processing a task's rows in batches of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most `max_weight`, or hold one oversized item."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in a non-null column, or a single row."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their zero-based offsets."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
