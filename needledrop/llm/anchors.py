"""Minimizer anchors that partition identical text windows to the same shard.

A window's anchor is its minimizer: the smallest hash among its n-grams. Adjacent windows usually
share a minimizer, so a text has far fewer anchor runs than windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from needledrop.llm.batches import run_start_mask
from needledrop.llm.suffix_sort import Q, q_grams

_WINDOWS_PER_STEP = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays."""

    anchor: np.ndarray
    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Return runs that cover each `length`-byte window of the documents in `data` exactly once.

    `start` is relative to the beginning of the document. `occurrences` is the number of distinct
    anchor positions in a run, and exceeds one only in periodic text.
    """
    empty_runs = AnchorRuns(*np.empty((len(AnchorRuns._fields), 0), np.int64))
    return AnchorRuns(
        *map(np.concatenate, zip(empty_runs, *_iter_anchor_runs(data, offsets, length)))
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    window_ends = offsets[1:] - length + 1
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        hashes, positions = _find_minimizers(
            data[base : base + _WINDOWS_PER_STEP + length - 1], length
        )
        is_run_start = run_start_mask(positions)
        first, last = np.searchsorted(offsets, [base, base + len(positions)])
        is_run_start[offsets[first:last] - base] = True

        starts = np.flatnonzero(is_run_start)
        anchors = hashes[positions[starts]].view(np.int64)
        doc_indices = np.searchsorted(offsets, base + starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(positions)), window_ends[doc_indices] - base
        )
        anchors, doc_indices, starts, stops = (
            column[starts < stops] for column in (anchors, doc_indices, starts, stops)
        )

        run_starts = np.flatnonzero(run_start_mask(anchors, doc_indices))
        yield AnchorRuns(
            anchors[run_starts],
            doc_indices[run_starts],
            base + starts[run_starts] - offsets[doc_indices[run_starts]],
            np.add.reduceat(stops - starts, run_starts),
            np.diff(run_starts, append=len(starts)),
        )


def _find_minimizers(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and the position of the leftmost minimum hash in each window."""
    hashes = _mix_hash(q_grams(text)[: len(text) - Q + 1])
    ngram_size = Q
    while 2 * ngram_size <= length // 3:
        hashes = _mix_hash(
            hashes[:-ngram_size] * _HASH_MULTIPLIER + hashes[ngram_size:]
        )
        ngram_size *= 2

    position_mask = np.uint64(2 ** (_WINDOWS_PER_STEP + length).bit_length() - 1)
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    return hashes, (rolling_min & position_mask).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
