"""Vectorized byte-pair encoding (BPE) merges using an inverted index of pair occurrences."""

import heapq
from typing import NamedTuple

import numpy as np

from needledrop.llm.batches import lengths_to_offsets, run_start_mask

_NONE = -1


class Merges(NamedTuple):
    """Merge rules indexed by rank: the `left` and `right` symbol ids and the `merged` id."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray


class PairIndex:
    """Stores words as linked lists of symbols and indexes the positions of each mergeable pair.

    Pending merge ranks are kept in a min-heap. Applying the lowest rank merges its occurrences in
    all words and indexes the new pairs on either side. Entries made stale by a merge are removed
    lazily, when their rank is processed.
    """

    def __init__(self, merges: Merges, symbols: np.ndarray, lengths: np.ndarray):
        """Build the index from concatenated symbol ids and word lengths, which must be positive."""
        self._merges = merges
        keys = _pair_keys(merges.left, merges.right)
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

        self._offsets = lengths_to_offsets(lengths)
        # Position -1 is an empty sentinel, so links can be followed without bounds checks.
        self._symbols = np.append(symbols, _NONE).astype(np.int32)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._offsets[:-1]] = self._after[self._offsets[1:] - 1] = _NONE

        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._list_pairs(positions[:-1])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all matching merges and return the remaining symbols and their count per word."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        has_symbol = self._symbols != _NONE
        return self._symbols[has_symbol], np.diff(
            lengths_to_offsets(has_symbol)[self._offsets]
        )

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left, right, merged = (column[rank] for column in self._merges)
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.sort(positions))

        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _NONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        neighbors = prev_pos[positions]
        neighbors = neighbors[(neighbors != _NONE) & (symbols[neighbors] != merged)]
        self._list_pairs(np.concatenate([neighbors, positions]))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        is_run_start = self._before[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs(self, positions: np.ndarray) -> None:
        keys = _pair_keys(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = keys.argsort()
        keys, positions = keys[order], positions[order]
        bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
        unique_keys = keys[bounds[:-1]]
        key_indices = self._keys.searchsorted(unique_keys)
        mergeable = np.flatnonzero(self._keys[key_indices] == unique_keys)
        rank_ranges = (
            self._ranks[key_indices[mergeable]],
            bounds[mergeable],
            bounds[mergeable + 1],
        )
        for rank, start, stop in zip(*(column.tolist() for column in rank_ranges)):
            if rank not in self._occurrences:
                heapq.heappush(self._active, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:stop])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either symbol is `_NONE`."""
    return left.astype(np.int64) << 32 | right
