"""Depth-limited suffix sorting of one shard of text by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007).
"""

import numpy as np

from needledrop.llm.batches import split_by_weight, concat_ranges, run_start_mask

# Length in bytes of the q-grams used for initial bucketing: one machine word.
Q = 8
_SUFFIXES_PER_STEP = 2**16


def q_grams(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Pack the Q bytes at each position into a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([text, np.zeros(padding + Q, np.uint8)])
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all positions, sorted by at least the first `depth` bytes of their suffixes.

    Suffixes are first bucketed by q-gram, and each has a pointer that identifies its bucket.
    A bucket whose suffixes share `offset` bytes is sorted by the pointers of the suffixes that
    start `offset` bytes later, and remaining ties are refined recursively. Pointers are updated
    in place, so each bucket benefits from all earlier refinements.
    """
    grams = q_grams(text)
    suffixes = np.argsort(grams)
    pointers = np.zeros(len(text) + depth, np.int64)

    def split_buckets(
        indices: np.ndarray, sorted_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Create a bucket per run of equal keys; return starts and sizes of buckets with ties."""
        run_starts = np.flatnonzero(run_start_mask(sorted_keys))
        bucket_starts = indices[run_starts]
        sizes = np.diff(run_starts, append=len(indices))
        pointers[suffixes[indices]] = np.repeat(bucket_starts + 1, sizes)
        return bucket_starts[sizes > 1], sizes[sizes > 1]

    def refine_buckets(
        bucket_starts: np.ndarray, sizes: np.ndarray, offset: int
    ) -> None:
        if offset >= depth:
            return
        for buckets in split_by_weight(sizes, _SUFFIXES_PER_STEP):
            indices = concat_ranges(bucket_starts[buckets], sizes[buckets])
            bucket_suffixes = suffixes[indices]
            keys = pointers[bucket_suffixes] << 32 | pointers[bucket_suffixes + offset]
            order = np.argsort(keys, kind="stable")
            suffixes[indices] = bucket_suffixes[order]
            refine_buckets(*split_buckets(indices, keys[order]), offset + Q)

    refine_buckets(*split_buckets(np.arange(len(text)), grams[suffixes]), Q)
    return suffixes


def find_later_occurrences(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted `starts` whose `length`-byte substring also occurs at an earlier start."""
    if not len(starts):
        return starts
    start_mask = np.zeros(len(text), bool)
    start_mask[starts] = True
    suffixes = sort_suffixes(text, length)
    suffixes = suffixes[start_mask[suffixes]]

    grams = q_grams(text)
    match_indices = np.arange(1, len(suffixes))
    for offset in [*range(0, length - Q, Q), length - Q]:
        match_indices = match_indices[
            grams[suffixes[match_indices] + offset]
            == grams[suffixes[match_indices - 1] + offset]
        ]
    run_starts = np.delete(np.arange(len(suffixes)), match_indices)
    start_mask[np.minimum.reduceat(suffixes, run_starts)] = False
    return np.flatnonzero(start_mask)
