"""Exact Hamming-distance search over 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum
to distance - m + 1. Two fingerprints within the distance are then within the threshold of at least
one part. Thresholds are chosen per fingerprint, so each can skip the parts in which its value is
frequent. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from needledrop.llm.batches import lengths_to_offsets, split_by_weight, concat_ranges
from needledrop.operators.graphs import find_component_roots
from needledrop.operators.joins import null_safe_join
from needledrop.plans.tasks import parallelism
from needledrop.plans.workspace import materialize

BITS = 64
# Maximum bit width of the exact histograms used to estimate candidate counts.
_HISTOGRAM_BITS = 11
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_STEP = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram of corpus values for each short segment."""

    bits: list[int]
    histograms: list[np.ndarray]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip between 1 and `threshold` of this part's bits."""
        bit_subsets = (
            c
            for count in range(1, threshold + 1)
            for c in combinations(self.bits, count)
        )
        return np.array([_bit_mask(subset) for subset in bit_subsets], np.uint64)

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate candidate plus probe cost per fingerprint, for thresholds -1 to `distance`."""
        total = max(self.histograms[0].sum(), 1)
        candidates = np.zeros((len(fingerprints), distance + 1))
        candidates[:, 0] = total
        for segment, histogram in zip(_split_bits(self.bits), self.histograms):
            freqs = _sum_shares_by_distance(histogram / total, distance)[
                _gather_bits(fingerprints, segment)
            ]
            for radius in reversed(range(distance + 1)):
                candidates[:, radius] = (
                    candidates[:, : radius + 1] * freqs[:, radius::-1]
                ).sum(1)
        probes = np.array(
            [comb(len(self.bits), radius) for radius in range(distance + 1)]
        )
        return np.pad(
            np.cumsum(candidates + _PROBE_COST * probes, axis=1), [(0, 0), (1, 0)]
        )


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_tile: int = 512
) -> DataFrame:
    """Return edges (`source`, `target`) connecting fingerprints within Hamming `distance`.

    `fingerprints` must hold distinct `fingerprint` values and is scanned several times. The edges
    are spanning forests, not all matching pairs. Buckets of any size are verified exhaustively,
    in tiles of about `max_tile` probes by `max_tile` members.
    """
    if not 0 <= distance < BITS // 4:
        raise ValueError(f"distance must be from 0 to {BITS // 4 - 1}")
    fingerprints = fingerprints.select("fingerprint")
    entries = fingerprints.mapInArrow(
        partial(
            _emit_bucket_entries,
            parts=learn_bit_partitions(fingerprints, distance),
            distance=distance,
        ),
        "part int, key long, fingerprint long, member boolean, probe boolean",
    )
    bucket_keys = ["part", "key"]
    candidate_buckets = (
        entries.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("size"),
            (F.max("member") & F.max("probe")).alias("probed"),
        )
        .filter("size > 1 AND probed")
        .select(*bucket_keys, ceil(col("size") / max_tile).alias("slices"))
    )
    slices = (
        null_safe_join(entries, candidate_buckets, bucket_keys)
        .groupBy(
            *bucket_keys, "slices", pmod(xxhash64("fingerprint"), "slices").alias("own")
        )
        .agg(
            collect_list(when(col("probe"), col("fingerprint"))).alias("probes"),
            collect_list(when(col("member"), col("fingerprint"))).alias("members"),
        )
        .withColumn("other", explode(sequence(lit(0).cast("long"), col("slices") - 1)))
    )
    probes = slices.selectExpr(*bucket_keys, "own AS row", "other AS column", "probes")
    members = slices.selectExpr(
        *bucket_keys, "other AS row", "own AS column", "members"
    )
    tile_keys = [*bucket_keys, "row", "column"]
    # A retried task may produce a different forest, so materialize before any downstream shuffle.
    return materialize(
        probes.repartition(parallelism(fingerprints.sparkSession), *tile_keys)
        .join(members, tile_keys)
        .select("probes", "members")
        .mapInArrow(
            partial(_verify_candidates, distance=distance), "source long, target long"
        )
    )


def learn_bit_partitions(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Group correlated bits into parts and compute their histograms over all fingerprints."""
    moments = _sum_count_vectors(fingerprints, _bit_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    count = max(moments[-1, -1], 1)
    means = moments[-1, :-1] / count
    covariance = moments[:-1, :-1] / count - np.outer(means, means)
    groups = group_bits(covariance, _part_count(count, distance))

    segments = [segment for bits in groups for segment in _split_bits(bits)]
    offsets = lengths_to_offsets([2 ** len(segment) for segment in segments])
    counts = _sum_count_vectors(
        fingerprints, partial(_compute_histograms, stretches=segments), offsets[-1]
    )
    histograms = iter(np.split(counts, offsets[1:-1]))
    return [
        BitPartition(bits, [next(histograms) for _ in _split_bits(bits)])
        for bits in groups
    ]


def group_bits(covariance: np.ndarray, parts: int) -> list[list[int]]:
    """Build equal-sized parts by greedily adding the unassigned bit most correlated with each."""
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance / np.outer(stddevs, stddevs)) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)].sum(1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds per fingerprint (rows) and part (columns).

    `costs[part][fingerprint, t + 1]` is the cost of threshold t. Dynamic programming allocates
    distance + 1 units, of which a part with threshold t uses t + 1.
    """
    num_rows, width = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((num_rows, width, width), np.inf)
        for units in range(width):
            total_costs[:, units:, units] = (
                min_costs[:, : width - units] + cost[:, [units]]
            )
        min_costs = total_costs.min(2)
        choices.append(total_costs.argmin(2))

    remaining = np.full(num_rows, width - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _part_count(count: int, distance: int) -> int:
    """Return the lowest-cost part count. Fewer parts need more probes but give smaller buckets."""

    def expected_cost(parts: int) -> float:
        allocations = [
            len(chunk) for chunk in np.array_split(range(distance + 1), parts)
        ]
        probes = sum(
            comb(BITS // parts, radius)
            for units in allocations
            for radius in range(units)
        )
        return probes * (_PROBE_COST + count / 2 ** (BITS / parts))

    return min(range(1, distance + 2), key=expected_cost)


def _sum_count_vectors(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to every batch and sum the resulting vectors of length `size`."""

    def partial_sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_to_unsigned(batch[0])) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.arange(size), "count": counts})

    by_cell = fingerprints.mapInArrow(partial_sum, "cell long, count long").groupBy(
        "cell"
    )
    totals = by_cell.agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), size)


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Return the flattened Gram matrix of the bits, encoded as -1 or 1, and a column of ones."""
    bits = fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
    signs = np.pad(2.0 * bits - 1, [(0, 0), (0, 1)], constant_values=1)
    return (signs.T @ signs).astype(np.int64).ravel()


def _compute_histograms(
    fingerprints: np.ndarray, stretches: list[list[int]]
) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_gather_bits(fingerprints, bits), minlength=2 ** len(bits))
            for bits in stretches
        ]
    )


def _sum_shares_by_distance(freqs: np.ndarray, distance: int) -> np.ndarray:
    """For each value, sum the frequencies of values at Hamming distance 0, 1, ... `distance`."""
    table = np.pad(freqs[:, None], [(0, 0), (0, distance)])
    values = np.arange(len(freqs))
    for bit in range(len(freqs).bit_length() - 1):
        table[:, 1:] += table[values ^ 1 << bit, :-1]
    return table


def _split_bits(bits: list[int]) -> list[list[int]]:
    return [
        segment.tolist()
        for segment in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
    ]


def _gather_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    signed = fingerprints.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def _bit_mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _to_unsigned(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _emit_bucket_entries(
    batches: Iterable[pa.RecordBatch], parts: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint as a member of its bucket in every part and a probe of selected buckets."""

    def build_batch(
        part: int, keys: np.ndarray, values: np.ndarray, **roles
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": np.full(len(keys), part, np.int32),
                "key": keys.view(np.int64),
                "fingerprint": values.view(np.int64),
                **{role: np.full(len(keys), flag) for role, flag in roles.items()},
            }
        )

    for batch in batches:
        fingerprints = _to_unsigned(batch[0])
        all_thresholds = allocate_thresholds(
            [part.costs(fingerprints, distance) for part in parts]
        )
        for index, (part, thresholds) in enumerate(zip(parts, all_thresholds.T)):
            mask = _bit_mask(part.bits)
            yield build_batch(
                index,
                fingerprints & mask,
                fingerprints,
                member=True,
                probe=thresholds >= 0,
            )
            for threshold in np.unique(thresholds[thresholds > 0]):
                flip_masks = part.flips(threshold)
                queries = fingerprints[thresholds == threshold]
                for chunk in split_by_weight(
                    np.full(len(queries), len(flip_masks)), _ROWS_PER_STEP
                ):
                    keys = ((queries[chunk, None] & mask) ^ flip_masks).ravel()
                    repeated = np.repeat(queries[chunk], len(flip_masks))
                    yield build_batch(index, keys, repeated, member=False, probe=True)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its members and emit a spanning forest of the matches."""
    for batch in batches:
        probes, members = (_to_unsigned(column.flatten()) for column in batch.columns)
        num_probes, num_members = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        starts = np.repeat(lengths_to_offsets(num_members)[:-1], num_probes)
        counts = np.repeat(num_members, num_probes)
        forest = np.empty((2, 0), np.int64)
        for chunk in split_by_weight(counts, _ROWS_PER_STEP):
            left = np.repeat(probes[chunk], counts[chunk])
            right = members[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count(left ^ right) <= distance) & (left > right)
            edges = np.stack([left[is_match], right[is_match]]).view(np.int64)
            forest = _to_star_edges(np.hstack([forest, edges]))
        yield pa.record_batch({"source": forest[0], "target": forest[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with edges pointing to its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = find_component_roots(endpoints, len(nodes))
    return np.stack([nodes, nodes[roots]]).compress(nodes != nodes[roots], axis=1)
