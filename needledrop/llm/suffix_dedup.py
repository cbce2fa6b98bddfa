"""Exact substring deduplication with sharded suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, windows are partitioned
by anchor, since identical windows have the same anchor:

1. Shuffle only the anchors to find those that occur more than once.
2. Partition the pieces of text covered by those anchors into shards, keyed by anchor.
3. Sort each shard's suffixes by bucket-pointer refinement and emit occurrences after the first.
4. Join the duplicate spans back to their documents and remove them.

Identical pieces are deduplicated before the shuffle, and skewed anchors are split by full window
content, so shard size does not grow with the number of copies of a passage. Hashes are used only
for partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnull,
    struct,
    when,
    xxhash64,
)

from needledrop.llm.anchors import AnchorRuns, find_anchor_runs
from needledrop.llm.batches import (
    flatten_bytes,
    split_batches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from needledrop.llm.corpus import DOC_KEY_COLUMNS, document_key, text_or_empty
from needledrop.llm.suffix_sort import Q, find_later_occurrences
from needledrop.plans.workspace import materialize_and_release_shuffles

_BYTES_PER_SCAN = 2**23
_BYTES_PER_SORT = 2**19
_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "id_order long, text_hash long, start int, end int"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, periodic boolean, piece binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary"
)

_Rows = pa.RecordBatch | pa.Table


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_bucket_size: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in
    the same `text`. Substrings are matched against the original input and never cross documents.
    Returns, for each input row, `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets
    (`start`, `end`), and the `kept` bytes, which may begin or end inside a multi-byte character.
    Anchors with more than `max_bucket_size` occurrences are split, which bounds a shard's memory
    without changing the result.

    Null text is treated as empty, long texts are not truncated, and other columns are ignored.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the
    same id and text count as one document, and each gets a result. Empty input gives empty output.
    """
    if length < Q:
        raise ValueError(f"length must be at least {Q}")
    texts = docs.select(
        col("doc_id").cast("long"),
        *document_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    shared_anchors = materialize_and_release_shuffles(
        _find_shared_anchors(texts, length, max_bucket_size)
    )
    pieces = texts.join(shared_anchors, DOC_KEY_COLUMNS).mapInArrow(
        partial(_extract_pieces, length=length), _PIECE_SCHEMA
    )
    duplicate_partition_key = when(isnull("piece"), xxhash64(*DOC_KEY_COLUMNS))
    spans = (
        pieces.withColumn(
            "anchor", coalesce(duplicate_partition_key, "anchor", xxhash64("piece"))
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_duplicate_spans, length=length), _SPAN_SCHEMA)
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return texts.join(spans, DOC_KEY_COLUMNS, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_shared_anchors(
    texts: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Return each document's anchors that repeat in the corpus (`shared`) or are skewed (`crowded`)."""
    runs = texts.mapInArrow(
        partial(_emit_anchors, length=length),
        "anchor long, id_order long, text_hash long, occurrences long",
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
        # A derived join key forces a separate shuffle, which lets AQE split skewed partitions.
        .select(bitwise_not("anchor").alias("inverse"), "total")
    )
    return (
        runs.join(
            shared_anchors.hint("shuffle_hash"), col("anchor") == bitwise_not("inverse")
        )
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("total") > max_bucket_size, col("anchor"))).alias(
                "crowded"
            ),
        )
    )


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_PER_SCAN):
        runs = find_anchor_runs(*flatten_bytes(batch["text"]), length)
        doc_keys = {name: batch[name].take(runs.document) for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(
            {"anchor": runs.anchor, **doc_keys, "occurrences": runs.occurrences}
        )


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each shared anchor run, exploding skewed ones into null-anchor windows.

    Duplicates of an earlier piece in the same batch are emitted as spans, without their text.
    """
    for batch in split_batches(batches, "text", _BYTES_PER_SCAN):
        data, offsets = flatten_bytes(batch["text"])
        runs = find_anchor_runs(data, offsets, length)
        is_shared = _is_in_lists(runs.anchor, batch["shared"])
        runs = AnchorRuns(*(column[is_shared] for column in runs))
        starts = offsets[runs.document] + runs.start
        sizes = runs.windows + length - 1
        pieces, duplicate_spans = _deduplicate_pieces(
            _spans(batch, runs.document, runs.start, runs.start + sizes)
            .append_column("anchor", pa.array(runs.anchor))
            .append_column("periodic", pa.array(runs.occurrences > 1))
            .append_column("piece", _slice_bytes(data, starts, sizes))
        )
        is_skewed = _is_in_lists(pieces["anchor"], batch["crowded"])
        yield from _to_record_batches(pieces.filter(~is_skewed), duplicate_spans)
        for sub_batch in split_batches(
            pieces.filter(is_skewed).to_batches(), "piece", _BYTES_PER_SORT
        ):
            yield from _to_record_batches(
                *_deduplicate_pieces(_explode_windows(sub_batch, length))
            )


def _is_in_lists(
    anchors: np.ndarray | pa.ChunkedArray, lists: pa.ListArray
) -> np.ndarray:
    return np.asarray(pc.is_in(anchors, lists.flatten()), bool)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    raw = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([raw[start:end] for start, end in bounds], pa.binary())


def _explode_windows(pieces: pa.RecordBatch, length: int) -> pa.Table:
    data, offsets = flatten_bytes(pieces["piece"])
    starts = _window_starts(offsets, length)
    return (
        _to_document_spans(pieces, offsets, starts, starts + length)
        .append_column("anchor", pa.nulls(len(starts), pa.int64()))
        .append_column("periodic", pa.repeat(False, len(starts)))
        .append_column("piece", _slice_bytes(data, starts, length))
    )


def _window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)


def _to_document_spans(
    pieces: _Rows, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert ranges in the pieces' concatenated bytes to document-relative spans."""
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
    return _spans(pieces, piece_indices, starts + shift, ends + shift)


def _spans(
    rows: _Rows, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build a span table with the document keys of the rows at `row_indices`."""
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.table(
        {name: rows[name].take(row_indices) for name in DOC_KEY_COLUMNS} | bounds
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, sorted by start; return first indices and sizes."""
    max_ends = np.maximum.accumulate(ends)
    is_first = starts > np.append(-1, max_ends)[:-1]
    return np.flatnonzero(is_first), max_ends[np.roll(is_first, -1)] - starts[is_first]


def _to_global_offsets(pieces: pa.Table) -> list[np.ndarray]:
    """Return starts and ends of corpus-ordered pieces, with a document index in the high bits."""
    doc_indices = np.cumsum(
        run_start_mask(*(pieces[name].to_numpy() for name in DOC_KEY_COLUMNS))
    )
    return [doc_indices << 32 | pieces[bound].to_numpy() for bound in ("start", "end")]


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each distinct piece's first occurrence in corpus order, and the duplicates' spans."""
    pieces = pieces.sort_by([(name, "ascending") for name in _SPAN_COLUMNS])
    # Duplicate rows of a document produce the same span more than once.
    pieces = pieces.filter(
        run_start_mask(*(pieces[name].to_numpy() for name in _SPAN_COLUMNS))
    )
    # Dictionary encoding assigns ids in order of first appearance.
    content_ids = (
        pieces["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = run_start_mask(np.maximum.accumulate(content_ids))
    duplicates = pieces.select(_SPAN_COLUMNS).filter(~is_first)
    first_indices, sizes = _merge_intervals(*_to_global_offsets(duplicates))
    starts = duplicates["start"].to_numpy()[first_indices]
    return pieces.filter(is_first), _spans(
        duplicates, first_indices, starts, starts + sizes
    )


def _to_record_batches(
    pieces: pa.Table, duplicate_spans: pa.Table
) -> list[pa.RecordBatch]:
    for field in list(pieces.schema)[len(_SPAN_COLUMNS) :]:
        duplicate_spans = duplicate_spans.append_column(
            field, pa.nulls(len(duplicate_spans), field.type)
        )
    return [*pieces.to_batches(), *duplicate_spans.to_batches()]


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove. Input pieces must be grouped by anchor."""
    pending: list[pa.Table] = []
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(_SPAN_COLUMNS)
        for sub_batch in split_batches(
            [batch.filter(batch["piece"].is_valid())], "piece", _BYTES_PER_SORT
        ):
            pieces, duplicate_spans = _deduplicate_pieces(
                pa.concat_tables([*pending, pa.table(sub_batch)])
            )
            is_last_anchor = pc.field("anchor") == sub_batch["anchor"][-1]
            pending = [pieces.filter(is_last_anchor)]
            yield from duplicate_spans.to_batches()
            yield from _find_duplicate_windows(pieces.filter(~is_last_anchor), length)
    for pieces in pending:
        yield from _find_duplicate_windows(pieces, length)


def _find_duplicate_windows(pieces: pa.Table, length: int) -> list[pa.RecordBatch]:
    """Suffix-sort distinct, corpus-ordered pieces and return the spans of duplicate windows."""
    _, buckets, sizes = np.unique(
        pieces["anchor"], return_inverse=True, return_counts=True
    )
    is_candidate = (sizes[buckets] > 1) | np.asarray(pieces["periodic"], bool)
    if not is_candidate.any():
        return []
    pieces = pieces.filter(is_candidate)
    data, offsets = flatten_bytes(pieces["piece"].combine_chunks())
    starts = _window_starts(offsets, length)[_distinct_window_mask(pieces, length)]
    duplicate_starts = find_later_occurrences(data, starts, length)
    is_run_start = run_start_mask(duplicate_starts - np.arange(len(duplicate_starts)))
    return _to_document_spans(
        pieces,
        offsets,
        duplicate_starts[is_run_start],
        duplicate_starts[np.roll(is_run_start, -1)] + length,
    ).to_batches()


def _distinct_window_mask(pieces: pa.Table, length: int) -> np.ndarray:
    """Return a mask that excludes windows already produced by a duplicate row of their document."""
    starts, ends = _to_global_offsets(pieces)
    return run_start_mask(
        np.maximum.accumulate(concat_ranges(starts, ends - starts - length + 1))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_PER_SCAN):
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), span_counts)
        bounds = batch["spans"].flatten().flatten()
        starts, ends = (
            np.sort(row_indices << 32 | bound.to_numpy()) for bound in bounds
        )
        first_indices, sizes = _merge_intervals(starts, ends)
        row_indices, starts = np.divmod(starts[first_indices], 2**32)
        spans = _spans(batch, row_indices, starts, starts + sizes).select(
            ["start", "end"]
        )

        data, offsets = flatten_bytes(batch["text"])
        split_points = (offsets[row_indices] + [starts, starts + sizes]).T.ravel()
        segment_lengths = np.diff(split_points, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        output_lengths = np.diff(offsets) - np.bincount(
            row_indices, sizes, len(batch)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(
                    np.bincount(row_indices, minlength=len(batch)),
                    _to_struct_array(spans),
                ),
                "kept": _slice_bytes(
                    data[keep_mask],
                    lengths_to_offsets(output_lengths)[:-1],
                    output_lengths,
                ),
            }
        )


def _to_struct_array(table: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [c.combine_chunks() for c in table.columns], table.column_names
    )
