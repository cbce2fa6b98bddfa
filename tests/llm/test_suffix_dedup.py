import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from needledrop.llm import queries
from needledrop.llm.anchors import find_anchor_runs
from needledrop.llm.batches import lengths_to_offsets
from needledrop.llm.suffix_dedup import remove_duplicate_substrings
from needledrop.llm.suffix_sort import find_later_occurrences, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, configured, get_data_dir, read_table_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"abaabaab", b"\xff" * 9])
).map(b"".join)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple]:
    """Deduplicate texts in corpus order and return (size, removed spans, kept bytes) for each."""
    seen, results = set(), []
    for data in [(text or "").encode() for text in texts]:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def outcome(deduped_df) -> Counter:
    rows = deduped_df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def expected(rows: list[tuple], length: int) -> Counter:
    results = brute_force_dedup([text for _, text in rows], length)
    return Counter((doc_id, *result) for (doc_id, _), result in zip(rows, results))


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = random_prose(rng, 60)
    line = random_prose(rng, 9)
    texts = [random_prose(rng, rng.randint(5, 90)) for _ in range(40)]
    texts += [
        random_prose(rng, 20) + shared + random_prose(rng, 20)
        for shared in [passage, line] * 30
    ]
    texts += [texts[3]] * 20 + [text[:150] + "!" + text[151:] for text in texts[:10]]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 70,
        "é" * 40_000,
        passage[:99],
        *EDGE_CASE_TEXTS,
    ]
    texts += [random_prose(rng, 12_000) * 2, passage[:60], passage[60:120]]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(8, 30))
def test_suffixes_are_sorted_up_to_given_depth(text, depth):
    suffixes = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(8, 30))
def test_later_occurrences_match_brute_force(text, length):
    starts = np.arange(max(len(text) - length + 1, 0))
    occurrences = find_later_occurrences(np.frombuffer(text, np.uint8), starts, length)
    assert list(occurrences) == [
        pos for pos in starts if text.find(text[pos : pos + length]) < pos
    ]


@settings(deadline=None, database=None)
@given(st.lists(repetitive_bytes, max_size=5), st.integers(8, 60))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    runs = find_anchor_runs(
        data, lengths_to_offsets([len(text) for text in texts]), length
    )
    covered, anchor_by_window = [], {}
    for anchor, doc_index, run_start, count, _ in zip(*runs):
        for start in range(run_start, run_start + count):
            covered.append((doc_index, start))
            assert (
                anchor_by_window.setdefault(
                    texts[doc_index][start : start + length], anchor
                )
                == anchor
            )
    assert covered == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


@pytest.mark.parametrize(("length", "max_bucket"), [(100, 4096), (100, 3), (20, 4096)])
def test_substring_dedup_matches_brute_force(spark, length, max_bucket):
    rows = build_corpus()
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "anchor", "id_order", "kept"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert outcome(
            remove_duplicate_substrings(docs, length, max_bucket)
        ) == expected(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rng = random.Random(2)
    long_text = random_prose(rng, 15_000)
    short_text = random_prose(rng, 50)
    rows = [
        (1, short_text),
        (2, long_text),
        (3, random_prose(rng, 700)),
        (None, short_text + " more"),
    ]
    docs = documents(spark, [rows[1], *rows, rows[1]], partitions=1)
    expected_duplicate = expected([rows[1]], 100)
    assert (
        outcome(remove_duplicate_substrings(docs))
        == expected(rows, 100) + expected_duplicate + expected_duplicate
    )


def test_texts_with_same_id_keep_one_copy_of_shared_passage(spark):
    passage = random_prose(random.Random(3), 50)
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(1, passage + "a"), (1, passage + "b")])
    )
    assert sorted(len(row.kept) for row in deduped_df.collect()) == [
        1,
        len(passage.encode()) + 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_repeated_passages_query_returns_sha256_digests(spark):
    data_dir = get_data_dir("sf0.001")
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected(rows, 100)
    )
