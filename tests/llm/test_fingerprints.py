import hashlib
import random
import re
import statistics
import struct

import xxhash
from pyspark.sql.functions import array_repeat, concat_ws, lit

from needledrop.llm.fingerprints import (
    LANES,
    combine,
    compare_revisions,
    delete,
    fingerprint,
    fingerprint_documents,
    add_paragraphs,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

PAIR_SCHEMA = "first string, second string"


def reference_fingerprint(text: str | None) -> str:
    lines = re.findall("[^\r\n]+", text or "")
    digests = [hashlib.sha256(line.encode()).digest() for line in lines]
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(LANES)
    ]
    lane_hashes = [
        [xxhash.xxh64_digest(digest, seed)[:2] for digest in digests] for seed in seeds
    ]
    sums = [
        sum(int.from_bytes(value, signed=True) for value in lane)
        for lane in lane_hashes
    ]
    return "".join(f"{total % 2**32:08x}" for total in sums)


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, "a\r\nb\n\na", random_prose(random.Random(0), 30_000)]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    docs = with_conflicting_columns(documents(spark, rows), "x", "y", "fingerprint")
    actual = fingerprint_documents(docs).select("doc_id", to_hex("fingerprint"))
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert "Python" not in get_executed_plan(actual)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    rows = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\nb", "a\nb\nb"),
        ("", "a\n" * 2**16),
        (None, ""),
    ]
    comparisons = frame(spark, rows, PAIR_SCHEMA).select(
        fingerprint("first") == fingerprint("second")
    )
    assert [row[0] for row in comparisons.collect()] == [True, False, False, True]


def test_incremental_updates_match_full_recomputation(spark):
    rng = random.Random(1)
    pairs = frame(
        spark,
        [(random_prose(rng, 300), random_prose(rng, 99)), ("a", None)],
        PAIR_SCHEMA,
    )
    combined = fingerprint(concat_ws("\n", "second", "first"))
    first = fingerprint("first")
    max_int_fingerprint = array_repeat(lit(2**31 - 1), LANES)
    checks = pairs.select(
        add_paragraphs(first, "second") == combined,
        delete(combined, "second") == first,
        combine(first, fingerprint("second")) == combined,
        delete(add_paragraphs(max_int_fingerprint, "first"), "first")
        == max_int_fingerprint,
    )
    assert all(map(all, checks.collect()))


def test_revision_fingerprint_matches_edited_text(spark):
    texts = [None, "", "a\nb\nc", "a\nB\nc\nd", "c\nb\na", "a\na"]
    rows = [(before, after, before) for before in texts for after in texts]
    revisions = frame(spark, rows, "text string, edited_text string, other_text string")
    compared = compare_revisions(revisions).withColumn(
        "hex", to_hex("edited_fingerprint")
    )
    for row in compared.collect():
        assert row.hex == reference_fingerprint(row.edited_text) and row.near_other == 1
        assert (row.near_edited == 1) == (row.hex == reference_fingerprint(row.text))


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    def make_text(start: int) -> str:
        return "\n".join(map(str, range(start, start + 30)))

    starts = range(0, 4000, 99)
    rows = [
        (shift, make_text(n), make_text(n + shift))
        for shift in (0, 10, 30)
        for n in starts
    ]
    pairs = frame(
        spark, [*rows, (0, None, ""), (30, "", "a")], f"shift int, {PAIR_SCHEMA}"
    )
    scores = pairs.select(
        "shift", tanimoto_similarity(fingerprint("first"), fingerprint("second"))
    ).collect()
    identical, overlapping, disjoint = (
        [value for s, value in scores if s == shift] for shift in (0, 10, 30)
    )
    assert set(identical) == {1.0} and min(disjoint) == 0
    assert (
        abs(statistics.mean(overlapping) - 0.5) < 0.05
        and statistics.mean(disjoint) < 0.06
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
