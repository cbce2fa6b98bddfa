import random
import zlib

import pytest

from needledrop.llm import queries
from needledrop.llm.corpus import bounded_sample
from needledrop.llm.quality import classify_quality, fit_ranker
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    held_out_confusion_counts,
    random_prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, get_data_dir, frame

LABEL_SCHEMA = "doc_id long, quality int"


def make_noisy_text(rng: random.Random, num_noisy_words: int) -> str:
    """Generate a 100-word text with some words deliberately corrupted."""
    return (
        random_prose(rng, 100 - num_noisy_words)
        + " "
        + "### ".join(words(rng, num_noisy_words))
    )


def test_ranker_learns_from_pairwise_preferences(spark):
    rng = random.Random(0)
    docs = documents(spark, [(n, make_noisy_text(rng, n % 4 * 30)) for n in range(200)])
    pairs = [(n, n + 1) for n in range(160) if n % 4 < 3] + [(None, 1), (999, 1)]
    ranker = fit_ranker(docs, frame(spark, pairs, "winner_id long, loser_id long"))
    held_out_df = docs.filter("doc_id >= 160").orderBy(ranker.strength().desc())
    assert [row.doc_id % 4 for row in held_out_df.collect()] == sorted(
        [0, 1, 2, 3] * 10
    )


def test_threshold_is_quantile_of_all_rows_and_edge_cases_are_scored(spark):
    rng = random.Random(1)
    rows = [(n, make_noisy_text(rng, n % 100)) for n in range(300)]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, random_prose(rng, 50_000)], 300),
        rows[0],
        (None, rows[0][1]),
    ]
    labels = [(n, int(n < 50)) for n in range(100)] + [(None, 1), (150, None), (0, 1)]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "strength", "label", "features"
    )
    scored_rows = classify_quality(
        docs, frame(spark, labels, LABEL_SCHEMA), reject_share=0.2
    ).collect()

    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert sum(row.score < 0.5 for row in scored_rows) == pytest.approx(
        0.2 * len(rows), abs=1
    )
    assert scores[None] == scores[0] and scores[300] == scores[301]


def test_handles_empty_labels_or_documents(spark):
    empty_labels_df = frame(spark, [], LABEL_SCHEMA)
    assert to_multiset(
        classify_quality(documents(spark, [(1, "a")]), empty_labels_df), "score"
    ) == to_multiset([(0.5,)])
    assert classify_quality(
        documents(spark, []), frame(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    ).isEmpty()


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_multiset(bounded_sample(spark.range(0, 5000, 1, n), 100)) for n in (1, 7)
    )
    assert first == second and first.total() == 100


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir)
    counts = held_out_confusion_counts(scored_df, data_dir, "quality")
    assert counts[0, 0] + counts[1, 1] >= 0.98 * counts.total()
    for row in scored_df.collect():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
