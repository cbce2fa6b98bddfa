"""Tests for toxicity filtering. All insults here, obfuscated or not, are synthetic test data."""

import random

import pytest

from needledrop.llm import queries
from needledrop.llm.lexicon import Matcher
from needledrop.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    held_out_confusion_counts,
    random_prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, get_data_dir, frame

LABEL_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"slimetoad": 1.0, "grub*": 0.5, "mud brain": 0.8}, ["spotted slimetoad"]
)


def find_matched_terms(text: str) -> list[str]:
    _, matches = Matcher(LEXICON.weights, LEXICON.exceptions).search(text)
    return [term for match in matches for term in match.terms]


@pytest.mark.parametrize(
    "text",
    [
        "you SLIMETOAD!",
        "5l1m3704d",
        "s1imetoad",
        "$l!meto@d",
        "slimetoad$$$",
        "ѕlіmеtοаd",
        "ｓlime\u200bto\xadad",
        "slime\xadtoad",
    ],
)
def test_obfuscated_terms_are_normalized(text):
    assert find_matched_terms(text) == ["slimetoad"]


def test_matcher_handles_words_stems_phrases_and_exceptions():
    assert find_matched_terms("slimetoads unslimetoad scrub mud brains") == []
    assert find_matched_terms("grubby, Mud-Brain; grub") == [
        "grub*",
        "mud brain",
        "grub*",
    ]
    assert find_matched_terms("a sp0tted  slimetoad is no slimetoad") == ["slimetoad"]
    assert find_matched_terms("grub " * 50) == ["grub*"] * 50


def test_drops_documents_that_repeat_one_toxic_term(spark):
    docs = documents(
        spark, [(count, "slimetoad " * count) for count in (2, 3, 50, 5000)]
    )
    scores = [
        score for _, score in sorted(docs.select("doc_id", toxicity(LEXICON)).collect())
    ]
    assert scores == sorted(scores)
    assert drop_toxic(docs, LEXICON, 0.3).isEmpty()


def test_scores_increase_with_term_weight_and_decrease_with_length(spark):
    filler = random_prose(random.Random(0), 40_000)
    texts = ["slimetoad grub", "slimetoad a", "grub a", f"{filler} grub", filler]
    scored_df = documents(spark, enumerate(texts)).select("doc_id", toxicity(LEXICON))
    scores = [score for _, score in sorted(scored_df.collect())]
    assert (
        scores == sorted(set(scores), reverse=True) and 0 < scores[-1] < scores[0] < 1
    )


def test_keeps_clean_and_edge_case_rows_and_preserves_columns(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (9, "sl1metoad")]), "score"
    )
    assert to_multiset(drop_toxic(docs, LEXICON, 0.3)) == to_multiset(
        (*row, "extra", "extra") for row in clean_rows
    )


def test_learns_terms_and_exceptions_without_overcounting_duplicates(spark):
    rng = random.Random(1)

    def make_text(*injected_terms: str) -> str:
        tokens = [*words(rng, 60), *injected_terms]
        return " ".join(rng.sample(tokens, len(tokens)))

    toxic = [make_text("toad", "toad", "worm") for _ in range(40)] + [
        make_text("worm", "tulip")
    ] * 20
    clean = (
        [make_text("tree toad") for _ in range(10)]
        + [make_text() for _ in range(300)]
        + EDGE_CASE_TEXTS
    )
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(toxic + clean)), "label", "term"
    )
    lexicon = learn_lexicon(docs, frame(spark, labels, LABEL_SCHEMA))
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == {
        "toad",
        "worm",
    }
    assert "tree toad" in lexicon.exceptions
    assert to_multiset(drop_toxic(docs, lexicon, 0.3), "text") == to_multiset(
        (text,) for text in clean
    )


def test_exception_learning_uses_all_contexts_in_a_document(spark):
    def make_text(doc_id: int, phrase: str) -> str:
        first_sorted_contexts = " ".join(
            f"{letter}{'x' * doc_id} toad" for letter in "abc"
        )
        return f"{first_sorted_contexts} fine {phrase} z{'x' * doc_id}"

    toxic = [make_text(n, "wet toad") for n in range(40)]
    clean = [make_text(n, "tree toad") for n in range(40, 43)]
    clean += [f"wet toad {word}" for word in ("hops", "sits", "swims")] + ["fine"] * 400
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs = documents(spark, enumerate(toxic + clean))
    assert learn_lexicon(docs, frame(spark, labels, LABEL_SCHEMA)).exceptions == [
        "tree toad"
    ]


@pytest.mark.parametrize("rows", [[], [(1, "anything")], [(1, None), (2, "")]])
def test_insufficient_training_data_yields_empty_lexicon(spark, rows):
    docs = documents(spark, rows)
    lexicon = learn_lexicon(docs, frame(spark, [(1, 1), (2, 0)], LABEL_SCHEMA))
    assert not lexicon.weights and drop_toxic(docs, lexicon, 0.3).count() == len(rows)


def test_held_out_precision_and_recall(spark):
    data_dir = get_data_dir("sf0.1")
    counts = held_out_confusion_counts(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert counts[1, 1] >= 0.95 * (counts[1, 1] + counts[0, 1])
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0])
