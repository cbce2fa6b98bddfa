"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labels."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from needledrop.llm.batches import split_batches
from needledrop.llm.corpus import sample_labels, text_or_empty
from needledrop.llm.lexicon import SUFFIX_WILDCARD, FoldingTable, Matcher
from needledrop.llm.logistic import fit_logistic, sigmoid
from needledrop.plans.workspace import materialize

# Smoothing added to the word count, so a single hit doesn't dominate a short text's score.
PIVOT_WORDS = 100
STEM_LETTERS = 5
# Assumed ratio of a toxic term's frequency in toxic documents to its frequency in clean ones.
_TOXIC_LIFT = 50
# Prior log-odds against a word being toxic.
_PRIOR = 9
# Prevents one long document or a group of duplicates from establishing a term on its own.
_CONTEXTS_PER_DOCUMENT = 3
_CONTEXTS_PER_EXCEPTION = 3
_BYTES_PER_COUNT = 2**23

_TERM_USAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "label": pa.bool_(),
        "words": pa.int64(),
        "terms": pa.list_(pa.string()),
        "hits": pa.int64(),
        "contexts": pa.list_(pa.list_(pa.string())),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and a logistic curve that maps hit density to a score."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    slope: float = 4.0
    intercept: float = -4.0


def toxicity(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Return a toxicity score from 0 to 1 based on the length-normalized weight of lexicon hits.

    Homoglyphs and digits are normalized first, hits inside an exception phrase are ignored, and a
    word that matches several terms takes the highest weight. Texts are never truncated; null and
    empty texts score the same as those without hits. Identical texts get identical scores.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        for texts in batches:
            densities = [
                _density(
                    sum(max(map(lexicon.weights.get, hit.terms)) for hit in hits),
                    word_count,
                )
                for word_count, hits in (
                    matcher.search(value.as_py()) for value in texts
                )
            ]
            yield pa.array(
                sigmoid(lexicon.slope * np.array(densities) + lexicon.intercept)
            )

    return score(text_or_empty(text))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns and duplicates."""
    return docs.where(toxicity(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn words, stems, exceptions and calibration from up to `max_labelled` `toxic` labels.

    Terms are counted by distinct context, so duplicates and shared passages count once. The
    logistic curve is fitted on leave-one-out counts, to match how unseen text is scored. Null
    labels and ids are ignored; if an id has several texts, the last in byte order is used. Unless
    there are both toxic and clean examples, the lexicon is empty and rejects nothing.
    """
    sample = broadcast(sample_labels(labels, "toxic", max_labelled))
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    toxic_rate = examples.agg(avg(col("label").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1) or not (
        terms := _select_candidate_terms(examples, toxic_rate, max_terms)
    ):
        return Lexicon({})

    matches = _match_terms(examples, terms, [])
    if exceptions := _find_exceptions(matches, max_terms):
        matches = _match_terms(examples, terms, exceptions)
    # Finding exceptions needs every context, so the per-document cap applies only to term counts.
    matches = matches.withColumn(
        "contexts", F.slice("contexts", 1, _CONTEXTS_PER_DOCUMENT)
    )
    matches = matches.withColumn("term", explode_outer("terms"))
    contexts = matches.select("term", "label", explode("contexts")).distinct()
    counts = materialize(_sum_by_label(contexts, "term", lit(1)))
    weights = counts.select(
        "term", _term_weight(col("toxic"), col("clean"), toxic_rate)
    )
    return Lexicon(
        dict(sorted(weights.collect())),
        exceptions,
        *_fit_logistic_curve(matches, counts, toxic_rate),
    )


def _density(weight: float, word_count: int) -> float:
    return math.sqrt(max(weight, 0) * PIVOT_WORDS / (word_count + PIVOT_WORDS))


def _log_likelihood_ratio(toxic: Column, clean: Column, toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a term being toxic versus neutral, given its counts."""
    normalizer = _TOXIC_LIFT * toxic_rate + 1 - toxic_rate
    return toxic * math.log(_TOXIC_LIFT) - (toxic + clean) * math.log(normalizer)


def _term_weight(toxic: Column, clean: Column, toxic_rate: float) -> Column:
    """Return the probability that a term is toxic times its smoothed toxic occurrence rate."""
    return (
        toxic
        / (toxic + clean + 1)
        / (1 + exp(_PRIOR - _log_likelihood_ratio(toxic, clean, toxic_rate)))
    )


def _sum_by_label(df: DataFrame, key: str, value: Column) -> DataFrame:
    is_toxic = col("label").cast("int")
    return df.groupBy(key).agg(
        F.sum(value * is_toxic).alias("toxic"),
        F.sum(value * (1 - is_toxic)).alias("clean"),
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, limit: int
) -> list[str]:
    """Return the words and stems with the highest log-likelihood ratio on raw counts."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = FoldingTable()
        for batch in split_batches(batches, "text", _BYTES_PER_COUNT):
            counts_by_label = defaultdict(Counter)
            for row in batch.to_pylist():
                counts_by_label[row["label"]].update(folding_table.words(row["text"]))
            for label, counter in counts_by_label.items():
                if counter:
                    columns = [
                        list(counter),
                        list(counter.values()),
                        [label] * len(counter),
                    ]
                    yield pa.record_batch(columns, ["word", "uses", "label"])

    stem = concat(left("word", lit(STEM_LETTERS)), lit(SUFFIX_WILDCARD))
    forms = array_compact(array("word", when(length("word") >= STEM_LETTERS, stem)))
    words = examples.mapInArrow(count_words, "word string, uses long, label boolean")
    counts = _sum_by_label(
        words.withColumn("term", explode(forms)), "term", col("uses")
    )
    llr = _log_likelihood_ratio(col("toxic"), col("clean"), toxic_rate)
    ranked_terms = counts.where((col("toxic") > 1) & (llr > 1)).orderBy(
        llr.desc(), "term"
    )
    return [row.term for row in ranked_terms.limit(limit).collect()]


def _match_terms(
    examples: DataFrame, terms: list[str], exceptions: list[str]
) -> DataFrame:
    """Return one row per example and matched term set, plus one per example with no terms."""

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms, exceptions)
        for batch in split_batches(batches, "text", _BYTES_PER_COUNT):
            matches = map(partial(_match_example_terms, matcher), batch.to_pylist())
            yield pa.RecordBatch.from_pylist(
                [row for rows in matches for row in rows], _TERM_USAGE_SCHEMA
            )

    return materialize(
        examples.mapInArrow(match_batches, from_arrow_schema(_TERM_USAGE_SCHEMA))
    )


def _match_example_terms(matcher: Matcher, example: dict) -> Iterator[dict]:
    word_count, hits = matcher.search(example["text"])
    contexts_by_terms = defaultdict(list, {(): []})
    for *context, terms in hits:
        contexts_by_terms[terms].append(tuple(context))
    for terms, contexts in contexts_by_terms.items():
        distinct = sorted(set(contexts))
        yield example | {
            "words": word_count,
            "terms": terms,
            "hits": len(contexts),
            "contexts": distinct,
        }


def _find_exceptions(matches: DataFrame, limit: int) -> list[str]:
    """Find bigrams containing a hit that recur in clean documents and never occur in toxic ones."""
    contexts = matches.select("label", explode("contexts").alias("context")).distinct()
    bigrams = array(F.slice("context", 1, 2), F.slice("context", 2, 2))
    phrases = contexts.withColumn("pair", explode(bigrams)).where(
        ~array_contains("pair", "")
    )
    counts = _sum_by_label(phrases, "pair", lit(1))
    clean_only = counts.where(
        (col("toxic") == 0) & (col("clean") >= _CONTEXTS_PER_EXCEPTION)
    )
    top_phrases = clean_only.orderBy(desc("clean"), "pair").limit(limit)
    return [" ".join(row.pair) for row in top_phrases.collect()]


def _fit_logistic_curve(
    matches: DataFrame, counts: DataFrame, toxic_rate: float
) -> list[float]:
    """Fit the slope and intercept of the logistic curve on leave-one-out term weights.

    The broadcast `counts` has one row per candidate term; one row per example is collected.
    """
    doc_context_count = F.sum(size("contexts")).over(
        Window.partitionBy("doc_id", "term")
    )
    is_toxic = col("label").cast("int")
    held_out_weight = _term_weight(
        greatest(col("toxic") - doc_context_count * is_toxic, lit(0)),
        greatest(col("clean") - doc_context_count * (1 - is_toxic), lit(0)),
        toxic_rate,
    )
    totals = (
        matches.join(broadcast(counts), "term", "left")
        .repartition("doc_id")
        .withColumn("weight", held_out_weight * col("hits"))
        .groupBy("doc_id", "label", "words", "terms")
        .agg(F.max("weight").cast("decimal(24, 9)").alias("weight"))
        .groupBy("doc_id", "label", "words")
        .agg(F.sum("weight").cast("double"))
    )
    signed_features = [
        (
            (_density(weight, word_count), 1)
            if label
            else (-_density(weight, word_count), -1)
        )
        for _, label, word_count, weight in sorted(totals.collect())
    ]
    return fit_logistic(np.array(signed_features), penalty=0.05).tolist()
