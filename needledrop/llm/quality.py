"""Document quality classification using a Bradley-Terry model and a corpus quantile threshold.

A document's strength is a linear function of its text features, and one document is preferred
to another with probability sigmoid(strength - other strength).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from needledrop.llm.corpus import bounded_sample, sample_labels, text_or_empty
from needledrop.llm.logistic import fit_logistic, sigmoid
from needledrop.llm.text_features import extract_text_features
from needledrop.plans.workspace import materialize

# Strengths are binned on a fixed grid, so the histogram size is bounded for any corpus.
_CELLS_PER_UNIT, _MAX_STRENGTH = 64, 512


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model. `center` is the feature vector that has strength zero."""

    weights: np.ndarray
    center: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Compute the strength of the full text, treating null as empty."""

        @arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                ((_build_feature_matrix(texts) - self.center) * self.weights).sum(1)
            )

        return compute_strength(text_or_empty(text).cast("binary"))


@dataclass(frozen=True)
class Quantiles:
    """Ascending strength thresholds (`cuts`) and the corpus fraction below each (`shares`)."""

    cuts: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, scored_docs: DataFrame) -> "Quantiles":
        """Build quantiles from a `strength` histogram of all rows. Thresholds never split ties."""
        clamped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
        histogram = (
            scored_docs.groupBy(floor(clamped * _CELLS_PER_UNIT)).count().collect()
        )
        bins, counts = np.array(sorted(histogram) or [(0, 1)]).T
        bin_edges = np.concatenate(
            [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
        )
        return cls(
            bin_edges / _CELLS_PER_UNIT, np.append(0, counts.cumsum() / counts.sum())
        )

    def at(self, quantile: float) -> float:
        """Return the threshold whose cumulative fraction is closest to `quantile`."""
        return float(self.cuts[np.abs(self.shares - quantile).argmin()])

    def share_for(self, strengths: np.ndarray, is_positive: np.ndarray) -> float:
        """Return the maximum-likelihood fraction to reject, or 0 if there are no negative labels."""
        if is_positive.all():
            return 0.0
        low, high = self.cuts[[0, -1]]
        while high - low > 0.1 / _CELLS_PER_UNIT:
            middle = (low + high) / 2
            threshold_too_low = sigmoid(strengths - middle).sum() > is_positive.sum()
            low, high = (middle, high) if threshold_too_low else (low, middle)
        return float(self.shares[np.abs(self.cuts - low).argmin()])


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `strength` and a `score` relative to the quality threshold for each row.

    The ranker is trained on pairs drawn from at most `max_labelled` rows of `labels` (`doc_id`,
    `quality`). The threshold is the `reject_share` quantile of all strengths and defaults to the
    quantile that best fits the labels. The score is the probability of being preferred to a
    document at the threshold, so documents scoring 0.5 or more pass.

    Only the text is scored, without truncation; null is treated as empty. Identical texts get the
    same score, and null ids and duplicate rows are preserved. Null labels and other columns are
    ignored. Without labels every row scores 0.5. Empty input gives empty output.
    """
    sample = materialize(sample_labels(labels, "quality", max_labelled))
    ranker = fit_ranker(docs, sample_preference_pairs(sample))
    scored_docs = materialize(
        docs.select("doc_id", ranker.strength().alias("strength"))
    )
    quantiles = Quantiles.of(scored_docs)
    if reject_share is None:
        labelled = scored_docs.join(broadcast(sample), "doc_id").groupBy(
            "doc_id", "label"
        )
        labelled = (
            labelled.agg(F.max("strength").alias("strength"))
            .toArrow()
            .sort_by("doc_id")
        )
        reject_share = quantiles.share_for(
            labelled["strength"].to_numpy(), np.asarray(labelled["label"])
        )
    neg_logit = quantiles.at(reject_share) - col("strength")
    return scored_docs.withColumn("score", 1 / (1 + exp(neg_logit)))


def sample_preference_pairs(
    sample: DataFrame, pairs_per_label: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly pair positives (`winner_id`) with negatives (`loser_id`) from bounded `sample_labels` output."""
    labelled = sample.toArrow().sort_by("doc_id")
    ids = labelled["doc_id"].to_numpy()
    is_positive = np.asarray(labelled["label"], bool)
    num_pairs = (
        pairs_per_label * len(ids) if is_positive.any() and not is_positive.all() else 0
    )
    rng = np.random.default_rng(seed)
    id_pools = {"winner_id": ids[is_positive], "loser_id": ids[~is_positive]}
    pairs = {
        name: rng.permutation(np.resize(pool, num_pairs))
        for name, pool in id_pools.items()
    }
    return sample.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 100_000, penalty: float = 1.0
) -> Ranker:
    """Fit a ranker by logistic regression on the feature differences of at most `max_pairs` pairs.

    `pairs` has `winner_id` and `loser_id` columns. Pairs that reference a missing document are
    ignored. If no valid pairs remain, all documents get strength zero.
    """
    pairs = materialize(
        bounded_sample(pairs.select("winner_id", "loser_id").dropna(), max_pairs)
    )
    referenced_ids = pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    doc_features = (
        docs.join(broadcast(referenced_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(extract_features(text_or_empty().cast("binary"))).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = doc_features["doc_id"].to_numpy()
    id_pairs = np.array(pairs.toArrow().columns)
    id_pairs = id_pairs[:, np.isin(id_pairs, ids).all(0)]
    if not id_pairs.size:
        return Ranker(0 * extract_text_features(b""), extract_text_features(b""))

    features = np.stack(doc_features["features"].to_numpy())
    winners, losers = np.searchsorted(ids, id_pairs[:, np.lexsort(id_pairs)])
    scale = features.std(0) + 0.01
    weights = fit_logistic((features[winners] - features[losers]) / scale, penalty)
    return Ranker(weights / scale, features.mean(0))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts])
