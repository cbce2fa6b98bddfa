"""Binary classifier for whether a user will play or like a track rather than skip or dislike it.

Features are target-encoded positive rates for the user, the track, and feature crosses such as
user and artist. A logistic regression learns the weight of each feature.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exp,
    expr,
    lit,
    log1p,
    posexplode,
    size,
    try_divide,
    xxhash64,
)

from needledrop.files import Location
from needledrop.functions.scoring import (
    NEGATIVE_ACTIONS,
    POSITIVE_ACTIONS,
    is_positive_action,
)
from needledrop.operators.joins import null_safe_join
from needledrop.operators.running import running_sum, with_running_values
from needledrop.plans.workspace import materialize, materialize_with_metric
from needledrop.recommend.evaluation import split_by_arrival

FEATURE_GROUPS = (
    ("user_id",),
    ("user_id", "artist_name"),
    ("user_id", "genre"),
    ("user_id", "track_id"),
    ("artist_name",),
    ("track_id",),
)
# Pseudo-count that smooths each group's positive rate toward the global rate.
_SMOOTHING = 4.0


def build_labeled_examples(interactions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Filter to the four known actions and add a binary `label` and the track's genre."""
    return (
        interactions.filter(
            col("action_type").isin(*POSITIVE_ACTIONS, *NEGATIVE_ACTIONS)
        )
        .withColumn("label", is_positive_action().cast("int"))
        .select("seq", "label", "user_id", "track_id", "artist_name")
        .join(tracks.select("track_id", "genre"), "track_id", "left")
    )


@dataclass(frozen=True)
class ActionModel:
    """Logistic regression over target-encoded features.

    `lifts` holds each group's log-odds relative to the global rate. `weights` holds one
    coefficient per entry in `FEATURE_GROUPS`.
    """

    lifts: DataFrame
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the weights on the latest examples, using rates computed from earlier ones.

        This avoids target leakage from rates that include an example's own label.
        """
        examples = materialize(examples)
        older, newer = split_by_arrival(examples)
        train_df, num_classes = materialize_with_metric(
            _with_features(newer, _compute_group_lifts(older)),
            size(collect_set("label")),
        )
        lifts = materialize(_compute_group_lifts(examples))
        if num_classes != 2:
            return cls(lifts, [1 / len(FEATURE_GROUPS)] * len(FEATURE_GROUPS), 0.0)
        regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        return cls(lifts, model.coefficients.toArray().tolist(), model.intercept)

    def score(self, examples: DataFrame) -> DataFrame:
        """Return (`seq`, `label`, `probability`). Unseen users and tracks contribute zero lift."""
        terms = [weight * col("features")[i] for i, weight in enumerate(self.weights)]
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        features_df = _with_features(examples, self.lifts)
        return features_df.select("seq", "label", probability.alias("probability"))

    def save(self, folder: str) -> None:
        """Save the model to a new directory that `load` can read."""
        self.lifts.write.parquet(f"{folder}/lifts")
        params = {"weights": self.weights, "intercept": self.intercept}
        Location(self.lifts.sparkSession, f"{folder}/regression.json").write_json(
            params
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        params = Location(spark, f"{folder}/regression.json").read_json()
        return cls(spark.read.parquet(f"{folder}/lifts"), **params)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the exact ROC AUC, or return None unless both classes are present."""
    counts = predictions.groupBy("probability").agg(
        F.sum("label").cast("double").alias("positives"),
        F.sum(1 - col("label")).cast("double").alias("negatives"),
    )
    ranked = with_running_values(
        materialize(counts), [], ["probability"], below=running_sum("negatives")
    )
    u_statistic = F.sum(col("positives") * (col("below") - col("negatives") / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum("positives") * F.sum("negatives"))
    ).first()[0]


def _explode_groups(examples: DataFrame) -> DataFrame:
    """Explode to one row per feature group, with its index (`kind`) and 64-bit hash (`group`)."""
    hashes = [xxhash64(lit(i), *keys) for i, keys in enumerate(FEATURE_GROUPS)]
    return examples.select(
        "seq", "label", posexplode(array(*hashes)).alias("kind", "group")
    )


def _compute_group_lifts(examples: DataFrame) -> DataFrame:
    global_rate = examples.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    positives = F.sum("label")
    negatives = F.sum(1 - col("label"))
    prior_positives = _SMOOTHING * global_rate
    prior_negatives = _SMOOTHING * (1 - global_rate)
    lift = log1p(positives / prior_positives) - log1p(negatives / prior_negatives)
    return _explode_groups(examples).groupBy("group").agg(lift.alias("lift"))


def _with_features(examples: DataFrame, lifts: DataFrame) -> DataFrame:
    group_indices = range(len(FEATURE_GROUPS))
    lift_exprs = [f"sum(if(kind = {i}, nvl(lift, 0), 0))" for i in group_indices]
    return (
        null_safe_join(_explode_groups(examples), lifts, ["group"], "left")
        .groupBy("seq", "label")
        .agg(array(*map(expr, lift_exprs)).alias("features"))
    )
