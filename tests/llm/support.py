"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, read_table_rows

SYLLABLES = "ba ne ri to lu mé ka so vi da ön pe gu ha".split()
EDGE_CASE_TEXTS = [None, "", " ", "\n\t ", "x", "Ünï 😀 \u00a0字\u2028", "a\x00b"]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return (
        "".join(map(str.__add__, words(rng, num_words), separators)).rstrip(",. \n")
        + "."
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def held_out_confusion_counts(
    predictions: DataFrame, data_dir: str, label_column: str
) -> Counter:
    """Count each (label, predicted) pair among the labelled held-out documents."""
    labels = {
        row["doc_id"]: row[label_column] for row in read_table_rows(data_dir, "labels")
    }
    rows = predictions.filter("held_out").collect()
    return Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
