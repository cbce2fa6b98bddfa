import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from needledrop.llm import queries
from needledrop.llm.mixing import (
    cyclic_weights,
    compute_copy_counts,
    resample_documents,
)
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, get_data_dir, frame, read_table_rows

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = cyclic_weights([1, 2, 3])


def reference_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + index % 3 for index, name in enumerate(names)}, {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: remaining * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def corpus() -> list[tuple]:
    rng = random.Random(0)
    counts = {"hot": 900, "B": 150, "a": 300, "～": 40, "😀": 120, "tiny": 3, None: 90}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(name, "w\t" * int(rng.lognormvariate(3, 1))) for name in sources]
    rows += [
        ("hot", "w " * 20_000),
        ("a", None),
        ("a", " "),
        ("blank", ""),
        ("a", "w\u00a0w"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (None, "B", "w w")
    ] * 2


@pytest.fixture(scope="module")
def mixed(spark) -> list:
    docs = with_conflicting_columns(
        frame(spark, corpus(), SCHEMA), "size", "target", "copies", "cutoff"
    )
    return compute_copy_counts(docs.repartition(3), WEIGHTS).collect()


def test_targets_are_capped_and_excess_is_redistributed(mixed):
    sizes = Counter()
    for _, source, text in corpus():
        sizes[source] += len((text or "").encode().split())
    assert len(mixed) == len(corpus())
    assert {row.source: row.source_size for row in mixed} == dict(sizes)
    assert {row.source: row.target for row in mixed} == pytest.approx(
        reference_targets(sizes)
    )


def test_exponentially_tilted_rates_meet_targets(mixed):
    for source in {row.source for row in mixed}:
        rows = [row for row in mixed if row.source == source]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-99 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_round_rates_to_within_half_a_document_of_target(mixed):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in mixed
    )
    assert all(row.copies == 1 for row in mixed if not row.size)
    for source in {row.source for row in mixed}:
        rows = [row for row in mixed if row.source == source]
        max_size = max([row.size for row in rows if 0.01 < row.rate % 1], default=0)
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max_size / 2
        )


def test_resampling_is_independent_of_row_order_and_partitioning(spark, mixed):
    docs = with_conflicting_columns(
        frame(spark, corpus()[::-1], SCHEMA), "row", "col"
    ).repartition(5)
    resampled_df = resample_documents(docs, WEIGHTS)
    assert resampled_df.columns == docs.columns
    assert to_multiset(resampled_df, "doc_id") == to_multiset(
        (row.doc_id,) for row in mixed for _ in range(row.copies)
    )


def test_unweighted_source_gets_zero_copies_and_large_budget_is_capped(spark):
    def weight_only_source_a(sources):
        return sources.filter("source = 'a'").withColumn("weight", lit(1))

    docs = frame(spark, [(1, "a", "w w"), (2, "b", "w")], SCHEMA)
    copy_counts_df = compute_copy_counts(
        docs, weight_only_source_a, budget=10, max_copies=2
    )
    assert to_multiset(copy_counts_df, "doc_id", "target", "copies") == to_multiset(
        [(1, 4.0, 2), (2, 0.0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_copy_counts(frame(spark, [], SCHEMA), WEIGHTS).isEmpty()


def test_source_mix_query_meets_targets_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    sources = {
        row["doc_id"]: row["source"] for row in read_table_rows(data_dir, "documents")
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in queries.source_mix(spark, data_dir).collect():
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    assert dict(sampled_sizes) == pytest.approx(reference_targets(sizes), rel=0.01)
