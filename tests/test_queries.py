"""Tests that queries match their reference SQL and return no rows for empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from needledrop.queries.registry import named_queries
from needledrop.queries.statements import expected_sql, list_queries_with_sql
from tests import awkward
from tests.support import assert_matches_sql, get_data_dir

TIME_DEPENDENT_QUERIES = {"live_recommender", "player_to_recommendation"}
CASES = [
    (name, dataset)
    for name in list_queries_with_sql()
    for dataset in ("typical", "awkward")
]
CASES += [(name, "empty") for name in named_queries()]


@pytest.fixture(scope="module")
def checks(
    request, spark, awkward_folder, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected test cases concurrently, since query planning dominates their runtime."""
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(empty_dir, empty=True)
    data_dirs = {
        "typical": get_data_dir("sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_dir,
    }

    def check_query(name: str, tables: str) -> None:
        result_df = named_queries()[name](spark, str(data_dirs[tables]))
        if tables == "empty":
            assert result_df.collect() == []
        else:
            deterministic_df = (
                result_df.drop("generated_at")
                if name in TIME_DEPENDENT_QUERIES
                else result_df
            )
            assert_matches_sql(deterministic_df, expected_sql(name), data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(check_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(request, checks, name, tables):
    checks[request.node.name].result()
