"""Compare every exact query with its plain SQL reference on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from querytoll.catalog import all_queries
from querytoll.plain_sql import has_plain_sql, plain_sql
from querytoll.sources.schemas import TABLES
from tests.awkward import make_edge_case_tables
from tests.building import add_files
from tests.comparing import assert_matches_sql

EXACT_QUERIES = [name for name in all_queries() if has_plain_sql(name)]
# Exclude system_report_call because it returns a notification even when the tables are empty.
APPROXIMATE_QUERIES = [
    name for name in all_queries() if name not in (*EXACT_QUERIES, "system_report_call")
]


@pytest.fixture(scope="module")
def data_sets(spark, wide_spark, sample_dir, tmp_path_factory):
    return {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (
            wide_spark,
            add_files(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()),
        ),
        "empty": (
            spark,
            add_files(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())),
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, data_sets):
    """Run the selected comparisons four at a time, because one small query leaves most cores idle."""

    def compare(data_set, name):
        session, data_dir = data_sets[data_set]
        assert_matches_sql(
            all_queries()[name](session, data_dir), plain_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data_set"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_query_matches_plain_sql(comparisons, data_set, name):
    comparisons[data_set, name].result()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_for_empty_tables(data_sets, name):
    assert all_queries()[name](*data_sets["empty"]).collect() == []
