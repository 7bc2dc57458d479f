"""Test that each query with a SQL definition returns the same rows as that SQL, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from gridtide.queries.catalog import all_queries, sql_definition
from tests.comparison import assert_same_rows, connect

QUERIES = {name: query for name, query in all_queries().items() if sql_definition(name)}


@pytest.fixture(scope="module")
def folders(request, awkward_tables):
    paths = {"awkward": awkward_tables}
    with suppress(pytest.skip.Exception):
        paths["sample"] = request.getfixturevalue("sample_tables")
    return paths


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since Spark query planning dominates runtime on small tables."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
            if case["tables"] in folders
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(request, results, name, tables):
    expected = (
        connect(request.getfixturevalue(f"{tables}_tables"))
        .sql(sql_definition(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
