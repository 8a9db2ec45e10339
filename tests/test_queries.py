"""Compare queries with their plain SQL on sample and edge-case tables, and check them on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.catalog import all_queries
from airledger.plain_sql import has_plain_sql, load_plain_sql
from tests.support import to_multiset, connect_duckdb, query_multiset, write_inputs

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": small_dir,
        "awkward": awkward_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries. These small jobs mostly wait, so they run concurrently."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
def test_query_matches_plain_sql(results, folders, name, tables):
    result = results[name, tables].result()
    connection = connect_duckdb(folders[tables])
    assert result.column_names == connection.sql(load_plain_sql(name)).columns
    assert to_multiset(result) == query_multiset(connection, name)
    assert result.num_rows or tables == "sample"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
