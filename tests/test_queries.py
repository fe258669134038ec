"""Run every catalog query against sample, edge-case and empty tables.

Queries with a reference SQL statement must match its result. The rest are only smoke-tested here;
their behaviour is covered in their own test modules.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake import sql
from fleetlake.catalog import all_queries
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory, sample_dir):
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected test case. Planning dominates small queries, so they run concurrently."""

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query(results, data_dirs, name, data):
    result = results.pop((name, data)).result()
    if sql.has_sql_statement(QUERIES[name]):
        assert_same_rows(
            result, run_sql(sql.read_sql_statement(QUERIES[name]), data_dirs[data])
        )
    elif data == "empty":
        assert result.num_rows == 0
    if data != "empty":
        assert result.num_rows > 0, "these tables should exercise the query"


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
