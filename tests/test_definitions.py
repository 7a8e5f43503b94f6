"""Tests that each query with a SQL definition matches it exactly on sample, edge-case and empty feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import fundlake
from fundlake.catalog import discover_queries
from fundlake.definitions import build_definition_sql
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if any(Path(fundlake.__file__).parent.glob(f"*/sql/{name}.sql"))
]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, wide_spark, folders):
    """Yield a future per selected test case. Queries run concurrently because they are mostly idle on small feeds."""

    def run_query(name: str, feeds: str) -> pa.Table:
        return QUERIES[name](
            wide_spark if feeds == "awkward" else spark, folders[feeds]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["feeds"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folders, name, feeds):
    expected = run_sql(folders[feeds], build_definition_sql(name))
    assert_same_rows(results[name, feeds].result(), expected)
    assert (
        len(expected) > 0 or feeds != "awkward"
    ), "the awkward feeds should give every query something to find"
