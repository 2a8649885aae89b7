"""Check that every query with reference SQL matches it in column names, types and rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from crewscore.queries.index import QUERIES
from tests.support import assert_same_rows, run_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}


def compare(spark, folder: str, name: str) -> None:
    expected = run_sql(folder, REFERENCE_SQL[name])
    actual_df = QUERIES[name](spark, folder)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(actual_df, expected.to_pylist())


@pytest.fixture(scope="module")
def comparisons(spark, any_dir, request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    query_names = (
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, any_dir, name)
            for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
