"""Check that every query with a SQL spec returns the same results as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, shared_tables_dir, sql_views
from vulnsift.queries.index import QUERIES
from vulnsift.queries.specs import has_spec, render_spec


@pytest.fixture(scope="module")
def folders(odd_dir) -> dict[str, str]:
    return {"shared": shared_tables_dir("sf0.01"), "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""

    def run_query(name: str, tables: str) -> tuple[list, list]:
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_spec(name)])
def test_query_matches_sql_spec(results, folders, name, tables):
    expected = sql_views(folders[tables]).sql(render_spec(name))
    columns, rows = results[name, tables].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("other", [[(1, None)], [(1, "")] * 2, []])
def test_row_comparison_detects_nulls_duplicates_and_missing_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, "")], other)
