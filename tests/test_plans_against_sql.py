"""Every plan expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_records, run_sql
from zonecover.plans import catalog, sql

STATEMENTS = sql.load_plan_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""

    def run_plan(name, tables_dir):
        return collect_records(catalog()[name](spark, str(tables_dir)))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_plan, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    assert expected
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", catalog())
def test_plan_runs_on_empty_tables(results, empty_tables, name, tables):
    expected = run_sql(empty_tables, STATEMENTS[name]) if name in STATEMENTS else []
    assert_same_rows(results[name, tables].result(), expected)
