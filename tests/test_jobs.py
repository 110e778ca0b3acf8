"""Check that every job with a reference SQL query matches its result exactly on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.results import assert_job_matches_its_sql, query_inputs, collect_rows
from tidemark.plans import JOBS
from tidemark.plans.expected import expected_sql

EXACT_JOBS = [name for name, job in JOBS.items() if expected_sql(job)]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons on four threads. Small jobs are mostly idle and must be safe to run concurrently."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job_name, fixture_name): pool.submit(
            assert_job_matches_its_sql,
            spark,
            JOBS[job_name],
            request.getfixturevalue(fixture_name),
        )
        for job_name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_job_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", ["daily_volume", "top_merchants", "latest_transactions", "run_history"]
)
def test_sorted_job_matches_sql_row_order(spark, awkward_tables, name):
    job = JOBS[name]
    assert collect_rows(job(spark, awkward_tables)) == collect_rows(
        query_inputs(awkward_tables, expected_sql(job))
    )
