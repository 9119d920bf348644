"""Verify that every job with a reference SQL statement returns the same result as that statement.

Each job runs against the sample ledger, an empty ledger, and the edge-case (`tangled`) ledger.
The edge-case run uses the query plans intended for large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdback.catalog import BATCH_JOBS, STEPS
from holdback.statements import load_statement, list_statement_names
from tests.compare import SLOW_OPERATORS, assert_matches_sql, explain_plan


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_as_if_large, sample, tangled, empty):
    """Run the selected test cases concurrently, since a single small job leaves most cores idle."""
    ledger_setups = {
        "sample": (spark, sample),
        "empty": (spark, empty),
        "tangled": (spark_as_if_large, tangled),
    }

    def compare_job_to_sql(name: str, ledger: str) -> int:
        session, location = ledger_setups[ledger]
        result_df = BATCH_JOBS[name](session, location)
        assert not SLOW_OPERATORS.search(explain_plan(result_df))
        return assert_matches_sql(result_df, location, load_statement(name))

    case_params = (
        item.callspec.params for item in request.session.items if item.obj is test_job
    )
    cases = [(params["name"], params["ledger"]) for params in case_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_job_to_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("ledger", ["sample", "empty", "tangled"])
@pytest.mark.parametrize("name", sorted(BATCH_JOBS.keys() & list_statement_names()))
def test_job(comparisons, name, ledger):
    row_count = comparisons[name, ledger].result()
    assert row_count > 0 or ledger == "empty"


@pytest.mark.parametrize("name", sorted(STEPS.keys() & list_statement_names()))
def test_step(spark, tangled, name):
    assert (
        assert_matches_sql(STEPS[name](spark, tangled), tangled, load_statement(name))
        > 0
    )
