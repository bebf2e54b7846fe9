"""Tests that each job with a reference SQL query matches it, including on edge-case and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtally.catalog import JOBS
from tests.support import REFERENCE_QUERIES, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Futures for the selected jobs, run concurrently because a single job leaves most cores idle."""

    def run_job(name: str, input_dir: str):
        df = JOBS[name](spark, input_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["rough_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(request, results, name, tables):
    actual, plan = results[name, tables].result()
    assert_same_rows(
        actual, run_sql(REFERENCE_QUERIES[name], request.getfixturevalue(tables))
    )
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
