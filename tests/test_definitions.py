"""Tests that every job with an exact result matches its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtally.plans.definitions import load_sql_definition, has_sql_definition
from roadtally.plans.registry import JOBS
from tests.compare import assert_same_rows, run_sql

EXACT_JOBS = [name for name in JOBS if has_sql_definition(name)]
ESTIMATED_JOBS = [name for name in JOBS if not has_sql_definition(name)]


@pytest.fixture(scope="module", params=["awkward_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently as each uses one core on small data."""

    def run_job(job):
        return JOBS[job](spark.newSession(), data_dir).toArrow()

    tests = (test for test in request.session.items if "running" in test.fixturenames)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_sql_definition(running, data_dir, job):
    expected = run_sql(data_dir, load_sql_definition(job))
    assert expected.num_rows > 0, "an empty result would prove nothing"
    assert_same_rows(running[job].result(), expected)


@pytest.mark.parametrize("job", ESTIMATED_JOBS)
def test_job_without_sql_definition_returns_rows(running, job):
    assert running[job].result().num_rows > 0


@pytest.mark.parametrize(
    "job", ["raw_to_gold_update", "stream_silver_counts", "stream_station_status"]
)
def test_job_rerun_is_idempotent(spark, awkward_data, tmp_path, job):
    JOBS[job](spark, awkward_data, target=str(tmp_path))
    rerun_df = JOBS[job](spark, awkward_data, target=str(tmp_path))
    assert_same_rows(rerun_df, run_sql(awkward_data, load_sql_definition(job)))


@pytest.mark.parametrize("job", ["mainline_flow_balance", "stream_reporting_sessions"])
def test_result_survives_executor_loss(spark, awkward_data, job):
    result_df = JOBS[job](spark, awkward_data)
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for persisted_rdd in java_context.getPersistentRDDs().values():
        persisted_rdd.unpersist(True)
    assert not spark.streams.active
    assert_same_rows(result_df, run_sql(awkward_data, load_sql_definition(job)))
