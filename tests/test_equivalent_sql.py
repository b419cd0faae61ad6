"""Check that every dataset job with a SQL equivalent matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinetally.equivalent_sql import get_job_sql
from cinetally.registry import dataset_jobs
from cinetally.session import configured
from tests.support import LARGE_DATA_CONF, UTC_CONF, assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in dataset_jobs().items() if get_job_sql(job)}
# Jobs that switch execution strategy when a key is hot or a lookup table is too large to broadcast.
SIZE_ADAPTIVE_JOBS = [
    "backfill_daily_views",
    "co_viewed_movies",
    "daily_movie_chart",
    "event_transitions",
    "ingest_lag_report",
    "movie_completion_funnel",
    "pause_resume_gaps",
    "peak_concurrent_playbacks",
    "repeated_uploads",
    "stream_rating_alerts",
    "upsert_event_history",
    "user_event_bursts",
    "viewing_sessions",
]
# Scenario name -> (dataset fixture, Spark conf, job names).
SCENARIOS = {
    "awkward": ("odd_data", {}, JOBS_WITH_SQL),
    "awkward_as_if_large": ("odd_data", LARGE_DATA_CONF, SIZE_ADAPTIVE_JOBS),
    "recorded": ("recorded_data", UTC_CONF, JOBS_WITH_SQL),
}
CASES = [
    (name, scenario)
    for scenario, (*_, job_names) in SCENARIOS.items()
    for name in job_names
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently in separate sessions, as one case is too small to use all cores."""

    def compare_with_sql(job, data_dir, conf):
        session = spark.newSession()
        with configured(session, conf):
            assert_matches_sql(job(session, data_dir), get_job_sql(job), data_dir)

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, scenario in selected:
        dataset, conf, _ = SCENARIOS[scenario]
        futures[name, scenario] = pool.submit(
            compare_with_sql,
            JOBS_WITH_SQL[name],
            request.getfixturevalue(dataset),
            conf,
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_equivalent_sql(comparisons, case):
    comparisons[case].result()
