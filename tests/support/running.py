"""Helpers for running the jobs under test."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from deskclock.operators.skew import MIN_SPLIT_ROWS_SETTING

# Treat even small groups as hot keys, and disable automatic broadcast joins.
SMALL_CHUNK_CONF = {
    MIN_SPLIT_ROWS_SETTING: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
MAX_CONCURRENT_JOBS = 4


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Concurrently run the ``job`` of every selected test that uses the calling fixture.

    On tiny tables a single job leaves most cores idle. Each test gets its result or exception
    from its job's future.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}
