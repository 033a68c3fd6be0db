from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lesionlake.session import build_session

# The tests run many short queries, which are fastest with small memory pages and the JVM's C1 compiler.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    """Return a local session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session("local[*, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits `compute(**params)` to a thread pool for each selected case of a test.

    Planning a small query uses only one core, so this speeds up tests with many cases. The function returns
    futures keyed by test name.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, compute):
        cases = [item for item in request.session.items if item.function is test_func]
        return {
            case.name: pool.submit(compute, **case.callspec.params) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config values until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
