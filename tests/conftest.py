"""Shared fixtures for the Spark session, test data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from railwatch.plans.catalog import all_jobs
from railwatch.session import local_session
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_jobs(request, spark, empty_dir):
    """Run the jobs for a module's selected tests concurrently, since one small job leaves most cores idle."""
    jobs = all_jobs()

    def run_job(name, data_dir):
        result_df = jobs[name](spark.newSession(), data_dir)
        result_df.collect()
        return result_df

    # The first stream in a process initializes JVM-to-Python callbacks. That is not thread-safe, so run one up front.
    run_job("payment_stream_job", empty_dir)
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, name, folder):
    """Return the result of job ``name`` on the data fixture named by ``folder``. Both are test parameters."""
    return started_jobs[name, folder].result()
