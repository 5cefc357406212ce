"""Shared fixtures for the Spark session, sample datasets and job runs."""

import inspect
import logging
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from staylake import cli
from staylake.catalog import jobs
from staylake.session import build_session
from staylake.sources.filesystem import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import JobRun, with_low_size_thresholds, write_tables

# Thousands of tiny queries gain nothing from the optimising JIT compiler or a concurrent GC.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"

SAMPLE_FOLDERS = {"sample": "sf0.01", "large sample": "sf0.1"}


def pytest_collection_modifyitems(items):
    """Order job tests last, so their jobs execute in the background while other tests run."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staylake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Lets all sessions share compiled code and Python workers.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["default limits", "tiny limits"])
def any_size(request, spark):
    """Parametrize the session to exercise both the small-input and large-input code paths."""
    return with_low_size_thresholds(spark) if request.param == "tiny limits" else spark


class Datasets(dict):
    """Map dataset names to directories. Only the sample datasets require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / SAMPLE_FOLDERS[name])


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> Datasets:
    """Provide the raw table directories for the sample, edge-case and empty datasets."""
    return Datasets(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, datasets, tmp_path_factory):
    """Run the selected tests' jobs concurrently, since a single job leaves cores idle."""
    output_root = tmp_path_factory.mktemp("outputs")
    default_session = spark.newSession()
    low_threshold_session = with_low_size_thresholds(spark)

    def run_job(job: str, dataset: str) -> JobRun:
        session = low_threshold_session if dataset == "awkward" else default_session
        output_dir = output_root / dataset / job
        writes_output = "output_dir" in inspect.signature(jobs()[job]).parameters
        options = {"output_dir": str(output_dir)} if writes_output else {}
        result_df = jobs()[job](session, datasets[dataset], **options)
        return JobRun(
            job, datasets[dataset], output_dir, result_df.dtypes, result_df.toArrow()
        )

    job_tests = (item for item in request.session.items if "run" in item.fixturenames)
    required_runs = dict.fromkeys(test.callspec.params["run"] for test in job_tests)
    with ThreadPoolExecutor(8) as pool:
        yield {case: pool.submit(run_job, *case) for case in required_runs}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> JobRun:
    """Wait for and return the job run selected by ``parametrize_job_runs``."""
    return started_runs[request.param].result()


@pytest.fixture
def command_line(spark, monkeypatch):
    """Patch the CLI to use the test session, and reset the log level on teardown."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    yield
    logging.getLogger("staylake").setLevel(logging.NOTSET)


@pytest.fixture
def break_publishing(monkeypatch):
    """Return a helper that fails the final publish step of the next updates to a table path."""
    original_publish = Folder.publish

    def inject_failures(path: str, times: int = 1) -> None:
        failures = iter([True] * times)

        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if path in folder.uri() and next(failures, False):
                raise OSError("storage is down")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish", publish_or_fail)

    return inject_failures
