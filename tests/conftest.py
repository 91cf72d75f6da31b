import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import pytest

from platewise.cluster import session_builder
from platewise.config import JobConfig
from platewise.sources import filesystem
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")

# The tests run many small queries, which finish too quickly to benefit from the optimising JIT compiler.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("platewise-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides: dict):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that injects, and expects, a job failure before a JSON write to a matching path."""
    original_write_json = filesystem.write_json

    @contextmanager
    def inject_failure(pattern: str):
        def write_or_fail(spark, path, document):
            if re.search(pattern, path):
                raise InterruptedError("stopped on purpose")
            original_write_json(spark, path, document)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(filesystem, "write_json", write_or_fail)
            yield

    return inject_failure


@pytest.fixture
def losing_shuffles(spark):
    """Return a context manager that simulates executor loss by repeatedly dropping all shuffle output."""
    spark_env = spark._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()

    def has_stage_retry(job_id: int) -> bool:
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        return any(stage and stage.currentAttemptId for stage in stages)

    def has_new_stage_retry(prior_job_ids: set[int]) -> bool:
        return any(
            map(has_stage_retry, set(tracker.getJobIdsForGroup()) - prior_job_ids)
        )

    def drop_shuffle_output_until(stop_event: Event, prior_job_ids: set[int]):
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            # Drop output frequently until a stage is retried, then back off so that slow machines can still finish.
            if has_new_stage_retry(prior_job_ids):
                interval_seconds *= 1.25

    @contextmanager
    def simulate_shuffle_loss():
        stop_event = Event()
        prior_job_ids = set(tracker.getJobIdsForGroup())
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(drop_shuffle_output_until, stop_event, prior_job_ids)
            try:
                yield
            finally:
                stop_event.set()
            future.result()
        assert has_new_stage_retry(prior_job_ids), "no task met a loss"

    return simulate_shuffle_loss


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_dir) -> str:
    """Return the path to a 16-season sample dataset, large enough to train the models."""
    return str(tables_dir / "sf0.01")


@pytest.fixture(scope="session")
def league() -> dict[str, list[dict]]:
    return made_up.league()


@pytest.fixture(scope="session")
def league_dir(league, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("league")
    for name, rows in league.items():
        made_up.write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session", params=["league_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run jobs concurrently and return a future per job. On small tables, each job mostly uses a single core."""

    def run_jobs(jobs, source) -> dict:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                job: pool.submit(lambda job: job(spark, source).toArrow(), job)
                for job in jobs
            }

    return run_jobs


@pytest.fixture
def config(league_dir, tmp_path) -> JobConfig:
    """Return a job configuration for the synthetic league, with a per-test output directory."""
    return JobConfig(data_dir=league_dir, output_dir=str(tmp_path / "out"))
