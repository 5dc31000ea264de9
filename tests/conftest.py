from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fiscalign import build_session
from fiscalign.cli import JOBS
from fiscalign.settings import SETTINGS_ENV_VAR
from tests.inputs import DECEMBER_SETTINGS, make_single_company_tables, write_tables

pytest.register_assert_rewrite("tests.support")

# Test inputs are tiny, so tune the JVM for startup time rather than throughput.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms2g",
    "-Xmn1g",
)


@pytest.fixture(scope="session", autouse=True)
def sample_settings():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(
            SETTINGS_ENV_VAR, str(Path(__file__).with_name("settings.toml"))
        )
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session that simulates large inputs by disabling auto-broadcast joins and shuffle partition coalescing.

    Its time zone observes daylight saving time, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def run(spark, tmp_path):
    """Run a job as of December 2018 on ``make_single_company_tables`` with optional overrides, writing to "out"."""

    def run_job(name: str, **overrides):
        source = write_tables(
            tmp_path / "tables",
            **make_single_company_tables(DECEMBER_SETTINGS.cutoff) | overrides,
        )
        job_kwargs = {"settings": DECEMBER_SETTINGS, "output": str(tmp_path / "out")}
        accepted_params = inspect.signature(JOBS[name]).parameters
        return JOBS[name](
            spark,
            source,
            **{
                key: value
                for key, value in job_kwargs.items()
                if key in accepted_params
            },
        )

    return run_job
