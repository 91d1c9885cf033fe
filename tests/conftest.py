"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from eventimpact.session import session_settings
from tests.awkward import generate_edge_case_tables, generate_skewed_tables
from tests.made_up import frame, write_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run many short jobs, for which the JVM's optimising JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a daylight-saving time zone, to verify that results do not depend on that setting."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        with session_settings(
            session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            session.conf.set(
                "spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))
            )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables (about 15,000 traffic reports)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with many ties, nulls and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic event tables skewed enough to exercise the code paths for high-volume days."""
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_skewed_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty data tables along with the city and type lookup tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def traffic_of(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a traffic DataFrame from rows built with ``made_up.traffic``."""
    return partial(frame, spark, "traffic_events")


@pytest.fixture
def weather_of(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a weather DataFrame from rows built with ``made_up.rain``."""
    return partial(frame, spark, "weather_events")
