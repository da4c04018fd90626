import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.session import build_session
from tests.support.odd_data import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def application(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, which the JVM's optimising compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def new_session(application) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for sessions with isolated temp views and configuration."""

    def create_session(settings: dict[str, str]) -> SparkSession:
        session = application.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def spark(new_session) -> SparkSession:
    return new_session({})


@pytest.fixture
def sliced(new_session) -> SparkSession:
    """Return a session that slices even small series, simulating a skewed probe on a cluster."""
    return new_session({SLICE_ROWS_SETTING: "7"})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
