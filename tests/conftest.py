import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from orelens.operators.skew import MAX_GROUP_ROWS_SETTING
from orelens.session import build_session, temporary_settings
from orelens.sources.store import Store
from tests.plant import generate_edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes accidental conversions of the plant's naive timestamps.
        "spark.sql.session.timeZone": "America/Denver",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        # Spark retains recent query plans and stages in memory even when the web UI is disabled.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "10",
        "spark.ui.retainedStages": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(temporary_settings(spark, options))


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths on small inputs: group splitting and non-broadcast joins."""
    configure(
        {MAX_GROUP_ROWS_SETTING: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_plant(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_plant(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_plant(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})
