import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from candlemill.operators.skew import ROWS_PER_KEY_SETTING
from candlemill.runtime import create_session_builder, session_setting
from tests.awkward_market import make_edge_case_tables, write_market_data

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        create_session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_market_data(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="class")
def small_shares(spark) -> Iterator[None]:
    """Lower the hot-key threshold to 25 rows so that small inputs exercise skew handling."""
    with session_setting(spark, ROWS_PER_KEY_SETTING, "25"):
        yield


@pytest.fixture(scope="class", params=["sample", "awkward"])
def market(request, spark) -> Iterator[str]:
    """Yield a directory of input tables. The edge-case dataset also runs with a low hot-key
    threshold and a session time zone that observes daylight saving time.
    """
    if request.param == "sample":
        yield request.getfixturevalue("data_dir")
        return
    request.getfixturevalue("small_shares")
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        yield request.getfixturevalue("awkward_dir")
