import os
from pathlib import Path

import pytest

from latchwork import Store, build_session
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import write_tables

# On tiny tables, runtime is dominated by compiling plans, rendering plan descriptions and zeroing large memory pages.
SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_fleet(seed=1)


@pytest.fixture(scope="session")
def odd_folder(odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
