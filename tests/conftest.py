import os
from pathlib import Path

import pytest

from millrace.session import create_session
from tests import odd_tables


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose jobs that convert timestamp_ntz values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("millrace tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a dataset large enough for sketch results to become approximate."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("odd"), rows_per_table=400
    )


@pytest.fixture(scope="session")
def learnable_dir(odd_dir) -> str:
    """Return the directory of the dataset on which models must meet their accuracy thresholds."""
    return odd_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("empty"), rows_per_table=0
    )
