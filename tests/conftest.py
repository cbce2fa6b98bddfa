from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from needledrop.operators import running
from needledrop.session import build_session
from needledrop.streaming.jobs import JobSettings
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("needledrop-tests", local_cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def slice_small_inputs_too() -> Iterator[None]:
    """Lower the small-input threshold so that test tables exercise the large-input code path."""
    with patch.object(running, "SMALL_INPUT_ROWS", 100):
        yield


@pytest.fixture
def settings(tmp_path) -> JobSettings:
    return JobSettings.under(str(tmp_path / "job"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)
