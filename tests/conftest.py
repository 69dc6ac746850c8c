import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotemill.lake import Lake
from quotemill.session import SESSION_SETTINGS
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quotemill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    """Return the snapshot path for end-to-end query tests. Set TEST_SNAPSHOT to use another under the data root."""
    return str(data_root / os.environ.get("TEST_SNAPSHOT", "sf0.01"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
