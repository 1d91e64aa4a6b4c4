import os
from pathlib import Path

import pytest

from matricula.session import build_session
from matricula.sources.warehouse import Warehouse
from tests.messy import write_messy_season


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)


@pytest.fixture
def set_options(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_options = {}

    def override_options(options):
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_season():
    """Return the path to a season of realistic exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_season(tmp_path_factory):
    """Write a small season full of edge-case values and duplicate keys, and return its path."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_season(folder, seed=1)
    return str(folder)
