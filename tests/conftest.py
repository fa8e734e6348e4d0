import os

import pytest

from earshot.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test inputs are small, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("earshot-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    """Path to the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def typical():
    """Path to a shared dataset with over a thousand users, enough to exercise list truncation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to an edge-case dataset with nulls, duplicates, ties and invalid vectors."""
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset whose tables have no rows."""
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})
