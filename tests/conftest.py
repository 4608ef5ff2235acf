import os
import tempfile

import pytest

from hotspot_analytics.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hotspot-tests-")
    session = build_session("local[4]", app_name="hotspot-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path
