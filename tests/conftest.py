import os

import pytest

from maskspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", "maskspark-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")
