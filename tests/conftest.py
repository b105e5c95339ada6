"""Shared fixtures: one local Spark session, and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra_conf={"spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    path = data_root() + "/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table set beside the scale factors")
    return path


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerlens-case-")
