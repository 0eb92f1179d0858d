import os
import tempfile

import pytest

from carelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="carelake-test-ckpt-")
    session = build_session(
        "local[4]", app_name="carelake-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoint,
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="carelake-test-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="carelake-test-")
