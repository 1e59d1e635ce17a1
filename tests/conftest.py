import os
import tempfile

import pytest

from tidewater.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", "tidewater-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tw-ckpt-"))
    session.conf.set("spark.tidewater.output.dir", tempfile.mkdtemp(prefix="tw-out-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")
