import os

import pytest

from keelson.session import build_session
from tests.oracle import duck


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "keelson-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="session")
def sf_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def con_cache():
    return {}


@pytest.fixture()
def con(data_dir, con_cache):
    if data_dir not in con_cache:
        con_cache[data_dir] = duck(data_dir)
    return con_cache[data_dir]
