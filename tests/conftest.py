import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dirs() -> list[str]:
    """The smallest scale of the tables, plus the copy with odd rows when present."""
    dirs = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.join(data_root(), "sf0.001")), "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session", params=data_dirs(), ids=os.path.basename)
def data_dir(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def mid_data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from bandwise.session import build_session
    scratch = tempfile.mkdtemp(prefix="bandwise-tests-")
    session = build_session(master="local[8]", app_name="bandwise-tests", shuffle_partitions=8, conf={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
