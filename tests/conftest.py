import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.join(ROOT, "tests"))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    from fleetlake.session import build_session

    ck = tempfile.mkdtemp(prefix="fleetlake-test-")
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                               "spark.checkpoint.dir": ck,
                                               "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
