import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from salesmetrics.session import build_session

    s = build_session(
        "local[4]",
        4,
        **{
            "spark.driver.memory": "4g",
            # A non-UTC zone: periods must not move with the session time zone.
            "spark.sql.session.timeZone": "America/Mexico_City",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmetrics-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
