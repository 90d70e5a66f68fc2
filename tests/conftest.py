import gc
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from fletch.session import build_session, checkpoint_dir
    s = build_session("local[8]", shuffle_partitions=8, extra={"spark.driver.memory": "4g"})
    checkpoint_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(autouse=True)
def release_plans():
    """Java objects hang in reference cycles on the Python side, so Spark keeps the
    plans and broadcast tables of earlier tests until Python collects garbage."""
    yield
    gc.collect()
