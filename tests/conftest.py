import os
import tempfile

import pytest

from cartwheel.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwheel-tests-")
    spark = build_session(
        "local[8]", "cartwheel-tests",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.driver.memory": "8g"})
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
