import os
import tempfile

import pytest

from sevora.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one test data set under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sevora-test-")
    session = build_session(
        app_name="sevora-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
               "spark.sevora.outputDir": os.path.join(scratch, "out"),
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sevora-case-")
