import os
import tempfile

import pytest

from epimart.session import WORKSPACE_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="epimart-tests-")
    session = build_session("epimart-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(WORKSPACE_CONF, scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 landed tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="epimart-case-")
