import os
import tempfile

import pytest

from eodlake.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 fixture tables."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eodlake-tests-")
    session = local_session("eodlake-tests", cores=4, checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"
