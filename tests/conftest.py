import os
import tempfile

import pytest

from tripmart.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripmart-tests-")
    session = local_session(
        app="tripmart-tests", warehouse=os.path.join(scratch, "warehouse"), checkpoint_dir=os.path.join(scratch, "ckpt")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd landing folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
