import os
import tempfile

import pytest

from quarry.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session(app_name="quarry-tests")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="quarry-test-")
