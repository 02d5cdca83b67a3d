import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
