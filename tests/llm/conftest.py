import os

import pytest


@pytest.fixture(scope="session")
def small(test_data_root):
    return os.path.join(test_data_root, "sf0.001")
