import os

import pytest

from urbanpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="*", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
