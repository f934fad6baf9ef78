import os

import pytest

from tillroll.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("tests", cpus="*", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
