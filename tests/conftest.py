import os

import pytest

from limes.session import checkpoint_dir, local_session


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="limes-tests")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def root001():
    return data_root("0.01")


@pytest.fixture(scope="session")
def root0001():
    return data_root("0.001")
