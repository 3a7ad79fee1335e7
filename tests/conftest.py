import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    session = build_session(master="local[4]", app="tessera-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
