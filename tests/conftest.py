import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    import helpers

    session = helpers.make_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    import helpers

    return helpers.table_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    import helpers

    return helpers.table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    import helpers

    return helpers.table_dir("odd")
