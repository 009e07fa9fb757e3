import pytest

from support import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()
