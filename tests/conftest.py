import os
from pathlib import Path

import pytest

from cohortkit.session import fresh_path, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="cohortkit-tests")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture
def scratch(spark) -> str:
    return fresh_path(spark, "test")
