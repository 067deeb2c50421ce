import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tradepanel.session import create_local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir, like=tiny_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Data directory parametrized over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
