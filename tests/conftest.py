from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.spark import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Path to a realistic dataset of about two hundred matches."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Path to a realistic dataset with enough matches for model training."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small dataset that consists mostly of edge cases."""
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
