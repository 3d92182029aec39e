"""Session-scoped dataset fixtures shared by all tests."""

import os

import pytest
from tests.support import desks


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return desks.write_dataset(
        tmp_path_factory.mktemp("messy"), **desks.make_dirty_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return desks.write_dataset(
        tmp_path_factory.mktemp("worked"), **desks.make_example_dataset()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return desks.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a dataset of a few thousand realistic conversations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
