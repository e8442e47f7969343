"""Fixtures shared by all tests."""

import os

import pytest

from tests import awkward_market
from tests.support import write_tables
from ticklake.session import create_local_session
from ticklake.sources.lake import Lake
from ticklake.sources.topics import FolderTopic


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="3g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def market_dir():
    """Directory of realistic sample tables."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market_dir():
    """Directory of realistic sample tables with ten times as many symbols."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with ties, boundary values and malformed rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_market.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    """Data directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
