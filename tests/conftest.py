"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from stallwise.session import start_session
from stallwise.sources.folders import Folder
from stallwise.sources.workspace import Workspace
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "8g"}
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    """Return the path to a dataset with a few hundred products."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a dataset with enough products for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    """Return an empty folder for job output."""
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def workspace(spark, tmp_path):
    """Return an empty workspace."""
    return Workspace.at(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark):
    """Run the test with Spark settings that simulate a large input."""
    with as_if_large(spark):
        yield
