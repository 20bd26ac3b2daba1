"""Shared fixtures: a local Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import yardsticks
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and DST, which must not affect any result.

    Codegen fallback is disabled so that compilation errors fail tests instead of slowing them down.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample dataset with 30,000 cases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with many nulls, ties, duplicates, hot keys and spelling variants."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sample_cases(sample_dir):
    """Return the sample's encoded case records as a pandas DataFrame."""
    return yardsticks.register_cases(sample_dir)


@pytest.fixture
def sample_requests(sample_dir):
    """Return the sample's encoded requests as a pandas DataFrame."""
    return yardsticks.load_encoded_requests(sample_dir)
