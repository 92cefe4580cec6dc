import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def history_dir() -> str:
    """Return the directory of a sample dataset with enough fraud cases to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
