"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from feedmill.session import build_session
from feedmill.sources.dataset import Dataset
from feedmill.store.warehouse import Store
from tests.support import as_if_huge, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_dataset(spark, tmp_path):
    """Return a factory that writes a dataset from lists of rows; omitted tables are empty."""

    def create_dataset(**tables) -> Dataset:
        return Dataset(spark, write_tables(tmp_path / "data", tables))

    return create_dataset


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the same store on each call to simulate a job restart."""
    return lambda earlier=None: Store(spark, str(tmp_path / "store"), earlier)


@pytest.fixture
def huge(spark):
    """Force small inputs through the code paths intended for very large inputs."""
    with as_if_huge(spark):
        yield
