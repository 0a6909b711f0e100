"""Shared fixtures: one local Spark session, the test-data folders and small hand-built tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd test tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from loanlens.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def build_tables(spark, small_dir, tmp_path):
    """Write hand-built tables with the real schemas into a fresh folder.

    Call with ``name=[{column: value, ...}, ...]``; columns left out are null.
    Tables not named are written empty. Returns the folder.
    """
    def write(**tables):
        folder = tmp_path / "tables"
        folder.mkdir(exist_ok=True)
        for name in TABLE_NAMES:
            schema = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).schema
            rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)
    return write
