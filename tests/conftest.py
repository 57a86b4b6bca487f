"""Shared fixtures: one local Spark session, the test data roots and a DuckDB view set.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from blotter.sources.raw import RAW_TABLES


def data_root(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-tests-"))
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_tiny() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def duck_small(root_small):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root_small}/{table}.parquet')")
    yield con
    con.close()
