"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison helper."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from support import DATA_DIR


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gapmap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="gapmap-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA_DIR / "sf0.001")


