"""Shared fixtures: one local Spark session, DuckDB over the source tables, and a comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["order_lines_raw", "order_status_updates", "landing_files", "product_views", "shipping_modes"]


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="depotline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("depotline-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def work_root(tmp_path):
    return str(tmp_path)


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the source tables of a data folder as views."""
    if name not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir(name), f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
        _duck_cache[name] = con
    return _duck_cache[name]


def normalize(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(normalize(x) for x in r) for r in rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if ordered:
        assert actual == expected
    else:
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))
