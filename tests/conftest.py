"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from marketlake.schemas import PLACE_SOURCES, SOURCES, WEATHER_SOURCE
from marketlake.session import build_session

TABLE_FILES = [s.file for s in (*SOURCES.values(), *PLACE_SOURCES.values(), WEATHER_SOURCE)]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlake-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[4]",
        app="marketlake-tests",
        shuffle_partitions=4,
        warehouse_dir=f"{scratch}/warehouse",
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each extract registered as a view under its file name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_FILES:
        con.execute(f"create view {name} as select * from read_parquet('{source_dir}/{name}.parquet/**/*.parquet', union_by_name=true)"
                    if os.path.isdir(f"{source_dir}/{name}.parquet")
                    else f"create view {name} as select * from read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows, columns):
    got, want = normalized(spark_rows), normalized(expected_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ for columns {columns}: {sum((want - got).values())} missing, "
            f"{sum((got - want).values())} unexpected\n  missing e.g. {missing}\n  unexpected e.g. {extra}"
        )
