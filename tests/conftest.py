"""Shared fixtures: one local Spark session, the test-data folder, a DuckDB
connection over the raw tables, and an order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from rollcall.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="rollcall-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="rollcall-test-")


def duck(source_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in ("employees", "shifts", "departments", "attendance", "shift_roster"):
        if os.path.exists(f"{source_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def canon(value):
    """A comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return canon(value.item())
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    import pandas as pd
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(canon(None if (v is pd.NaT) else v) for v in r))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(left: list[tuple], right: list[tuple], ordered: bool = False):
    if not ordered:
        left, right = sorted(left, key=sort_key), sorted(right, key=sort_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"{a} != {b}"
