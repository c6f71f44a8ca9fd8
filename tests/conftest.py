"""Shared fixtures: a local Spark session, table folders and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["listen_events", "late_listen_events", "score_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="churnwise-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if hasattr(v, "item"):
        return _normal(v.item())
    return v


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normal(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str, float_tol: float = 1e-9):
    """Compare a Spark result with a DuckDB query as multisets of rows."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = frame_rows(got), frame_rows(want)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, float_tol), (x, y)


def _close(u, v, tol: float) -> bool:
    if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, int):
        return math.isclose(u, v, rel_tol=tol, abs_tol=tol)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(p, q, tol) for p, q in zip(u, v))
    return u == v
