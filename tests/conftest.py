"""Shared fixtures: one local Spark session and the folder of test extracts."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="debtscope-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("debtscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None)
    if configured:
        session.sparkContext.setCheckpointDir(configured)
    elif not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con



def _plain(v):
    if isinstance(v, float) and v != v:
        return "nan"
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    """Text fields first, then doubles at full precision (so near-equal rows stay paired)."""
    texts = tuple(repr(x) for x in row if not isinstance(x, float))
    nums = tuple(x if x == x else float("inf") for x in row if isinstance(x, float))
    return texts, nums


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Compare two row lists as multisets; doubles compare with a relative tolerance."""
    a = sorted((tuple(_plain(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), (x, y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert u == pytest.approx(w, rel=rel, abs=1e-9), (x, y)
            else:
                assert u == w, (x, y)
