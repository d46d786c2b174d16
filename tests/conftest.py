"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from webframes.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "webframes-tests", 8)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="webframes-test-"))
    yield session


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        # Spark hands back naive local times, DuckDB and Arrow aware ones;
        # both become naive UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, tdir: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("seed_lines", "http_replies", "crawl_docs", "link_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tdir}/{name}.parquet')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
