"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from coursecast.session import build_session

TABLES = ("purchases", "learners", "instructors", "courses", "course_revisions", "proposals")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    """The small table folder most tests run on."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item"):
        return _normal(value.item())
    if value is pd.NaT:
        return None
    if isinstance(value, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(value).isoformat()
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False):
        out.append(tuple(_normal(v) if not (isinstance(v, float) and math.isnan(v)) and v is not pd.NA else None
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(result, sql: str, data_dir: str, rel: float = 1e-9):
    """The Spark result equals the DuckDB statement as a multiset of rows."""
    got = result.toPandas()
    want = duck(data_dir).sql(sql).df()
    columns = list(got.columns)
    assert set(columns) <= set(want.columns), (columns, list(want.columns))
    a, b = rows_of(got, columns), rows_of(want, columns)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
