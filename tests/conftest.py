"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os

import pytest

from sheetlake.session import build_session

SHOP_TABLES = ["shop_orders", "shop_customers", "shop_products", "staff"]
OWN_TABLES = SHOP_TABLES + ["inbox_files", "ingest_ledger", "file_events", "collection_docs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in OWN_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, rel=1e-6):
    """Compare two row lists as multisets, with a relative tolerance on floats."""
    key = lambda r: tuple((v is None, str(v)) for v in r)
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)
