"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import sys

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tenderlake.session import local_session

TABLES = ["cig_rows", "winner_rows", "archives", "manifest", "catalogue"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tenderlake-tests")
    yield session


def duck_views(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows):
    """Rows as sortable tuples with decimals as floats and doubles rounded."""
    out = []
    for r in rows:
        values = []
        for x in r:
            if hasattr(x, "as_tuple"):
                x = float(x)
            if isinstance(x, float):
                x = round(x, 6)
            values.append(x)
        out.append(tuple(values))
    return sorted(out, key=repr)
