"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from flowrank.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[4]", 4, "flowrank-tests",
                            {"spark.checkpoint.dir": str(work / "checkpoints"),
                             "spark.sql.warehouse.dir": str(work / "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the same Parquet tables, each registered as a view under its name."""
    con = duckdb.connect()
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(base, name)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def assert_same_rows(got_rows, want_rows, key_len: int, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare row lists as multisets keyed by their first ``key_len`` values."""
    def key(r):
        return tuple((v is None, str(v)) for v in r[:key_len])
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
