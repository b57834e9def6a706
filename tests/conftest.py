"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from creditlens.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(folder: str, sql: str):
    """Run SQL on DuckDB over views named after the Parquet files of ``folder``."""
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).df()


def _close(a, b, tol=1e-6) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, expected, key, columns=None, tol=1e-6):
    """Compare a Spark result with a pandas frame row by row on a key."""
    import pandas as pd
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    key = [key] if isinstance(key, str) else list(key)
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for c in columns:
        for i, (x, y) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            x = None if x is pd.NA else x
            y = None if y is pd.NA else y
            assert _close(x, y, tol), f"{c} row {i} key {g.loc[i, key].tolist()}: {x!r} != {y!r}"
