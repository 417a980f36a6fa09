"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it must be set.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from sifter.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="sifter-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def canon(v) -> str:
    """Comparable text of a value: floats to 6 places, timestamps in microseconds."""
    if v is None:
        return "None"
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 6)
        return str(int(r)) if r == int(r) else repr(r)
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return str(int(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in sorted(v.items())) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return str(v)


def as_frame(rows, cols) -> pd.DataFrame:
    df = pd.DataFrame([[canon(v) for v in r] for r in rows], columns=list(cols))
    return df.sort_values(list(cols)).reset_index(drop=True) if len(df) else df


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def assert_same(sdf, con, sql: str) -> int:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    cols = sdf.columns
    got = as_frame(sdf.collect(), cols)
    rel = con.sql(sql)
    want = as_frame(rel.select(*[f'"{c}"' for c in cols]).fetchall(), cols)
    if not (got.shape == want.shape and got.equals(want)):
        merged = got.merge(want, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; differing:\n"
                             f"{diff.head(10).to_string()[:3000]}")
    return len(got)
