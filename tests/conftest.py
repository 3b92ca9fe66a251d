import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from fundlake.session import local_session

TABLES = [
    "holdings", "statement_files", "equity_reference", "equity_prices",
    "bond_reference", "bond_prices",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="fundlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if abs(v) < 1e-9:
            return (1, 0.0)
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, Decimal):
        return (1, Decimal(v).normalize())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    return (1, v)


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_rows_equal(actual, expected, digits=6):
    """Compare two row lists as multisets, doubles to ``digits`` significant digits."""
    a = normalise(actual, digits)
    e = normalise(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder, sql):
    return duck(folder).execute(sql).fetchall()
