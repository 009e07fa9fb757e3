"""Shared test helpers: Spark session, DuckDB views over the same tables, and row comparison."""

import datetime as dt
import math
import os
import tempfile

import duckdb
from tarmac.session import build_session
from tarmac.sources.tables import SOURCE_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


_DUCK = {}


def duck(folder: str):
    if folder not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in SOURCE_TABLES:
            p = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def canon(v):
    """Comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    try:
        import numpy as np
        import pandas as pd
        if v is pd.NaT:
            return None
        if isinstance(v, np.generic):
            v = v.item()
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if isinstance(v, np.ndarray):
            v = list(v)
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    import decimal
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    return v


def rows_of_spark(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(canon(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 3)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, duck_rows, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: row {i} differs\n got      {x}\n expected {y}")


def make_spark():
    s = build_session("local[8]", 8, {"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-ckpt-", dir="/tmp"))
    return s
