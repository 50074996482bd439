"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""
from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flow_records", "flow_requests", "prediction_log", "http_requests", "metric_samples",
          "model_registry", "class_levels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e12 else float(f"{v:.12e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return _norm(a) == _norm(b)
    return a == b


def _rows_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_plain(x) for x in r))
    return out


def _plain(x):
    if hasattr(x, "asDict"):
        return tuple(_plain(v) for v in x)
    if isinstance(x, list):
        return [_plain(v) for v in x]
    if hasattr(x, "tzinfo") and x.tzinfo is not None:
        return x.replace(tzinfo=None)
    return x


def _rows_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    out = []
    for r in rows:
        out.append(tuple(_plain_duck(r[i]) for i in idx))
    return out


def _plain_duck(x):
    if isinstance(x, dict):
        return tuple(_plain_duck(v) for v in x.values())
    if isinstance(x, list):
        return [_plain_duck(v) for v in x]
    if hasattr(x, "tzinfo") and x.tzinfo is not None:
        import datetime
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if type(x).__name__ == "Decimal":
        return float(x)
    return x


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def assert_same(spark_df, sql: str, tables_dir: str, tol: float = 1e-9) -> int:
    """Assert the Spark frame and the SQL result hold the same bag of rows."""
    cols = spark_df.columns
    left = sorted(_rows_spark(spark_df), key=_key)
    con = duck(tables_dir)
    right = sorted(_rows_duck(con, sql, cols), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row mismatch:\n spark {a}\n sql   {b}"
    return len(left)
