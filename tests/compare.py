"""Compare a Spark result with a reference SQL result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("mortgage_loans", "loan_conditions", "servicing_events", "msr_trades", "rate_quotes", "counties",
          "branches", "staff", "appraisal_vendors", "branch_staffing")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a == dt.datetime.combine(b, dt.time())
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b == dt.datetime.combine(a, dt.time())
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row, keys):
    out = []
    for k in keys:
        v = _norm(row[k])
        if isinstance(v, dt.datetime):
            v = v.date() if v.time() == dt.time() else v
        out.append((v is None, str(v)))
    return tuple(out)


def compare(spark_rows: pd.DataFrame, sql_rows: pd.DataFrame, keys, rel: float = 1e-9, abs_: float = 1e-9) -> list:
    """Differences between the two results (empty when they agree)."""
    problems = []
    missing = [c for c in spark_rows.columns if c not in sql_rows.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}")
    keys = list(keys) or []
    left = sorted((r for _, r in spark_rows.iterrows()), key=lambda r: _key(r, keys))
    right = sorted((r for _, r in sql_rows.iterrows()), key=lambda r: _key(r, keys))
    for i, (a, b) in enumerate(zip(left, right)):
        for c in spark_rows.columns:
            if not _same(a[c], b[c], rel, abs_):
                problems.append(f"row {i} key {[_norm(a[k]) for k in keys]} column {c}: spark {a[c]!r} sql {b[c]!r}")
                if len(problems) > 12:
                    return problems
    return problems
