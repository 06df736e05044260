"""Comparison helpers: results as multisets of normalized rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "change_records", "audit_log", "reject_log", "model_catalog", "model_aliases",
    "teams", "device_teams", "search_requests", "gateway_requests", "call_charges",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, _dt.datetime):
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str, columns) -> Counter:
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c]) for c in columns)] += 1
    return out


def assert_same(actual: Counter, expected: Counter, label: str = ""):
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    lines = [f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected"]
    for r in list(missing)[:3]:
        lines.append(f"  missing: {str(r)[:400]}")
    for r in list(extra)[:3]:
        lines.append(f"  extra:   {str(r)[:400]}")
    raise AssertionError("\n".join(lines))
