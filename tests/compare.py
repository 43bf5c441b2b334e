"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ad_events", "conversions", "ad_spend", "conversion_candidates", "shop_orders", "offer_events",
          "order_pairs", "tickets", "purchase_claims", "brands", "merchant_daily", "pair_performance")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        # A value rounded to d places may land on either side of an exact tie
        # (decimal half-up versus binary floating point).
        for d in range(0, 5):
            if round(a, d) == a and round(b, d) == b:
                return abs(a - b) <= 10.0 ** -d * 1.0001
        return False
    return str(a) == str(b)


def rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, tol: float = 1e-6, max_report: int = 5):
    """Both results must have the same multiset of rows (columns in Spark's order)."""
    columns = spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    ref_records = [dict(zip(names, r)) for r in cur.fetchall()]
    a = sorted(rows(got, columns), key=_key)
    b = sorted(rows(ref_records, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return len(a)


def _key(row):
    return tuple((v is None, str(v)) for v in row)
