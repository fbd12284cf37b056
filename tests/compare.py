"""Helpers to compare a Spark result with a DuckDB reference query on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = ["plan", "plan_service", "service", "question", "answer", "contract", "amendment",
          "claim", "claim_event", "claim_payment", "claim_inspection", "event_line", "claim_child",
          "plan_exclusion", "home_contract", "code_name", "documents"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_key(rows):
    return sorted(json.dumps(r, sort_keys=True, default=str) for r in rows)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql, limit=5):
    """Return a short description of the multiset difference, or '' when equal."""
    a = rows_key(spark_rows(spark_df))
    b = rows_key(duck_rows(con, sql))
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [x for x in a if x not in sb][:limit]
    only_b = [x for x in b if x not in sa][:limit]
    return f"spark={len(a)} ref={len(b)}\n only spark: {only_a}\n only ref: {only_b}"
