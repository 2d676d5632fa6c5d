"""Compare a Spark result with an SQL statement of the same result, run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raffle_editions", "extract_products", "ledger_tickets", "ticket_receipts",
          "online_purchases", "physical_daily_sales", "digital_daily_sales", "forecast_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits) + 0.0)
    if isinstance(v, decimal.Decimal):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    return (1, v)


def normalize(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql: str, digits: int = 6) -> str | None:
    """None when equal as multisets (floats rounded); else a short description."""
    cols = spark_df.columns
    a = normalize(spark_rows(spark_df), digits)
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    b = normalize([tuple(r) for r in rel.fetchall()], digits)
    if cols != dcols:
        return f"columns differ: {cols} vs {dcols}"
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: spark {x} vs sql {y}"
    return None
