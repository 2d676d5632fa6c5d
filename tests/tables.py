"""Build small input-table folders for tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from rafflecast.schemas import INPUT_SCHEMAS


def write_tables(spark, folder: str, **rows) -> str:
    """Write every input table to ``folder`` (empty unless rows are given)."""
    for name, schema in INPUT_SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def edition(cid, name, close, capacity, product=1, number=None, price="10.00"):
    close = dt.date.fromisoformat(close)
    return (cid, 9000 + cid, product, number if number is not None else cid, 100 + cid, name,
            capacity, Decimal(price), close - dt.timedelta(days=30), close,
            close + dt.timedelta(days=1))


def sale(cid, day, qty, channel="Direct"):
    return (cid, None, day, qty, channel)


def request(spec_id, target, capacity, draw, training, feed="national"):
    return (spec_id, target, capacity, dt.date.fromisoformat(draw), training, feed)
