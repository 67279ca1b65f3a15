"""Small hand-built source tables for worked cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from tallyhouse.sources.schemas import schema


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x))


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (rows as dicts; absent columns are null) under a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        sch = schema(name)
        data = [tuple(r.get(f.name) for f in sch.fields) for r in rows]
        spark.createDataFrame(data, sch).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def mutable(**kw):
    base = {"create_time": ts("2026-01-01 00:00:00"), "update_time": ts("2026-01-01 00:00:00"), "delete_time": None, "version": 1}
    base.update(kw)
    return base
