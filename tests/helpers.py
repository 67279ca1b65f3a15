"""Comparison helpers: Spark and DuckDB results as sorted, normalised row lists."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "accounts", "assignments", "memberships", "monthly_ledger", "cards", "card_transactions", "settlements",
    "authorizations", "processor_messages", "transfers", "crypto_transfers", "revenue",
    "account_amounts", "account_records", "linked_records", "rule_lists",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return rows_key([tuple(norm(v) for v in r) for r in df.collect()])


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return rows_key([tuple(norm(v) for v in r) for r in res])
