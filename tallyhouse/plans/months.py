"""Which months a change can move, and sources cut down to some months.

Every cost and profit figure belongs to a month, and nothing outside the month
moves it but the rows it is joined with. So late changes are traced to months
first, and only rows that count in these months are computed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import json_day, to_day
from ..operators.refresh import in_window
from ..sources import ledger as L
from ..sources.extracts import parse_auth_time
from ..sources.stored import months_between, months_of
from .context import Sources
from .processor import INVENTORY_MONTHS

OPEN_END = "9999-12-31"
HOSTING_PROVIDER = "HOSTCO"


def _changed(rows: DataFrame, since: str) -> DataFrame:
    return rows.filter(in_window([c for c in ("create_time", "update_time", "delete_time") if c in rows.columns], since, OPEN_END))


def _days(rows: DataFrame, *days: Column) -> DataFrame:
    return rows.select(F.explode(F.array(*days)).alias("day"))


def _transaction_days() -> list[Column]:
    return [to_day("transaction_time"), to_day("original_completion_time")]


def _settlement_days() -> list[Column]:
    return [F.col("settlement_day"), json_day("raw_data", "$.postDate")]


def _with_ids(rows: DataFrame, *ids: DataFrame) -> DataFrame:
    """All versions of the rows whose id is in any of ``ids``."""
    return rows.join(reduce(DataFrame.unionByName, [i.select("id") for i in ids]).distinct(), "id", "left_semi")


def _settled(settlements: DataFrame, transactions: DataFrame) -> DataFrame:
    """Ids of the settlements of some transactions, by either key."""
    by_id = transactions.select(F.col("id").alias("card_transaction_id")).distinct()
    by_source = transactions.select(F.col("source_id").alias("transaction_id")).dropna().distinct()
    return settlements.join(by_id, "card_transaction_id", "left_semi").select("id").unionByName(settlements.join(by_source, "transaction_id", "left_semi").select("id"))


def _transacted(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Ids of the transactions of some settlements, by either key."""
    by_id = settlements.select(F.col("card_transaction_id").alias("id")).dropna().distinct()
    by_source = settlements.select(F.col("transaction_id").alias("source_id")).dropna().distinct()
    return transactions.join(by_id, "id", "left_semi").select("id").unionByName(transactions.join(by_source, "source_id", "left_semi").select("id"))


def card_months(src: Sources, changed: DataFrame) -> list[dt.date]:
    """Months in which cards count by being open.

    The old closing time of a changed card is not known, so a card counts in every month it may have been open in.
    Hosting counts cards in every billed month before they close, the inventory from their creation on.
    """
    first = changed.groupBy("provider").agg(F.min(F.trunc(to_day("create_time"), "month")).alias("first"))
    first = {r["provider"]: r["first"] for r in first.collect()}  # a row for each card channel
    months: set[dt.date] = set()
    if "ISSUER" in first:
        months |= set(months_of(L.summed_bills(src.raw("monthly_ledger"), [HOSTING_PROVIDER], L.COST_TAGS), "month"))
    if "PROCESSOR" in first:
        months |= {m for m in inventory_months() if first["PROCESSOR"] is None or m >= first["PROCESSOR"]}
    return sorted(months)


def inventory_months() -> list[dt.date]:
    lo, hi = INVENTORY_MONTHS
    return months_between(lo, f"{hi[:8]}02")


def concerned_accounts(src: Sources, since: str) -> DataFrame:
    """Customers whose owners may differ after changes since then: their own or their top-level customer's assignments or account changed."""
    changed = _changed(src.raw("assignments"), since).select("account_id").unionByName(_changed(src.accounts, since).select(F.col("id").alias("account_id")))
    changed = changed.dropna().distinct()
    children = src.accounts.join(changed.withColumnRenamed("account_id", "root_id"), "root_id", "left_semi").select(F.col("id").alias("account_id"))
    return changed.unionByName(children).distinct()


def touched_fact_months(src: Sources, since: str, cards: DataFrame | None = None) -> list[dt.date | None]:
    """Months that changed card transactions and settlements, or those of changed ``cards``, can move.

    All versions of a changed row count, as a change may move it from one month
    to another, and so do the rows it is matched with.
    """
    txns, settlements = src.raw("card_transactions"), src.raw("settlements")
    t_ids, s_ids = [_changed(txns, since)], [_changed(settlements, since)]
    if cards is not None:
        t_ids.append(txns.join(cards.select(F.col("id").alias("card_id")), "card_id", "left_semi"))
        s_ids.append(settlements.join(cards.select(F.col("token").alias("card_hash_id")), "card_hash_id", "left_semi"))
    moved_t, moved_s = _with_ids(txns, *t_ids), _with_ids(settlements, *s_ids)
    days = [
        _days(moved_t, *_transaction_days()),
        _days(moved_s, *_settlement_days()),
        _days(_with_ids(txns, _transacted(txns, moved_s)), *_transaction_days()),
        _days(_with_ids(settlements, _settled(settlements, moved_t)), *_settlement_days()),
    ]
    return months_of(reduce(DataFrame.unionByName, days).dropna(), "day")


def touched_months(src: Sources, since: str, cost: DataFrame) -> list[dt.date]:
    """Every month whose cost or profit may differ after changes since then in any source.

    ``cost`` is the stored daily cost from before the changes. It tells in
    which months a customer has rows that belong to new owners now.
    """
    cards = _changed(src.raw("cards"), since)
    tokens = cards.select("token").dropna().distinct()
    messages, auths = src.raw("processor_messages"), src.raw("authorizations")
    days = [
        _days(cards, to_day("create_time")),
        _days(messages.join(tokens.withColumnRenamed("token", "primary_account_number"), "primary_account_number", "left_semi"), to_day("message_time")),
        _days(auths.join(tokens.withColumnRenamed("token", "card_proxy"), "card_proxy", "left_semi"), to_day(parse_auth_time())),
        _days(_changed(messages, since), to_day("message_time")),
        _days(_changed(src.raw("revenue"), since), F.col("stat_date")),
        *[_days(_changed(src.raw(name), since), to_day("create_time")) for name in ("transfers", "crypto_transfers")],
        _days(cost.join(concerned_accounts(src, since), "account_id", "left_semi"), F.col("report_date")),
    ]
    months = {*months_of(reduce(DataFrame.unionByName, days).dropna(), "day"), *touched_fact_months(src, since, cards), *card_months(src, cards)}
    ledger = _changed(src.raw("monthly_ledger"), since)
    if not ledger.filter(F.year("statistics_time") == L.DEFAULT_YEAR).isEmpty():
        months |= set(months_of(cost, "report_date"))
    months |= set(months_of(L.with_month(ledger.filter(F.year("statistics_time") != L.DEFAULT_YEAR)), "month"))
    return sorted(m for m in months if m is not None)


def month_slice(src: Sources, months: Sequence[dt.date], stored: Sequence[dt.date] = ()) -> Sources:
    """The same sources with only the facts that count in ``months``, for computing these months anew.

    Facts are dated in several ways, so a transaction stays if it or one of its
    settlements is dated in the months, and likewise a settlement. Figures of
    other months are incomplete and must be left out. If ``months`` holds all ``stored`` ones, nothing is cut.
    """
    if stored and not {m for m in stored if m} - set(months):
        return src

    def dated(rows: DataFrame, *days: Column) -> DataFrame:
        """All versions of rows with a version dated in the months."""
        return rows.withColumn("_months", F.array(*[F.trunc(d, "month") for d in days])).filter(F.arrays_overlap("_months", F.array(*[F.lit(m) for m in months]))).drop("_months")

    txns, settlements, auths = src.raw("card_transactions"), src.raw("settlements"), src.raw("authorizations")
    near_t, near_s = dated(txns, *_transaction_days()), dated(settlements, *_settlement_days())
    guids = auths.filter(F.trunc(to_day(parse_auth_time()), "month").isin(list(months))).select("auth_txn_guid").distinct()
    kept = {
        "card_transactions": _with_ids(txns, near_t, _transacted(txns, near_s)),
        "settlements": _with_ids(settlements, near_s, _settled(settlements, near_t)),
        "authorizations": auths.join(guids, "auth_txn_guid", "left_semi"),
    }
    part = src
    for name, rows in kept.items():  # each is read by several layers
        part = part.with_table(name, src.save(rows, f"{name}_of_months"))
    for name, day in (("transfers", "create_time"), ("crypto_transfers", "create_time"), ("processor_messages", "message_time")):
        part = part.with_table(name, src.raw(name).filter(F.trunc(to_day(day), "month").isin(list(months))))
    return part
