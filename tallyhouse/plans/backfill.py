"""Backfill jobs that store every layer: card channels from detail to cost and profit, and the daily activity marts.

Layers are written under one output folder: channel detail tables and daily
facts partitioned by month, fixed-fee rows in the daily fact marked by
``row_kind``, the channel cost table, issuer cost and profit, and a
quarantine of card transactions whose card is unknown. Every layer is
overwritten whole, so a rerun over the same input gives identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4
from ..sources.stored import MonthTable
from . import costs as C
from . import issuer as I
from . import marts as M
from . import network as N
from . import processor as P
from .context import GRAIN, Sources


def _write(df: DataFrame, folder: str, name: str, day: str) -> DataFrame:
    """Store a layer by the month of ``day`` and return it as stored."""
    return MonthTable(df.sparkSession, f"{folder}/{name}", day).write(df).read()


def unknown_card_quarantine(src: Sources) -> DataFrame:
    """Current live card transactions whose card id matches no card, with the reason."""
    cards = src.raw("cards").select(F.col("id").alias("card_id"))
    t = src.live("card_transactions").join(cards, "card_id", "left_anti")
    return t.select("id", "account_id", "card_id", "provider", "transaction_time", F.lit("unknown_card").alias("reason"))


def _with_kind(daily: DataFrame, fixed: DataFrame, fee_col: str = "fixed_fee") -> DataFrame:
    """Daily fact rows (row_kind 'daily') and fixed-fee rows (row_kind 'fixed_fee') in one table."""
    d = daily.withColumn("row_kind", F.lit("daily"))
    f = fixed.select(*GRAIN, F.col(fee_col).cast(SUM4).alias("fixed_fee")).withColumn("row_kind", F.lit("fixed_fee"))
    return d.unionByName(f, allowMissingColumns=True)


def write_card_channel_layers(src: Sources, folder: str) -> DataFrame:
    """Write every card channel layer and return the channel cost table."""
    _write(I.issuer_txn_detail(src), folder, "issuer_txn_detail", "transaction_time")
    _write(N.network_txn_detail(src), folder, "network_txn_detail", "txn_time")
    _write(N.network_auth_detail(src), folder, "network_auth_detail", "auth_time")
    _write(P.processor_settlement_detail(src), folder, "processor_settlement_detail", "report_date")
    _write(P.processor_txn_detail(src), folder, "processor_txn_detail", "transaction_time")
    _write(P.rebate_txn_detail(src), folder, "rebate_txn_detail", "report_date")
    _write(_with_kind(I.issuer_daily(src), I.issuer_fixed_fee(src)), folder, "issuer_daily", "report_date")
    _write(_with_kind(N.network_daily(src), N.network_fixed_fee(src)), folder, "network_daily", "report_date")
    processor_fixed = P.processor_fixed_fees(src).groupBy(*GRAIN).agg(F.sum("fixed_fee").alias("fixed_fee"))
    _write(_with_kind(P.processor_daily(src), processor_fixed), folder, "processor_daily", "report_date")
    _write(_with_kind(P.rebate_daily(src), P.rebate_fixed_fee(src)), folder, "rebate_daily", "report_date")
    _write(unknown_card_quarantine(src), folder, "quarantine_unknown_card", "transaction_time")
    return _write(C.card_channel_cost_backfill(src), folder, "channel_cost_daily", "report_date")


def write_issuer_profit_layers(src: Sources, folder: str) -> DataFrame:
    """Write the issuer channel from detail to daily gross profit and return the profit table."""
    _write(I.issuer_txn_detail(src), folder, "issuer_txn_detail", "transaction_time")
    _write(_with_kind(I.issuer_daily(src), I.issuer_fixed_fee(src)), folder, "issuer_daily", "report_date")
    _write(I.issuer_cost_daily(src), folder, "issuer_cost_daily", "report_date")
    return _write(I.issuer_gross_profit_daily(src), folder, "issuer_gross_profit_daily", "report_date")


# The daily activity marts, per customer and per owner.
ACTIVITY_MARTS = [
    M.card_daily, M.card_fee_daily, M.card_wallet_daily, M.card_group_daily, M.transfer_daily, M.transfer_fx_daily,
    M.crypto_daily, M.card_opening_daily, M.physical_card_daily,
    M.owner_card_daily, M.owner_card_fee_daily, M.owner_card_wallet_daily, M.owner_card_group_daily, M.owner_transfer_daily,
    M.owner_card_opening_daily, M.owner_physical_card_daily, M.owner_transfer_profit, M.owner_crypto_profit,
]
CARD_MART_COLUMNS = [
    "id", "account_id", "card_id", "create_time", "transaction_time", "original_completion_time", "status", "provider", "business_type",
    "transaction_currency", "country", "remarks", "special_source_data", "original_amount", "settle_amount", "usd_amount", "fee",
]


def write_activity_marts(src: Sources, folder: str) -> DataFrame:
    """Rebuild every daily activity mart under ``folder`` and report the rows and customers of each stored month."""
    src.keep_live("card_transactions", CARD_MART_COLUMNS)
    reports = []
    for build in ACTIVITY_MARTS:
        stored = _write(build(src), folder, build.__name__, "create_date")
        months = stored.groupBy(F.trunc("create_date", "month").alias("month"))
        report = months.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("account_id").alias("customers"))
        reports.append(report.select(F.lit(build.__name__).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, reports)


def q_issuer_gross_profit_daily(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return write_issuer_profit_layers(src, src.folder("issuer_profit"))


def q_card_channel_cost_backfill(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return write_card_channel_layers(src, src.folder("card_channels"))


def q_activity_mart_backfill(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return write_activity_marts(src, src.folder("activity_marts"))
