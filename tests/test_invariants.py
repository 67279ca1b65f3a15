"""Invariants: incremental refresh equals full recompute, allocations reconcile, attribution keeps row counts."""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.plans import audits
from tallyhouse.plans import issuer as I
from tallyhouse.plans import marts as M
from tallyhouse.plans import owners as O
from tallyhouse.plans import refresh as R
from tallyhouse.plans import vendors as V
from tallyhouse.plans.context import Sources
from helpers import spark_rows


def test_key_refresh_equals_full_recompute(spark, sf001):
    src = Sources(spark, sf001)
    assert spark_rows(R.card_mart_key_refresh(src)) == spark_rows(M.card_daily(src))


def test_issuer_scope_refresh_equals_full_recompute(spark, sf001):
    src = Sources(spark, sf001)
    refreshed = R.issuer_daily_scope_refresh(src)
    full = I.issuer_daily(src).select(*refreshed.columns)
    assert spark_rows(refreshed) == spark_rows(full)


def test_period_backfill_equals_recompute_of_the_period(spark, sf001):
    src = Sources(spark, sf001)
    out = R.period_backfill(src)
    full = M.card_daily(src).filter((F.col("create_date") >= "2026-05-01") & (F.col("create_date") < "2026-06-01")).select(*out.columns)
    assert spark_rows(out) == spark_rows(full)


def test_attribution_keeps_one_row_per_live_transaction(spark, sf001):
    src = Sources(spark, sf001)
    att = O.txn_owner_attribution(src)
    assert att.count() == src.live("card_transactions").count() == att.select("txn_id").distinct().count()


def test_vendor_bills_reconcile(spark, sf001):
    out = V.vendor_bill_reconcile(Sources(spark, sf001))
    assert out.filter(F.col("status") == "mismatch").count() == 0
    assert out.filter(F.col("status") == "ok").count() > 0


def test_network_daily_has_each_grain_once(spark, sf001):
    from tallyhouse.plans import network as N
    from tallyhouse.plans.context import GRAIN

    daily = N.network_daily(Sources(spark, sf001))
    keys = daily.select([F.col(c) for c in GRAIN])
    assert daily.count() == keys.distinct().count() > 0


def test_channel_cost_backfill_sums_to_monthly_cost(spark, sf001):
    from tallyhouse.plans import costs as C

    src = Sources(spark, sf001)
    per_month = (
        C.card_channel_cost_backfill(src)
        .groupBy(F.trunc("report_date", "month").alias("month"), "channel")
        .agg(F.sum("cost").alias("cost"))
    )
    monthly = C.monthly_cost_and_rebate(src).filter(F.col("cost") != 0).select("month", "channel", "cost")
    got = {(r["month"], r["channel"]): r["cost"] for r in per_month.join(monthly.select("month", "channel"), ["month", "channel"]).collect()}
    want = {(r["month"], r["channel"]): r["cost"] for r in monthly.collect()}
    assert got == want


def test_layers_that_agree_differ_by_zero(spark, sf001):
    rows = audits.layer_reconcile(Sources(spark, sf001)).collect()
    assert {r.measure for r in rows} == {"network_net_volume", "commission_revenue"}
    assert all(r.raw_minus_detail == r.detail_minus_daily == 0 for r in rows) and any(r.raw_value for r in rows)


def test_separate_vendor_bills_are_allocated_in_full(spark, sf001):
    src = Sources(spark, sf001)
    for build in (V.acquiring_cost, V.identity_check_cost, V.subaccount_cost, V.wallet_hosting_cost):
        months = build(src).groupBy(F.trunc("report_date", "month"), "provider", "bill").agg(F.sum("cost").alias("cost"), F.count("*").alias("n")).collect()
        assert months and all(abs(r.bill - r.cost) <= r.n * Decimal("0.0001") for r in months)
