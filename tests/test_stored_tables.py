"""Stored tables: only the touched parts change, refreshed tables equal a recompute, reruns change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import backfill
from tallyhouse.plans import commission as S
from tallyhouse.plans import costs as C
from tallyhouse.plans import issuer as I
from tallyhouse.plans import marts as M
from tallyhouse.plans import network as N
from tallyhouse.plans import refresh as R
from tallyhouse.plans.context import Sources
from tallyhouse.plans.months import month_slice
from tallyhouse.sources.stored import MonthTable
from helpers import spark_rows
from tables import d


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, os.path.join(data_dir, "sf0.001"))


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replaced_months_may_become_empty_and_others_stay(spark):
    rows = lambda *days: spark.createDataFrame([(d(day),) for day in days], "day date")
    table = MonthTable(spark, new_folder() + "/days", "day").write(rows("2026-01-05", "2026-02-01", "2026-03-31"))
    table.replace(rows("2026-02-09"), [d("2026-01-01"), d("2026-02-01")])
    assert spark_rows(table.read()) == [("2026-02-09",), ("2026-03-31",)]
    again = MonthTable(spark, table.path, "day")
    assert spark_rows(again.read([d("2026-03-01")])) == [("2026-03-31",)]


def test_refreshed_card_mart_is_stable(src):
    before = Sources(src.spark, src.root, as_of_update=R.CUT, cut_tables=["card_transactions"])
    mart = src.month_table("stable_card_mart", "create_date").write(M.card_daily(before))
    full = spark_rows(M.card_daily(src))
    assert spark_rows(mart.read()) != full
    for _ in range(2):
        R.refresh_card_mart(src, mart, R.CUT)
        assert spark_rows(mart.read()) == full


def test_refreshed_issuer_fact_and_fixed_fees_equal_a_recompute(src):
    before = Sources(src.spark, src.root, as_of_update=R.CUT, cut_tables=["card_transactions"])
    daily = src.month_table("refreshed_issuer", "report_date").write(I.issuer_daily(before))
    fixed = src.month_table("refreshed_fees", "report_date").write(I.issuer_fixed_fee(before))
    R.refresh_issuer_daily(src, daily, fixed, (R.CUT, R.OPEN_END))
    assert spark_rows(daily.read()) == spark_rows(I.issuer_daily(src))
    assert spark_rows(fixed.read()) == spark_rows(I.issuer_fixed_fee(src))


def test_mirror_keeps_the_newest_version_of_each_id(spark, src):
    folder = new_folder() + "/mirror"
    full = R.mirror_rows(src.raw("card_transactions"))
    old = Sources(spark, src.root, as_of_update=R.CUT)
    R.upsert_mirror(R.mirror_rows(old.raw("card_transactions")), folder)
    for _ in range(2):
        assert spark_rows(R.card_transaction_mirror(src, folder)) == spark_rows(full)
    R.upsert_mirror(R.mirror_rows(old.raw("card_transactions")), folder)  # a late replay
    assert spark_rows(spark.read.parquet(folder).select(*full.columns)) == spark_rows(full)


def line(month, customer, stage, rev, sales=1, am=1):
    values = {"snapshot_date": d("2026-06-08"), "line_month": d(month), "customer_id": customer, "category": "API", "payout_stage": stage, "sales_id": sales, "am_id": am, "rev": rev, "commission": rev}
    return tuple(values.get(c) for c in S.SNAPSHOT_COLUMNS)


def test_snapshots_are_replaced_alone_and_topups_leave_totals(spark):
    schema = ", ".join(f"{c} {'double' if c in ('rev', 'commission') else S.SNAPSHOT_TYPES[c]}" for c in S.SNAPSHOT_COLUMNS)
    money = lambda rows: spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("decimal(38,4)") for c in ("rev", "commission")})
    store = S.SnapshotStore(spark, new_folder())
    store.freeze(money([line("2026-04-01", 7, "current", 3.0)]))
    store.freeze(money([line("2026-05-01", 7, "current", 9.0)]))
    store.freeze(money([line("2026-05-01", 7, "current", 10.0, am=2), line("2026-05-01", 8, "future", 5.0, sales=4, am=None)]))
    totals = [("2026-06-08", "2026-04-01", 1, 1, 3.0, 3.0), ("2026-06-08", "2026-05-01", 1, 1, 10.0, 10.0), ("2026-06-08", "2026-05-01", 2, 1, 10.0, 10.0), ("2026-06-08", "2026-05-01", 4, 0, 0.0, 0.0)]
    assert spark_rows(store.totals()) == totals
    for _ in range(2):
        store.add(money([line("2026-05-01", 9, "future", 1.0)]), "late")
    assert store.lines(S.FROZEN).count() == 3 and store.lines("late").count() == 1
    assert spark_rows(store.totals()) == totals


def test_activity_marts_are_stored_and_reported_by_month(src):
    folder = new_folder()
    report = spark_rows(backfill.write_activity_marts(src, folder))
    plain = Sources(src.spark, src.root)
    empty = {build.__name__ for build in backfill.ACTIVITY_MARTS if build(plain).isEmpty()}
    assert {r[0] for r in report} == {build.__name__ for build in backfill.ACTIVITY_MARTS} - empty and len(empty) < 3
    for build in (M.card_fee_daily, M.card_opening_daily, M.transfer_daily, M.owner_card_daily):
        stored = MonthTable(src.spark, f"{folder}/{build.__name__}", "create_date").read()
        assert spark_rows(stored) == spark_rows(build(plain))
        assert stored.count() == sum(r[2] for r in report if r[0] == build.__name__)


def test_refreshed_cost_and_profit_equal_a_recompute_in_every_month(src):
    before = Sources(src.spark, src.root, as_of_update=R.CUT)
    cost = src.month_table("moved_cost", "report_date").write(C.total_cost_daily(before))
    profit = src.month_table("moved_profit", "report_date").write(C.gross_profit_from(before.raw("revenue"), cost.read()))
    R.refresh_cost_profit(src, cost, profit, R.CUT)
    plain = Sources(src.spark, src.root)
    assert spark_rows(cost.read()) == spark_rows(C.total_cost_daily(plain))
    assert spark_rows(profit.read()) == spark_rows(C.gross_profit_daily(plain))


def test_months_cut_from_the_sources_give_the_same_cost(src):
    months = [d("2025-11-01"), d("2026-03-01")]
    inside = F.trunc("report_date", "month").isin(months)
    part = C.total_cost_daily(month_slice(src, months)).filter(inside)
    assert spark_rows(part) == spark_rows(C.total_cost_daily(src).filter(inside)) and not part.isEmpty()


def test_retired_fees_equal_a_comparison_of_two_full_builds(src):
    before = Sources(src.spark, src.root, as_of_update=R.CUT, cut_tables=["card_transactions", "settlements"])
    key = lambda df: {tuple(r) for r in spark_rows(df.select("report_date", "account_id", "sales_id", "am_id"))}
    gone = key(N.network_fixed_fee(before)) - key(N.network_fixed_fee(src))
    found = R.retire_obsolete_fees(src)
    assert key(found) == gone and found.filter("fixed_fee <> 0 or delete_time is null").isEmpty()
