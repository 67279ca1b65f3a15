"""Cost that follows new owners, profit per salesperson, and the stored findings of all checks. All rows are invented."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import audits as K
from tallyhouse.plans import costs as C
from tallyhouse.plans import refresh as R
from tallyhouse.plans.context import Sources
from helpers import spark_rows
from tables import d, money, mutable, ts, write_tables

EMPTY = ["card_transactions", "settlements", "authorizations", "cards", "processor_messages", "transfers", "crypto_transfers", "revenue", "monthly_ledger", "accounts", "assignments", "memberships"]


def sources(spark, **tables):
    return Sources(spark, write_tables(spark, {**{t: [] for t in EMPTY}, **tables}))


def payout(id, account, day):
    return mutable(id=id, account_id=account, business_type_detail="PAYOUT", transfer_type="SUB_ACCOUNT_TO_PAYEE", provider="PAYOUTCO", status="Closed", usd_amount=money(5), create_time=ts(f"{day} 12:00:00"))


def bill(id, month_start, month, amount):
    return mutable(id=id, product_line="BANKING", provider="PAYOUTCO", tag="CHANNEL_COST", statistics_time=ts(month_start), amount=money(amount), detail=month)


def owned(id, account, sales, start, end=None):
    return mutable(id=id, account_id=account, sales_id=sales, create_time=ts(f"{start} 00:00:00"), delete_time=end and ts(f"{end} 00:00:00"))


@pytest.fixture(scope="module")
def spring(spark):
    """Customer 10 and its child 11 go from 7 to 9 in April; 20 stays with 8, and 30 has nobody."""
    days = ["2026-03-10", "2026-04-10"]
    return sources(
        spark,
        accounts=[mutable(id=10), mutable(id=11, root_id=10), mutable(id=20), mutable(id=30)],
        assignments=[owned(1, 10, 7, "2026-01-01", "2026-04-05"), owned(2, 10, 9, "2026-04-05"), owned(3, 20, 8, "2026-01-01")],
        memberships=[mutable(id=1, user_id=9, department_id=3)],
        transfers=[payout(10 * i + j, account, day) for i, day in enumerate(days) for j, account in enumerate([10, 11, 20, 30])],
        monthly_ledger=[bill(1, "2026-02-28 16:00:00", "2026-03", 40), bill(2, "2026-03-31 16:00:00", "2026-04", 80)],
        revenue=[dict(id=i, stat_date=d(day), account_id=10, category="BANKING", effective_revenue=x) for i, (day, x) in enumerate([("2026-04-04", 5.0), ("2026-04-05", 6.0)])],
    )


def test_cost_follows_new_owners(spring):
    before = spring.with_table("assignments", R.assignments_at(spring.raw("assignments"), "2026-04-01 00:00:00"))
    cost = spring.month_table("moving_cost", "report_date").write(C.total_cost_daily(before))
    moves = {(str(r["month"]), r["account_id"], r["sales_id"]): (r["cost_before"], r["cost_after"], r["change"]) for r in R.move_cost(before, spring, cost).collect()}
    # The child has no owner of its own and follows its parent; March stays with 7.
    assert moves == {("2026-04-01", a, s): v for a in (10, 11) for s, v in ((7, (20, 0, -20)), (9, (0, 20, 20)))}
    full = spark_rows(C.total_cost_daily(spring))
    columns = C.total_cost_daily(spring).columns
    assert spark_rows(cost.read().select(*columns)) == full
    assert R.move_cost(before, spring, cost).count() == 0 and R.move_cost(spring, spring, cost).count() == 0
    assert spark_rows(cost.read().select(*columns)) == full


def test_only_customers_with_new_owners_are_replaced(spring):
    before = spring.with_table("assignments", R.assignments_at(spring.raw("assignments"), "2026-04-01 00:00:00"))
    marked = C.total_cost_daily(before).withColumn("total_cost", F.lit(999).cast("decimal(38,4)"))
    cost = spring.month_table("marked_cost", "report_date").write(marked)
    R.move_cost(before, spring, cost)
    assert {r["account_id"] for r in cost.read().filter("total_cost = 999").collect()} == {20, 30}


def test_findings_are_kept_by_date_and_replaced_by_a_rerun(spark):
    def txn(**kw):
        return mutable(**{**dict(id=1, account_id=10, provider="ISSUER", business_type="Credit", status="Closed", usd_amount=money(100), transaction_time=ts("2026-04-10 00:00:00")), **kw})

    assignments = [owned(1, 10, 7, "2026-01-01"), owned(2, 10, 8, "2026-02-01")]
    wrong = sources(spark, accounts=[mutable(id=10)], card_transactions=[txn(), txn(), txn(id=2, provider="REBATE")], assignments=assignments)
    right = sources(spark, accounts=[mutable(id=10)], card_transactions=[txn()], assignments=assignments[:1])
    folder = wrong.folder("findings")
    report = lambda df: {r["check_name"]: r["findings"] for r in df.collect() if not r["passed"]}
    found = {"duplicate_keys": 1, "divergence_report": 1, "timeline_overlaps": 1, "settlement_missing_keys": 1, "partner_reconcile": 1}
    assert report(K.run_checks(wrong, folder, "2026-07-01")) == found
    assert report(K.run_checks(wrong, folder, "2026-07-02")) == found
    again = K.run_checks(right, folder, "2026-07-01")
    assert report(again) == {} and again.count() == len(K.CHECKS) == 9
    stored = spark.read.parquet(folder).filter("finding is not null")
    assert {(str(r["run_date"]), r["check_name"]) for r in stored.collect()} == {("2026-07-02", name) for name in found}
    overlap = stored.filter("check_name = 'timeline_overlaps'").select(F.get_json_object("finding", "$.next_assignment_id").alias("next")).first()
    assert overlap["next"] == "2"


def test_preview_and_differences_of_late_changes(spark):
    def txn(id, account=10, day="2026-04-10", changed="2026-01-01", **kw):
        return mutable(**{**dict(id=id, account_id=account, provider="ISSUER", business_type="Consumption", status="Closed", usd_amount=money(100), country="FR",
                                 transaction_time=ts(f"{day} 12:00:00"), update_time=ts(f"{changed} 00:00:00")), **kw})

    late = "2026-06-20"
    src = sources(spark, accounts=[mutable(id=10), mutable(id=20)], card_transactions=[
        txn(1), txn(1, day="2026-04-11", changed=late, version=2, status="Failed", usd_amount=money(90)),  # moves to another day
        txn(2, account=20), txn(2, account=20, changed="2026-06-10", version=2),  # changed before the cut
        txn(3, day="2026-05-02", changed=late, create_time=ts(f"{late} 00:00:00")),  # new
        txn(4, account=20, day="2026-04-12"), txn(4, account=20, day="2026-04-12", changed=late, version=2, delete_time=ts(f"{late} 00:00:00")),
        txn(5, account=20, day="2026-04-13"), txn(5, account=20, day="2026-04-13", changed=late),  # delivered again as it was
    ])
    # The 10th and 11th of one customer, the 12th and 13th of the other; nothing is stored yet for the 11th, nor in May.
    assert spark_rows(R.refresh_preview(src)) == [("2026-04-01", 4, 3)]
    assert spark_rows(R.mirror_field_diff(src)) == [(1, "mismatched", "status,usd_amount,version"), (3, "missing", ""), (4, "mismatched", "is_deleted,version")]


def test_layers_without_owners_serve_every_state_of_the_assignments(spark):
    txns = [mutable(id=1, account_id=1, provider="ISSUER"), mutable(id=2, account_id=1, provider="ISSUER")]
    src = Sources(spark, write_tables(spark, {"card_transactions": txns, "assignments": [mutable(id=1, account_id=1, sales_id=7)]}))
    src.keep_live("card_transactions", ["id", "account_id"])
    before = src.with_table("assignments", src.raw("assignments").limit(0))
    assert before.live("card_transactions") is src.live("card_transactions")
    other = src.with_table("card_transactions", src.raw("card_transactions").filter("id = 1"))
    assert [r["id"] for r in other.live("card_transactions").collect()] == [1]
