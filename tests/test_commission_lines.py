"""A worked month of commission: revenue lines, their profit, rule and commission by hand. All rows are invented."""

import json
from decimal import Decimal

import pytest

from tallyhouse.plans import commission as M
from tallyhouse.plans.context import Sources
from tallyhouse.sources.schemas import schema
from tables import d, money, mutable, ts, write_tables

APRIL = ts("2026-03-31 16:00:00")  # the first instant of April at UTC+8
FIRST_USE = ts("2025-11-02 00:00:00")  # 150 days before April


def sources(spark, department, referrer=None):
    revenue = [
        ("CARD", "CARD_FEE", "REBATE", 200, None),
        ("CARD", "CARD_CASHBACK", "REBATE", -40, None),
        ("BANKING", "FX_SPREAD", "PAYOUTCO", 300, None),
        ("BANKING", "WIRE_FEE", "PAYOUTCO", 100, None),
        ("API", "API_ONE_OFF", "API", 50, "2026-04-01"),
        ("API", "API_ONE_OFF", "API", 60, "2026-05-01"),
        ("API", "API_ONE_OFF", "API", 70, "2026-02-01"),
    ]
    return Sources(spark, write_tables(spark, {
        # The customer is the top level of account 11, which holds all the activity.
        "accounts": [mutable(id=10, referrer_id=referrer), mutable(id=11, root_id=10)],
        "assignments": [mutable(id=1, account_id=10, sales_id=7, am_id=8, create_time=ts("2025-10-01 00:00:00"))],
        "memberships": [mutable(id=1, user_id=7, department_id=department)],
        "revenue": [
            dict(id=i, stat_date=d("2026-04-10"), account_id=11, category=c, metric_code=m, provider=p, effective_revenue=float(x), settlement_month=s and d(s))
            for i, (c, m, p, x, s) in enumerate(revenue)
        ],
        "card_transactions": [mutable(id=1, account_id=11, provider="REBATE", business_type="Consumption", status="Closed", transaction_time=FIRST_USE)],
        "settlements": [
            mutable(id=1, card_transaction_id=1, provider="REBATE", billing_amount=1000.0, settlement_day=d("2026-04-10"),
                    raw_data=json.dumps({"merchantData": {"location": {"country": "US"}}}))
        ],
        "transfers": [
            mutable(id=1, account_id=11, business_type_detail="PAYOUT", transfer_type="SUB_ACCOUNT_TO_PAYEE", provider="PAYOUTCO", status="Closed", usd_amount=money(5), create_time=ts("2026-04-10 00:00:00")),
            mutable(id=2, account_id=11, business_type_detail="INBOUND", provider="BANK", status="Closed", usd_amount=money(5), create_time=ts("2025-07-01 00:00:00")),
        ],
        "monthly_ledger": [mutable(id=1, product_line="BANKING", provider="PAYOUTCO", tag="CHANNEL_COST", statistics_time=APRIL, amount=money(100), detail="2026-04")],
        "crypto_transfers": [], "cards": [], "authorizations": [], "processor_messages": [], "account_records": [], "account_amounts": [],
    }))


def lines(df, *columns):
    return {(r["metric_code"], r["payout_stage"]): tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def ordinary(spark):
    return sources(spark, department=3)


def test_revenue_lines_by_settlement_month(ordinary):
    got = lines(M.revenue_lines(ordinary).filter("category = 'API'"), "source_type", "line_month", "collection_month", "revenue", "sales_id", "am_id")
    april, may = d("2026-04-01"), d("2026-05-01")
    assert got == {
        ("API_ONE_OFF", "current"): ("api_receipt", april, april, 50, 7, 8),
        ("API_ONE_OFF", "future"): ("api_receivable", may, april, 60, 7, 8),
        ("API_ONE_OFF", "past_due"): ("api_receipt", april, april, 70, 7, 8),
    }


def test_line_profit(ordinary):
    got = lines(M.line_profit(ordinary).filter("category != 'API'"), "rev", "cost_share", "rebate_share", "cashback_share", "profit")
    assert got == {
        ("CARD_FEE", "current"): (200, 0, 20, 40, 180),
        ("CARD_CASHBACK", "current"): (0, 0, 0, 0, 0),
        ("FX_SPREAD", "current"): (300, 75, 0, 0, 225),
        ("WIRE_FEE", "current"): (100, 25, 0, 0, 75),
    }


def test_commission_by_age_and_item(ordinary):
    got = lines(M.commission_estimate(ordinary), "age_days", "rule_code", "commission")
    assert got == {
        ("CARD_FEE", "current"): (150, "gp_CARD_0_180", Decimal("21.6")),
        ("CARD_CASHBACK", "current"): (150, "gp_CARD_0_180", 0),
        ("FX_SPREAD", "current"): (274, "gp_BANKING_181_365", Decimal("13.5")),
        ("WIRE_FEE", "current"): (274, "gp_BANKING_181_365", Decimal("4.5")),
        ("API_ONE_OFF", "current"): (None, "api_one_off", Decimal("7.5")),
        ("API_ONE_OFF", "future"): (None, "api_one_off", 9),
        ("API_ONE_OFF", "past_due"): (None, "api_one_off", Decimal("10.5")),
    }


@pytest.mark.parametrize("referrer, rule, commission", [(7, "special_direct", 36), (9, "special_non_direct", 18)])
def test_special_department_is_paid_by_who_referred_the_customer(spark, referrer, rule, commission):
    got = lines(M.commission_estimate(sources(spark, M.SPECIAL_DEPARTMENT, referrer)), "rule_code", "commission")
    assert got["CARD_FEE", "current"] == (rule, commission)


def test_payouts_of_every_owner_and_source(ordinary):
    got = {(r["owner_id"], str(r["line_month"]), r["source_type"]): (r["commission"], str(r["pay_date"])) for r in M.payout_schedule(ordinary).collect()}
    april, may = "2026-04-01", "2026-05-01"
    want = {
        (april, "revenue"): (Decimal("39.6"), "2026-05-12"), (april, "api_receipt"): (18, "2026-05-12"), (april, "api_receivable"): (0, "2026-05-12"),
        (may, "revenue"): (0, "2026-06-12"), (may, "api_receipt"): (0, "2026-06-12"), (may, "api_receivable"): (9, "2026-06-12"),
    }
    assert got == {(owner, *key): value for owner in (7, 8) for key, value in want.items()}


def table(spark, name, *rows):
    sch = schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in sch.fields) for r in rows], sch)


def test_closing_a_month_takes_in_what_the_estimate_leaves_out(spark, ordinary):
    def entered(id, line, tag, amount):
        return mutable(id=id, record="customer_ledger", account_id=11, product_line=line, tag=tag, statistics_time=APRIL, amount=money(amount))

    ledger = [entered(1, "BANKING", "OFFLINE_REFUND", 40), entered(2, "CARD", "INCOME_ADJUSTMENT_INCREASE", 20), entered(3, "CARD", "CASHBACK_ADJUSTMENT_INCREASE", 10)]
    deposit = mutable(id=1, account_id=11, action="DEPOSIT", status="Closed", origin_amount=money(100000), usd_rate=money(1), fee=money(1), create_time=ts("2026-04-10 00:00:00"))
    sale = dict(id=99, stat_date=d("2026-04-10"), account_id=11, category="CRYPTO", metric_code="SALE", provider="CHAIN", effective_revenue=200.0)
    src = ordinary.with_table("account_amounts", table(spark, "account_amounts", *ledger)).with_table("crypto_transfers", table(spark, "crypto_transfers", deposit))
    src = src.with_table("revenue", ordinary.raw("revenue").unionByName(table(spark, "revenue", sale)))
    store = M.SnapshotStore(spark, src.folder("closing"))
    other = M.snapshot_lines(ordinary, "2026-04-01", "2026-06-08")
    store.freeze(other)
    for _ in range(2):
        got = {(r["owner_id"], str(r["line_month"])): tuple(r)[2:] for r in M.close_months(src, store).collect()}
        # Card 180 + 20 - 10, bank 225 - 30 and 75 - 10, API 50, crypto 200 - 90; too young for a crypto rule.
        due = (6, 610, Decimal("45.9"), Decimal("47.1"))
        assert got == {(7, "2026-04-01"): due, (8, "2026-04-01"): due}
    frozen = {str(r["snapshot_date"]): r["count"] for r in store.lines(M.FROZEN).groupBy("snapshot_date").count().collect()}
    # April's lines are dated May 8th; the one of May, due later, and the earlier snapshot stand beside them.
    assert frozen == {"2026-05-08": 7, "2026-06-08": other.count() + 1}
    totals = {(r["owner_id"], str(r["snapshot_date"])): r["commission"] for r in store.totals().filter("line_month = '2026-04-01'").collect()}
    assert totals[7, "2026-05-08"] == Decimal("45.9") and totals[7, "2026-06-08"] == Decimal("47.1")


def test_bills_after_the_snapshot_are_priced_as_future_payouts(spark, ordinary):
    def billed(id, item, amount, created, settled="2026-05-01", category="API"):
        return dict(id=id, stat_date=d("2026-06-10"), account_id=11, category=category, metric_code=item, provider="API", effective_revenue=float(amount),
                    settlement_month=d(settled), create_time=ts(f"{created} 00:00:00"))

    rows = [
        billed(1, "API_ONE_OFF", 60, "2026-06-08"), billed(2, "API_ONE_OFF", 40, "2026-06-20"), billed(3, "API_MONTHLY", 30, "2026-06-10"),
        # Known at the snapshot, too late, of another month, and no API bill.
        billed(4, "API_ONE_OFF", 1000, "2026-06-07"), billed(5, "API_ONE_OFF", 1000, "2026-06-21"),
        billed(6, "API_ONE_OFF", 1000, "2026-06-10", "2026-04-01"), billed(7, "API_ONE_OFF", 1000, "2026-06-10", category="CARD"),
    ]
    got = lines(M.late_lines(ordinary.with_table("revenue", table(spark, "revenue", *rows))), "customer_id", "sales_id", "rev", "rule_code", "commission")
    assert got == {("API_ONE_OFF", "future"): (10, 7, 100, "api_one_off", 15), ("API_MONTHLY", "future"): (10, 7, 30, None, None)}
