"""Risk scores, tags, balance statements, on-chain transfers and ledger adjustments on small worked tables."""

from tallyhouse.plans import commission
from tallyhouse.plans.context import Sources
from helpers import spark_rows
from tables import money, mutable, ts, write_tables


def records(kind, *rows):
    return [mutable(id=i + 1, record=kind, **row) for i, row in enumerate(rows)]


def test_ledger_adjustments_by_sign_and_top_level_customer(spark):
    entry = lambda i, tag, amount: mutable(id=i, record="customer_ledger", account_id=2, product_line="CARD", tag=tag, amount=money(amount), statistics_time=ts("2026-04-30 16:00:00"))
    bill = lambda i, code, amount: {"id": i, "account_id": 1, "category": "CARD", "metric_code": code, "stat_date": ts("2026-05-09").date(), "effective_revenue": amount}
    folder = write_tables(spark, {
        "accounts": [mutable(id=1), mutable(id=2, root_id=1)],
        "revenue": [bill(1, "CARD_FEE", 100.0), bill(2, "CARD_CASHBACK", 20.0), bill(3, "CARD_FEE", float("nan"))],
        "account_amounts": [entry(1, "OFFLINE_API_INCOME", 7), entry(2, "OFFLINE_REFUND", 3), entry(3, "INCOME_ADJUSTMENT_DECREASE", 10), entry(4, "CASHBACK_ADJUSTMENT_INCREASE", 5), entry(5, "OTHER", 99)],
    })
    assert spark_rows(commission.ledger_adjustments(Sources(spark, folder))) == [("2026-05-01", 1, "CARD", 100.0, 7.0, -10.0, 3.0, 20.0, 5.0, 94.0, 25.0)]
