"""One month of every vendor's bill, shared by hand between two customers.

Each vendor's rows come with others that must not count. All rows are invented.
"""

from decimal import Decimal

from tallyhouse.plans import vendors as V
from tallyhouse.plans.context import Sources
from tables import d, money, mutable, ts, write_tables

DAY = ts("2026-04-10 12:00:00")
IGNORED = 900_000  # an amount that would change every share


def made(**kw):
    return mutable(**{"create_time": DAY, **kw})


def numbered(rows):
    return [{"id": i, **r} for i, r in enumerate(rows, start=1)]


def card_txn(account, kind, status, amount):
    return made(account_id=account, provider="NETWORK", business_type=kind, status=status, usd_amount=money(amount), transaction_time=DAY)


def transfer(account, amount, kind, **kw):
    base = dict(account_id=account, business_type_detail=kind, usd_amount=money(amount), status="Closed", provider="PAYOUTCO", transfer_type="SUB_ACCOUNT_TO_PAYEE", settlement_currency="CNY")
    return made(**{**base, **kw})


def crypto(account, amount, action, rate=1, **kw):
    return made(**{"account_id": account, "origin_amount": money(amount), "usd_rate": money(rate), "action": action, "status": "Closed", "currency": "USDT", **kw})


def ledger(bills):
    at = ts("2026-03-31 16:00:00")  # the first instant of April at UTC+8
    return numbered([mutable(product_line="CARD", provider=p, tag=t, statistics_time=at, amount=money(a), detail="2026-04") for p, t, a in bills])


def test_every_vendor_bill_is_shared_by_its_own_usage(spark):
    wallet_out = dict(sender_type="WALLET", recipient_type="CHAIN")
    tables = {
        "card_transactions": [
            card_txn(1, "Consumption", "Closed", 300), card_txn(1, "Reversal", "Pending", 100), card_txn(1, "Credit", "Closed", -50),
            card_txn(1, "Credit", "Pending", -IGNORED), card_txn(2, "Consumption", "Pending", 50), card_txn(2, "Consumption", "Fail", IGNORED),
        ],
        "transfers": [
            transfer(1, 30, "PAYOUT"), transfer(2, 70, "PAYOUT"), transfer(1, IGNORED, "PAYOUT", status="Pending"),
            transfer(1, IGNORED, "PAYOUT", provider="BANK"), transfer(1, IGNORED, "PAYOUT", transfer_type="OTHER"),
            transfer(1, 20, "SETTLEMENT"), transfer(2, 80, "SETTLEMENT", provider="BANK"),
            transfer(1, IGNORED, "SETTLEMENT", settlement_currency="USD"), transfer(1, IGNORED, "SETTLEMENT", status="Failed"),
        ],
        "crypto_transfers": [
            crypto(1, 10, "SELL", 2), crypto(2, 80, "SELL"), crypto(1, IGNORED, "SELL", status="Pending"), crypto(1, IGNORED, "BUY"),
            crypto(1, 5, "SELL", currency="USDC"),
            crypto(1, 10, "WIRE_OUT", 4, extend_field='{"platform":"WIRE_A"}'), crypto(2, 60, "WIRE_IN", extend_field='{"platform":"WIRE_A"}'),
            crypto(1, IGNORED, "WIRE_IN", extend_field='{"platform":"ELSEWHERE"}'),
            crypto(1, 1, "WITHDRAW", **wallet_out), crypto(1, 1, "WITHDRAW", **wallet_out), crypto(2, 9, "WITHDRAW", **wallet_out),
            crypto(3, 9, "WITHDRAW", status="Pending", **wallet_out),
        ],
        "cards": [
            made(account_id=1, provider="ISSUER", form="VIRTUAL"),
            made(account_id=2, provider="ISSUER", form="VIRTUAL", delete_card_time=ts("2026-04-02 00:00:00")),
            made(account_id=2, provider="ISSUER", form="VIRTUAL", delete_card_time=ts("2026-03-20 00:00:00")),
            made(account_id=1, provider="NETWORK", form="PHYSICAL"), made(account_id=1, provider="NETWORK", form="PHYSICAL"),
            made(account_id=2, provider="NETWORK", form="PHYSICAL", delete_time=DAY),
        ],
        "account_records": [
            *[made(record="identity_requests", account_id=a, request_channel="IDCHECK", request_type="POST") for a in (1, 1, 1, 2)],
            made(record="identity_requests", account_id=2, request_channel="IDCHECK", request_type="GET"),
            made(record="identity_requests", account_id=2, request_channel="FACEMATCH", request_type="POST"),
            *[made(record="sub_accounts", account_id=a, provider="SUBACCT", status="Active") for a in (1, 1, 2)],
            made(record="sub_accounts", account_id=3, provider="SUBACCT", status="Closed"), made(record="sub_accounts", account_id=3, provider="BANK", status="Active"),
            made(record="sub_accounts", account_id=3, provider="SUBACCT", status="Active", create_time=ts("2026-05-01 00:00:00")),
            *[made(record="wallet_addresses", account_id=a, platform="WALLETHOST", enabled=True) for a in (1, 2)],
            made(record="wallet_addresses", account_id=3, platform="WALLETHOST", enabled=False), made(record="wallet_addresses", account_id=3, platform="CUSTODY", enabled=True),
        ],
        "account_amounts": [
            made(record="acquiring_clearings", account_id=a, clearing_date=d("2026-04-10"), amount_type=t, usd_amount=money(x))
            for a, t, x in [(1, "cost", 20), (2, "cost", 80), (1, "income", IGNORED)]
        ],
        "revenue": [
            dict(account_id=a, stat_date=d("2026-04-10"), category=c, provider=p, effective_revenue=float(x))
            for a, c, p, x in [(1, "ACQUIRING", "ACQ_A", 300), (2, "ACQUIRING", "ACQ_A", 100), (2, "ACQUIRING", "ACQ_B", IGNORED), (2, "CARD", "ACQ_A", IGNORED)]
        ],
    }
    bills = [(p, "CHANNEL_COST", 100) for p in ("CARDBANK", "PAYOUTCO", "FXBANK", "EXCHANGE", "WIRE_B-usdt", "WIRE_B-usdc", "IDCHECK", "ACQ_A", "ACQ_B")]
    bills += [("CUSTODY", "CHANNEL_COST", 300), ("PLASTIC", "CHANNEL_COST", 90), ("HOSTCO", "CHANNEL_COST", 300), ("HOSTCO", "CARD_CUSTOMIZATION_FEE", 30)]
    bills += [("WIRE_A", "VARIABLE_FEE", 100), ("WIRE_A", "FIXED_FEE", 60), ("SUBACCT", "CHANNEL_COST", 60), ("WALLETHOST", "CHANNEL_COST", 60)]
    bills += [("CARDBANK", "INCOME_REBATE", IGNORED), ("HOSTCO", "ACTUAL_COST", IGNORED)]
    folder = write_tables(spark, {**{t: numbered(rows) for t, rows in tables.items()}, "monthly_ledger": ledger(bills), "accounts": [], "assignments": []})

    got = {}
    for r in V.allocate_vendors(Sources(spark, folder), V.RULES + V.SEPARATE_RULES).collect():
        got.setdefault((r["provider"], r["tag"], r["account_id"]), []).append(r["cost"])
    shares = {
        # one day's row for each customer
        "CARDBANK": (75, 25), "PAYOUTCO": (30, 70), "FXBANK": (20, 80), "EXCHANGE": (20, 80), "WIRE_B-usdt": (20, 80), "WIRE_B-usdc": (100, None),
        "IDCHECK": (75, 25), "ACQ_A": (75, 25), "ACQ_B": (20, 80), ("WIRE_A", "VARIABLE_FEE"): (40, 60),
    }
    daily = {
        # the same cost on each of April's 30 days
        "CUSTODY": (5, 5), "PLASTIC": (2, 1), "HOSTCO": (5, 5), ("HOSTCO", "CARD_CUSTOMIZATION_FEE"): (Decimal("0.5"), Decimal("0.5")),
        ("WIRE_A", "FIXED_FEE"): (1, 1), "SUBACCT": (1, 1), "WALLETHOST": (1, 1),
    }
    want = {}
    for rows, days in ((shares, 1), (daily, 30)):
        for key, costs in rows.items():
            key = key if isinstance(key, tuple) else (key, "CHANNEL_COST")
            want |= {(*key, account): [cost] * days for account, cost in enumerate(costs, start=1) if cost is not None}
    assert got == want


def test_a_bill_without_usage_is_shared_equally_where_the_vendor_allows_it(spark):
    folder = write_tables(spark, {
        "transfers": numbered([transfer(1, 0, "PAYOUT"), transfer(2, 0, "PAYOUT"), transfer(2, 0, "SETTLEMENT")]),
        "crypto_transfers": numbered([crypto(1, 0, "WIRE_OUT", extend_field='{"platform":"WIRE_A"}')]),
        "monthly_ledger": ledger([("PAYOUTCO", "CHANNEL_COST", 100), ("WIRE_A", "VARIABLE_FEE", 100)]), "accounts": [], "assignments": [],
    })
    src = Sources(spark, folder)
    assert {r["account_id"]: r["cost"] for r in V.payout_cost(src).collect()} == {1: 50, 2: 50}
    assert V.wire_cost(src).count() == 0
