"""Worked months of the network, processor and rebate card channels: every count, fee and cost by hand.

Each event occurs at least once, so a change of any rate or condition changes a
figure here. All rows are invented.
"""

import json
from decimal import Decimal

import pytest

from tallyhouse.plans import costs as C
from tallyhouse.plans import network as N
from tallyhouse.plans import processor as P
from tallyhouse.plans.context import Sources
from tables import d, money, mutable, ts, write_tables

NOON = ts("2026-03-10 12:00:00")
BILLED_MARCH = ts("2026-02-28 16:00:00")  # the first instant of March at UTC+8
OWNERS = [mutable(id=1, account_id=10, sales_id=7, am_id=8)]
ACCOUNTS = [mutable(id=10), mutable(id=20)]


def bill(id, provider, tag, amount):
    return mutable(id=id, product_line="CARD", provider=provider, tag=tag, statistics_time=BILLED_MARCH, amount=money(amount), detail="2026-03")


def by(df, *keys):
    return {tuple(str(r[k]) if k == "report_date" else r[k] for k in keys): r for r in df.collect()}


def figures(row, names):
    return {n: row[n] for n in names if row[n] != 0}


MASTER, VISA, OTHER_VISA = 100, 200, 300
CLEARING, REVERSAL, REFUND = "authorization.clearing", "authorization.reversal", "refund.clearing"

# card, country, settlement type, billed amount, then what differs from an approved purchase
NETWORK_ROWS = [
    (MASTER, "US", CLEARING, -100, {}),
    (MASTER, "FR", CLEARING, -200, {}),
    (VISA, "US", CLEARING, -300, {}),
    (VISA, "FR", CLEARING, -400, {}),
    (MASTER, "FR", REVERSAL, 50, {"reason": "APPROVE"}),
    (VISA, "FR", REVERSAL, 50, {"reason": "APPROVE"}),
    (VISA, "US", REVERSAL, 50, {"reason": "APPROVE"}),
    (VISA, "FR", REVERSAL, 50, {"reason": "DECLINE"}),  # an authorization, but no reversal
    (MASTER, "US", CLEARING, -1, {"codes": "2000, 1010", "response": None}),
    (MASTER, "FR", CLEARING, -1, {"codes": "1010", "response": None}),
    (VISA, "US", CLEARING, -1, {"codes": "1010", "response": None}),
    (VISA, "FR", CLEARING, -1, {"codes": "1010", "response": None}),
    (VISA, "FR", CLEARING, -1, {"codes": "1010", "response": "DECLINE"}),  # a declined verification is none
    (MASTER, "US", CLEARING, -1, {"response": "DECLINE"}),
    (MASTER, "FR", REFUND, 20, {"type": "Credit"}),
    (VISA, "FR", REFUND, 30, {"type": "Credit"}),
    (MASTER, "US", REFUND, 10, {"type": "Credit"}),
    (MASTER, "US", CLEARING, -1000, {"by_source": True}),  # counts as an authorization, adds no volume
    (MASTER, "US", CLEARING, -9999, {"merchant": "PAYOUTPFX 12"}),  # a payout, left out
    (OTHER_VISA, "US", CLEARING, -315, {"account": 20}),
]
# card, merchant country, request, response
AUTHORIZATIONS = [
    ("m", "FRA", "Purchase", "DECLINE"),
    ("v", "FRA", "Purchase", "DECLINE"),
    ("v", "USA", "Purchase", "DECLINE"),
    ("m", "FRA", "Account Verification", "DECLINE"),
    ("v", "FRA", "Account Verification", "DECLINE"),
    ("m", "USA", "Account Verification", "DECLINE"),
    ("m", "FRA", "Purchase Advice", "DECLINE"),
    ("m", None, "Purchase", "DECLINE"),
    ("m", "FRA", "Purchase", "APPROVED"),
]


@pytest.fixture(scope="module")
def network(spark):
    txns, settlements = [], []
    for i, (card, country, kind, amount, more) in enumerate(NETWORK_ROWS, start=1):
        txns.append(mutable(
            id=i, source_id=f"S{i}", account_id=more.get("account", 10), card_id=card, status="Closed", provider="NETWORK",
            business_type=more.get("type", "Consumption"), transaction_time=NOON, original_completion_time=NOON,
            country=country, merchant_name=more.get("merchant", "shop"), business_code_list=more.get("codes"),
        ))
        raw = {"txnLocation": f"SOMEWHERE {country}", "responseCode": more.get("response", "APPROVE"), "reasonCode": more.get("reason"), "postDate": "2026-03-10"}
        key = {"transaction_id": f"S{i}"} if more.get("by_source") else {"card_transaction_id": i}
        settlements.append(mutable(id=i, provider="NETWORK", transaction_type=kind, billing_amount=float(amount), raw_data=json.dumps(raw), **key))
    # A second clearing of one purchase adds volume and no authorization.
    settlements.append({**settlements[1], "id": 99, "billing_amount": -5.0})
    auths = [
        dict(auth_txn_guid=f"a{i}", card_proxy=card, trans_date_time="03/10/2026 01:00:00 PM", merchant_country=country, request_description=request, response_code=response, extract_month="2026-03")
        for i, (card, country, request, response) in enumerate(AUTHORIZATIONS)
    ]
    cards = [(MASTER, 10, "m", "MASTER"), (VISA, 10, "v", "VISA"), (OTHER_VISA, 20, "w", "VISA")]
    return Sources(spark, write_tables(spark, {
        "card_transactions": txns, "settlements": settlements, "authorizations": auths, "accounts": ACCOUNTS, "assignments": OWNERS,
        "cards": [mutable(id=i, account_id=a, token=t, type=o, provider="NETWORK") for i, a, t, o in cards],
        "monthly_ledger": [bill(1, "NETWORK", "CHANNEL_COST", 3100), bill(2, "NETWORK", "ACTUAL_COST", "45.839")],
    }))


def test_network_counts_and_volumes(network):
    daily = by(N.network_daily(network), "report_date", "account_id", "sales_id", "am_id")
    assert set(daily) == {("2026-03-10", 10, 7, 8), ("2026-03-10", 20, None, None), ("2026-03-01", 10, 7, 8)}
    row = daily["2026-03-10", 10, 7, 8]
    assert figures(row, N.AUTH_COUNTS) == {
        "m_dom_auth_count": 2, "m_int_auth_count": 2, "v_dom_auth_count": 2, "v_int_auth_count": 3,
        "m_int_reversal_count": 1, "v_int_reversal_count": 1, "dom_reversal_count": 1,
        "av_m_dom_count": 1, "av_m_int_count": 1, "av_v_dom_count": 1, "av_v_int_count": 1,
    }
    assert figures(row, N.REFUND_COUNTS) == {c: 1 for c in N.REFUND_COUNTS}
    assert figures(row, N.DECLINE_COUNTS) == {c: 1 for c in N.DECLINE_COUNTS}
    assert figures(row, N.VOLUMES) == {
        "m_dom_clearing_vol": 90, "m_int_clearing_vol": 185, "v_dom_clearing_vol": 300, "v_int_clearing_vol": 370, "total_net_amount": 945, "cashback_base": 945,
    }
    assert row["cashback"] == Decimal("19.4416")
    assert daily["2026-03-01", 10, 7, 8]["active_card_count"] == 2


@pytest.mark.parametrize("part, names", [
    (N.network_auth_counts, N.AUTH_COUNTS), (N.network_refund_counts, N.REFUND_COUNTS), (N.network_net_volume, N.VOLUMES), (N.network_decline_counts, N.DECLINE_COUNTS),
])
def test_network_parts_equal_their_columns_of_the_daily_fact(network, part, names):
    grain = ["report_date", "account_id"]
    alone = {k: figures(r, names) for k, r in by(part(network), *grain).items()}
    daily = {k: figures(r, names) for k, r in by(N.network_daily(network), *grain).items()}
    assert {k: v for k, v in alone.items() if v} == {k: v for k, v in daily.items() if v}


def test_network_cost(network):
    cost = by(N.network_cost_daily(network), "report_date", "account_id")
    got = {k: (r["event_cost"], r["volume_fee"], r["fixed_fee"], r["cost"]) for k, r in cost.items()}
    assert got == {
        # Authorizations 2.7630, verifications 1.1430, volumes 7.0145, reversals 1.6110, refunds 1.0705, declines 2 x 0.8055.
        # A day's part of the bill is 100, shared 945 to 315.
        ("2026-03-10", 10): (Decimal("15.2130"), Decimal("5.1975"), 75, Decimal("95.4105")),
        ("2026-03-10", 20): (Decimal("0.5765"), Decimal("1.7325"), 25, Decimal("27.3090")),
        ("2026-03-01", 10): (Decimal("0.2"), 0, 0, Decimal("0.2")),
    }


def test_network_statement_and_calibration(network):
    lines = {r["line"]: (r["base"], r["amount"]) for r in C.network_fee_statement(network).collect()}
    assert lines["v_dom_auth_count"] == (3, Decimal("0.2175")) and lines["active_card_count"] == (2, Decimal("0.2"))
    assert lines["volume_fee"][1] == Decimal("6.93") and lines["fixed_fee"][1] == 100 and lines["TOTAL"][1] == Decimal("122.9195")
    (r,) = C.channel_rate_calibration(network).collect()
    assert (r["provider"], str(r["month"]), r["computed"], r["rate"], r["repriced"], r["gap"]) == (
        "NETWORK", "2026-03-01", Decimal("22.9195"), 2, Decimal("45.8390"), Decimal("22.9195"))


@pytest.fixture(scope="module")
def processor(spark):
    day = ts("2026-03-05 09:00:00")

    def txn(id, kind, amount, data):
        return mutable(id=id, account_id=10, provider="PROCESSOR", status="Closed", business_type=kind, transaction_time=day, usd_amount=money(amount), special_source_data=data)

    def settled(id, kind, amount, country):
        raw = json.dumps({"merchantInfo": {"country": country}})
        return mutable(id=id, provider="PROCESSOR", card_hash_id="p", transaction_type=kind, billing_amount=float(amount), settlement_day=d("2026-03-05"), raw_data=raw)

    messages = [("0100", "card", "000000000000"), ("0100", "token", "000000000000"), ("0620", "card", "000000000100"), ("0400", "card", "000000000100")]
    return Sources(spark, write_tables(spark, {
        "card_transactions": [
            txn(1, "Consumption", 80, '{"code":[2002]}'),
            txn(2, "Consumption", 20, '{"code":[2002,1103]}'),
            txn(3, "Consumption", 7, None),
            txn(4, "Reversal", -5, '{"code":[2002]}'),
            txn(5, "Reversal", 0, '{"code":[2002]}'),
        ],
        "settlements": [settled(1, CLEARING, -100, "USA"), settled(2, CLEARING, -50, "CAN"), settled(3, REFUND, 30, "CAN"), settled(4, REVERSAL, 70, "USA")],
        "processor_messages": [
            dict(id=i, primary_account_number="p", mti=m, message_source=s, transaction_amount=a, message_time=day, create_time=day) for i, (m, s, a) in enumerate(messages)
        ],
        "cards": [
            mutable(id=1, account_id=10, token="p", provider="PROCESSOR", create_time=day),
            mutable(id=2, account_id=20, token="q", provider="PROCESSOR", create_time=ts("2026-01-15 00:00:00"), delete_card_time=ts("2026-03-20 00:00:00")),
            mutable(id=3, account_id=20, token="r", provider="ISSUER"),
        ],
        "monthly_ledger": [bill(1, "PROCESSOR", "CHANNEL_COST", 500), bill(2, "PROCESSOR", "PLATFORM_FEE", 100)],
        "accounts": ACCOUNTS, "assignments": OWNERS,
    }))


def test_processor_daily(processor):
    daily = by(P.processor_daily(processor), "report_date", "account_id")
    assert figures(daily["2026-03-05", 10], P.DAILY_COUNTS + P.DAILY_AMOUNTS + ["net_amount"]) == {
        "clearing_count": 2, "clearing_amount": 150, "refund_count": 1, "refund_amount": 30, "net_amount": 120, "non_us_amount": 50,
        "billable_auth_count": 1, "reversal_count": 1, "consumption_volume": 107,
        "new_card_count": 1, "live_card_count": 1, "signature_count": 3, "verification_count": 1,
    }
    cards = {k: (r["new_card_count"], r["live_card_count"]) for k, r in daily.items()}
    assert cards == {
        ("2026-01-15", 20): (1, 1), ("2026-02-01", 20): (0, 1), ("2026-03-01", 20): (0, 1),
        ("2026-03-05", 10): (1, 1), ("2026-04-01", 10): (0, 1), ("2026-05-01", 10): (0, 1), ("2026-06-01", 10): (0, 1),
    }


def test_processor_fees_and_cost(processor):
    fees = {(r["pool"], r["account_id"]): r["fixed_fee"] for r in P.processor_fixed_fees(processor).filter("month(report_date) = 3 and fixed_fee != 0").collect()}
    assert fees == {
        ("channel", 10): 500, ("platform", 10): 50, ("platform", 20): 50,
        ("subscription", 10): 7900, ("subscription", 20): 7900, ("signature", 10): Decimal("0.12"),
    }
    cost = {k: (r["variable_cost"], r["cost"]) for k, r in by(P.processor_cost_daily(processor), "report_date", "account_id").items()}
    # Amounts 2.40 + 0.48 + 0.50 + 0.0107; events 0.20 + 0.10 + 0.10 + 0.20 + 0.09; cards 0.175 + 0.095.
    assert cost["2026-03-05", 10] == (Decimal("4.3507"), Decimal("8454.4707"))
    assert cost["2026-03-01", 20] == (Decimal("0.0950"), Decimal("7950.0950"))
    assert cost["2026-01-15", 20] == (Decimal("0.2700"), Decimal("15800.2700"))


def test_rebates_and_their_bill(spark):
    rows = [(1, 10, 1000, "US"), (2, 10, 200, "FR"), (3, 10, 100, None), (4, 20, 4300, "USA")]
    src = Sources(spark, write_tables(spark, {
        "card_transactions": [mutable(id=i, account_id=a, provider="REBATE") for i, a, _, _ in rows],
        "settlements": [
            mutable(id=i, card_transaction_id=i, provider="REBATE", billing_amount=float(x), settlement_day=d("2026-03-05"),
                    raw_data=json.dumps({"merchantData": {"location": {"country": c}}}))
            for i, _, x, c in [*rows, (5, None, 77, "US")]  # the last matches no transaction
        ],
        "monthly_ledger": [bill(1, "REBATE", "CHANNEL_COST", 86)],
        "accounts": ACCOUNTS, "assignments": OWNERS,
    }))
    rebates = {k: (r["rebate_base"], r["rebate"]) for k, r in by(P.rebate_daily(src), "account_id", "sales_id").items()}
    assert rebates == {(10, 7): (1300, Decimal("21.5")), (20, None): (4300, Decimal("21.5"))}
    assert {k: r["cost"] for k, r in by(P.rebate_fixed_fee(src), "account_id").items()} == {(10,): 43, (20,): 43}
