"""Worked cases of issuer cost, profit, customer profiles, owner profit and the audits. All rows are invented."""

from decimal import Decimal

import pytest

from tallyhouse.plans import accounts as A
from tallyhouse.plans import audits as K
from tallyhouse.plans import commission as CM
from tallyhouse.plans import costs as C
from tallyhouse.plans import issuer as I
from tallyhouse.plans import marts as M
from tallyhouse.plans.context import Sources
from tables import d, money, mutable, ts, write_tables

NOON = ts("2026-04-10 12:00:00")
APRIL = ts("2026-03-31 16:00:00")  # the first instant of April at UTC+8
EMPTY = ["card_transactions", "settlements", "authorizations", "cards", "processor_messages", "transfers", "crypto_transfers", "revenue", "monthly_ledger", "accounts", "assignments"]


def sources(spark, **tables):
    return Sources(spark, write_tables(spark, {**{t: [] for t in EMPTY}, **tables}))


def purchase(id, account, amount, country):
    return mutable(id=id, account_id=account, provider="ISSUER", business_type="Consumption", status="Closed", transaction_time=NOON,
                   usd_amount=money(amount), country=country, special_source_data='{"code":{"2002":"y"}}')


def entry(id, provider, tag, amount):
    return mutable(id=id, provider=provider, tag=tag, statistics_time=APRIL, amount=money(amount), detail="2026-04")


@pytest.fixture(scope="module")
def april(spark):
    return sources(
        spark,
        card_transactions=[purchase(1, 10, 100, "FR"), purchase(2, 20, 300, "FR"), purchase(3, 10, 20, "HK")],
        accounts=[mutable(id=10, account_type="API", verified_name=" Ada Ltd "), mutable(id=11, root_id=10), mutable(id=20)],
        assignments=[mutable(id=1, account_id=10, sales_id=7, am_id=8)],
        monthly_ledger=[entry(1, "ISSUER", "CHANNEL_COST", 100), entry(2, "ISSUER", "ISSUER_VRM_RATE", 2), entry(3, "PAYOUTCO", "CHANNEL_COST", 50)],
        transfers=[
            mutable(id=1, account_id=10, business_type_detail="PAYOUT", transfer_type="SUB_ACCOUNT_TO_PAYEE", provider="PAYOUTCO", status="Closed", usd_amount=money(5), create_time=NOON),
            mutable(id=2, account_id=11, business_type_detail="INBOUND", provider="BANK", status="Closed", usd_amount=money(5001), create_time=ts("2026-04-02 00:00:00")),
        ],
        revenue=[dict(id=1, stat_date=d("2026-04-10"), account_id=10, category="CARD", effective_revenue=100.0)],
    )


def test_issuer_cost(april):
    got = {r["account_id"]: (r["variable_cost"], r["fixed_fee"], r["cost"], r["rebate"]) for r in I.issuer_cost_daily(april).collect()}
    assert got == {
        # 2.46 for the purchase abroad, the 0.09 for it once more as April's rate is 2, and 0.045 at home; the bill by incentive 1.18 to 3.54.
        10: (Decimal("2.595"), 25, Decimal("27.595"), Decimal("3.18")),
        20: (Decimal("6.415"), 75, Decimal("81.415"), Decimal("9.54")),
    }


def test_cost_summaries_and_statement(april):
    assert {r["channel"]: r["cost"] for r in C.channel_cost_summary(april).collect()} == {
        "NETWORK": 0, "ISSUER": Decimal("109.01"), "PROCESSOR": 0, "REBATE": 0, "TOTAL": Decimal("109.01")}
    months = C.monthly_cost_and_rebate(april)
    assert months.count() == 48
    assert [(str(r["month"]), r["channel"], r["cost"], r["rebate"], r["net"]) for r in months.filter("cost != 0 or rebate != 0").collect()] == [
        ("2026-04-01", "ISSUER", Decimal("109.01"), Decimal("12.72"), Decimal("96.29"))]
    lines = {r["line"]: (r["base"], r["amount"]) for r in C.issuer_fee_statement(april).collect()}
    assert lines["vrm"] == (Decimal("0.18"), Decimal("0.36")) and lines["service"] == (Decimal("1.705"), Decimal("1.705"))
    assert lines["interchange_rebate"][1] == 8 and lines["incentive_rebate"][1] == Decimal("4.72") and lines["fixed_fee"][1] == 100


def test_interchange_by_customer_class(april):
    got = {(r["customer_class"], r["channel"]): r["income"] for r in C.interchange_metrics(april).collect()}
    api, other = Decimal("3.18"), Decimal("9.54")
    assert got == {("API", "ISSUER"): api, ("API", "ALL"): api, ("OTHER", "ISSUER"): other, ("OTHER", "ALL"): other, ("ALL", "ALL"): api + other}


def test_total_cost_and_profit(april):
    cost = {r["account_id"]: (r["card_cost"], r["banking_cost"], r["total_cost"]) for r in C.total_cost_daily(april).collect()}
    assert cost == {10: (Decimal("27.595"), 50, Decimal("77.595")), 20: (Decimal("81.415"), 0, Decimal("81.415"))}
    profit = {(r["account_id"], r["category"]): (r["gross_profit"], r["gross_margin"]) for r in C.gross_profit_daily(april).collect()}
    assert profit == {(10, "CARD"): (Decimal("72.405"), Decimal("0.72405")), (10, "BANKING"): (-50, 0), (20, "CARD"): (Decimal("-81.415"), 0)}


def test_account_profile_includes_the_activity_of_children(april):
    profiles = {r["customer_id"]: r for r in A.account_profile(april).collect()}
    assert set(profiles) == {10, 20}
    r, deposited = profiles[10], ts("2026-04-02 00:00:00")
    assert (r["verified_name"], r["child_count"], r["card_activation_time"]) == ("Ada Ltd", 1, NOON)
    assert (r["transfer_activation_time"], r["deposit_threshold_time"], r["crypto_activation_time"]) == (deposited, deposited, None)


def test_owner_profit_is_what_fees_exceed_the_cost_by(spark):
    def transfer(id, fee, kind="INBOUND", provider=M.PROFIT_BANKS[0], spread=None):
        conversion = spread and ("EUR", "Closed", money(spread))
        return mutable(id=id, account_id=10, status="Closed", business_type_detail=kind, provider=provider, usd_amount=money(1000), fee=money(fee), usd_rate=money(1), conversion=conversion)

    def crypto(id, action, fee):
        return mutable(id=id, account_id=10, status="Closed", action=action, hidden=False, currency="USDT", origin_amount=money(1000), settlement_amount=money(0),
                       fee=money(fee), fee2=money(0), cross_chain_fee=money(0), usd_rate=money(1))

    src = sources(
        spark, accounts=[mutable(id=10)], assignments=[mutable(id=1, account_id=10, sales_id=7)],
        transfers=[transfer(1, 10), transfer(2, "0.1"), transfer(3, 10, provider="ELSEWHERE"), transfer(4, 0, "FX_CONVERSION", spread=5), transfer(5, 0, "FX_CONVERSION", spread="0.5")],
        crypto_transfers=[crypto(1, "SELL", 5), crypto(2, "SELL", "0.1"), crypto(3, "WIRE_OUT", 40), crypto(4, "WIRE_IN", 20)],
    )
    (r,) = M.owner_transfer_profit(src).collect()
    assert (r["owner_id"], r["inbound_profit"], r["fx_profit"]) == (7, Decimal("9.5"), 4)
    crypto_profit = {r["action"]: (r["sale_profit"], r["wire_profit"]) for r in M.owner_crypto_profit(src).collect()}
    assert crypto_profit == {"SELL": (Decimal("4.1"), 0), "WIRE_OUT": (0, 15), "WIRE_IN": (0, 0)}


def test_audits_find_what_is_wrong_and_nothing_else(spark):
    def txn(id, at, amount=100, **kw):
        at = ts(at)
        return mutable(**{**dict(id=id, account_id=10, card_id=1, provider="NETWORK", business_type="Consumption", status="Closed", transaction_time=at, original_completion_time=at,
                                 source_id=f"S{id}", country="US", usd_amount=money(amount)), **kw})

    def settled(id, txn_id, provider, updated, version=1, amount=-10.0, raw='{"responseCode":"APPROVE","txnLocation":"US"}'):
        return mutable(id=id, card_transaction_id=txn_id, provider=provider, transaction_type="authorization.clearing", billing_amount=amount, settlement_day=d("2026-04-10"),
                       raw_data=raw, update_time=ts(updated), version=version)

    twice = txn(3, "2026-04-11 08:00:00")
    noon = ts("2026-04-10 12:00:00")
    src = sources(
        spark,
        card_transactions=[txn(1, "2026-04-10 09:00:00"), txn(2, "2026-04-10 15:00:00"), twice, twice, txn(4, "2026-04-12 08:00:00", delete_time=noon), txn(5, "2026-04-13 08:00:00", provider="REBATE")],
        settlements=[
            settled(1, 1, "NETWORK", "2026-04-10 00:00:00"), settled(1, 1, "NETWORK", "2026-04-12 00:00:00", version=2), settled(2, 2, "NETWORK", "2026-04-12 00:00:00"),
            settled(3, 5, "REBATE", "2026-04-12 00:00:00", amount=-1000.0, raw='{"merchantData":{"location":{"country":"US"}}}'),
        ],
        cards=[mutable(id=1, account_id=10, token="m", type="MASTER", provider="NETWORK")], accounts=[mutable(id=10)],
        assignments=[mutable(id=1, account_id=10, sales_id=7, delete_time=noon), mutable(id=2, account_id=10, sales_id=9, create_time=noon)],
    )
    # The owner changes at noon, so the day has a row for each.
    assert [(str(r["report_date"]), r["account_id"], r["owner_sets"], r["row_count"]) for r in K.grain_conflicts(src).collect()] == [("2026-04-10", 10, 2, 2)]
    assert {str(r["update_date"]): (r["source_count"], r["target_count"], r["gap"]) for r in K.daily_count_gap(src).collect()} == {"2026-04-10": (1, 0, 1), "2026-04-12": (3, 3, 0)}
    report = K.divergence_report(src).collect()
    assert {str(r["period_start"]): r["flag"] for r in report if r["level"] == "day"} == {"2026-04-10": "ok", "2026-04-11": "inflated", "2026-04-12": "missing", "2026-04-13": "ok"}
    (total,) = [r for r in report if r["level"] == "total"]
    assert (total["source_amount"], total["target_amount"], str(total["first_inflated_day"])) == (600, 400, "2026-04-11")
    assert [(r["provider"], r["signed_sum"], r["pool_amount"], r["profit_effect"]) for r in CM.rebate_sign_audit(src).collect()] == [("REBATE", -20, 20, 40)]


def test_cost_jump_by_writer_with_the_volume_that_exclusions_take_out(spark):
    def write(id, writer, updated, **costs):
        return mutable(id=id, record="network_daily_writes", account_id=10, report_date=d("2026-04-10"), writer=writer, update_time=ts(updated), **{k: money(v) for k, v in costs.items()})

    src = sources(
        spark,
        account_amounts=[write(1, "daily_refresh", "2026-04-11 00:00:00", event_cost=1, volume_fee=2), write(2, "daily_refresh", "2026-06-15 00:00:00", fixed_fee=4), write(3, None, "2026-04-11 00:00:00", event_cost=8)],
        settlements=[mutable(id=i, provider=p, billing_amount=-30.0, settlement_day=d("2026-04-20")) for i, p in ((1, "NETWORK"), (2, "NETWORK"), (3, "REBATE"))],
        linked_records=[dict(id=i, record="settlement_exclusions", settlement_id=i) for i in (1, 3)],
    )
    columns = ["row_count", "cost", "recent_rows", "recent_cost", "excluded_settlements", "excluded_volume"]
    assert {r["writer"]: tuple(r[c] for c in columns) for r in K.cost_jump_audit(src).collect()} == {"daily_refresh": (2, 7, 1, 4, 1, 30), None: (1, 8, 0, 0, 1, 30)}
