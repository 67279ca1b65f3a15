"""Worked cases of the card fee, card group and card owner marts. All rows are invented."""

from tallyhouse.plans import marts as M
from tallyhouse.plans.context import Sources
from tables import money, mutable, write_tables


def test_card_fees_from_details_and_remarks(spark):
    def txn(id, fee, details, remarks=None):
        return mutable(id=id, account_id=10, card_id=1, provider="ISSUER", status="Closed", business_type="Consumption", fee=money(fee), special_source_data=details, remarks=remarks)

    rows = [txn(1, 3, '{"markupFee":1.5,"applePayFee":"2","settleFee":4}', "Cash ATM fee  "), txn(2, 50, '{"markupFee":0.5,"applePayFee":null}', "ATM fee refund"), txn(3, 70, '{"markupFee":')]
    src = Sources(spark, write_tables(spark, {"card_transactions": rows, "cards": [mutable(id=1, first_six="400000")]}))
    (r,) = M.card_fee_daily(src).collect()
    assert (r["first_six"], r["txn_count"], r["fx_fee"], r["wallet_fee"], r["settle_fee"], r["atm_fee"]) == ("400000", 3, 2, 2, 4, 3)


def test_card_group_movements(spark):
    def moved(id, amount, **kw):
        return mutable(**{**dict(id=id, record="card_group_transactions", account_id=10, business_type="GroupIn", status="Closed", fee=money(1), original_amount=amount), **kw})

    rows = [moved(1, money(5)), moved(2, None), moved(3, money(7), business_type=None), moved(4, money(9), record="card_wallet_transactions"), moved(5, money(9), delete_time=mutable()["create_time"])]
    src = Sources(spark, write_tables(spark, {"account_amounts": rows}))
    got = {r["business_type"]: (r["original_amount"], r["txn_count"], r["fee"]) for r in M.card_group_daily(src).collect()}
    assert got == {"GroupIn": (5, 2, 2), None: (7, 1, 1)}


def test_cards_once_for_each_owner(spark):
    src = Sources(spark, write_tables(spark, {
        "cards": [mutable(id=1, account_id=10), mutable(id=2, account_id=20), mutable(id=3, account_id=10, delete_time=mutable()["create_time"])],
        "accounts": [mutable(id=10), mutable(id=20)],
        "assignments": [mutable(id=1, account_id=10, sales_id=7, am_id=8), mutable(id=2, account_id=10, sales_id=8)],
    }))
    assert sorted((r["card_id"], r["owner_id"]) for r in M.owner_card_records(src).collect()) == [(1, 7), (1, 8)]
