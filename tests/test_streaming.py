"""Streaming jobs: results equal the batch rule, late lower versions never win, restarts resume."""

import os
import tempfile
from decimal import Decimal

from tallyhouse.plans import processor as P
from tallyhouse.plans.accounts import account_profile
from tallyhouse.plans.audits import settlement_mirror_rows
from tallyhouse.plans.context import Sources
from tallyhouse.sources.schemas import schema
from tallyhouse.streaming import jobs
from tallyhouse.streaming.changefeed import FIRST_PARTS, KeyedTable, latest_rows
from helpers import spark_rows
from tables import d, money, mutable, ts, write_tables


def _settlement(**kw):
    base = mutable(
        id=1, transaction_id="S1", card_transaction_id=1, card_hash_id="tok", provider="PROCESSOR",
        transaction_type="authorization.clearing", billing_amount=-10.0, settlement_day=d("2026-03-01"),
        raw_data='{"merchantInfo":{"country":"USA"}}',
    )
    base.update(kw)
    return base


def _feed(spark, batches):
    """A source folder holding one Parquet file per delivered batch, in delivery order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(root, "settlements.parquet")
    sch = schema("settlements")
    for i, rows in enumerate(batches):
        data = [tuple(r.get(f.name) for f in sch.fields) for r in rows]
        spark.createDataFrame(data, sch).coalesce(1).write.parquet(os.path.join(feed, f"batch={i:03d}"))
    return root, feed


def test_delete_survives_late_lower_version(spark):
    deleted = _settlement(version=3, update_time=ts("2026-03-03 00:00:00"), delete_time=ts("2026-03-03 00:00:00"))
    late = _settlement(version=2, update_time=ts("2026-03-02 00:00:00"), billing_amount=-99.0)
    other = _settlement(id=2, version=1)
    root, _ = _feed(spark, [[deleted, other], [late, other]])
    out = {r["id"]: r for r in jobs.settlement_mirror_stream(spark, root, max_files=1).collect()}
    assert out[1]["is_deleted"] and out[1]["version"] == 3
    assert not out[2]["is_deleted"]


def test_restart_resumes_without_loss_or_double_apply(spark):
    first = [_settlement(id=i, version=1) for i in range(1, 4)]
    root, feed = _feed(spark, [first])
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    jobs.settlement_mirror_stream(spark, root, folder=folder, max_files=1)
    # More deliveries arrive after a stop; the job restarts from its checkpoint.
    later = [_settlement(id=2, version=2, billing_amount=-20.0), _settlement(id=4, version=1)]
    sch = schema("settlements")
    spark.createDataFrame([tuple(r.get(f.name) for f in sch.fields) for r in later], sch).coalesce(1).write.parquet(os.path.join(feed, "batch=001"))
    out = jobs.settlement_mirror_stream(spark, root, folder=folder, max_files=1)
    rows = {r["id"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4] and rows[2]["billing_amount"] == -20.0
    expected = settlement_mirror_rows(spark.read.schema(sch).parquet(feed)).select(*out.columns)
    assert spark_rows(out) == spark_rows(expected)


def test_streams_equal_batch_on_sample_tables(spark, sf001):
    mirror = jobs.settlement_mirror_stream(spark, sf001)
    expected = settlement_mirror_rows(spark.read.schema(schema("settlements")).parquet(os.path.join(sf001, "settlements.parquet")))
    assert spark_rows(mirror) == spark_rows(expected.select(*mirror.columns))

    detail = jobs.processor_settlement_stream(spark, sf001)
    batch = P.processor_settlement_detail(Sources(spark, sf001)).select(*detail.columns)
    assert spark_rows(detail) == spark_rows(batch)


def test_deposit_stream_rule_differs_from_threshold(spark):
    rows = [
        mutable(id=i, account_id=1, business_type_detail="DEPOSIT", currency="USD", status="Closed", fee=Decimal("0"),
                usd_rate=Decimal("1"), usd_amount=Decimal(a), create_time=ts(f"2026-01-0{i} 00:00:00"))
        for i, a in [(1, "3000"), (2, "2000"), (3, "1")]
    ]
    folder = write_tables(spark, {"transfers": rows, "accounts": [mutable(id=1)]})
    out = jobs.deposit_activation_stream(spark, folder).collect()
    assert len(out) == 1 and out[0]["stream_activation_time"] == ts("2026-01-01 00:00:00")
    assert out[0]["deposit_total"] == Decimal("5001.0000")


def test_deposit_that_leaves_closed_stops_counting(spark):
    deposit = mutable(id=1, account_id=7, business_type_detail="DEPOSIT", provider="BANK_A", currency="USD", status="Closed", usd_amount=money(6000), fee=money(0), usd_rate=money(1))
    other = {**deposit, "id": 2, "usd_amount": money(4000)}
    root = write_tables(spark, {"accounts": [mutable(id=7)], "transfers": []})
    feed, sch = os.path.join(root, "transfers.parquet"), schema("transfers")
    for batch in ([deposit, other], [{**deposit, "status": "Failed", "version": 2, "update_time": ts("2026-02-01 00:00:00")}]):
        spark.createDataFrame([tuple(r.get(f.name) for f in sch.fields) for r in batch], sch).coalesce(1).write.mode("append").parquet(feed)
        found = jobs.deposit_activation_stream(spark, root, folder=os.path.join(root, "state")).collect()
        assert [r.customer_id for r in found] == ([7] if len(batch) == 2 else [])


def _deliver(spark, root, name, rows):
    """One more file in a table's folder."""
    sch = schema(name)
    spark.createDataFrame([tuple(r.get(f.name) for f in sch.fields) for r in rows], sch).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def _deposit(i, account, amount, **kw):
    return mutable(**{"id": i, "account_id": account, "business_type_detail": "DEPOSIT", "provider": "BANK_A", "currency": "USD", "status": "Closed", "usd_amount": money(amount), "fee": money(0), "usd_rate": money(1), **kw})


def test_moved_deposit_counts_only_for_its_new_customer(spark):
    root = write_tables(spark, {"accounts": [mutable(id=7), mutable(id=8), mutable(id=9, root_id=8)], "transfers": []})
    run = lambda: {r.customer_id: float(r.deposit_total) for r in jobs.deposit_activation_stream(spark, root, folder=os.path.join(root, "state")).collect()}
    later = {"version": 2, "update_time": ts("2026-02-01 00:00:00")}
    _deliver(spark, root, "transfers", [_deposit(1, 7, 6000), _deposit(2, 8, 4000), _deposit(3, 7, 5500)])
    assert run() == {7: 11500.0}
    _deliver(spark, root, "transfers", [_deposit(1, 9, 6000, **later)])
    assert run() == {7: 5500.0, 8: 10000.0}
    _deliver(spark, root, "transfers", [_deposit(1, 7, 6000), _deposit(3, 7, 5500, **later, business_type_detail="PAYOUT")])
    assert run() == {8: 10000.0}


def test_keyed_table_splits_and_rewrites_little(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = lambda ids, v: spark.createDataFrame([(i, v, ts("2026-01-01 00:00:00")) for i in ids], "id bigint, version int, update_time timestamp_ntz")
    table = KeyedTable(spark, folder, "id", "id bigint, version int, update_time timestamp_ntz", part_rows=20)
    table.upsert(rows(range(1000), 1))
    table.upsert(rows([5], 1))
    assert table.parts == 4 * FIRST_PARTS
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table._at(table.parts)) for f in names if f.endswith(".parquet")}
    before = files()
    again = KeyedTable(spark, folder, "id", table.schema, part_rows=1000)
    again.upsert(rows([5, 2000], 2))
    assert again.parts == table.parts and len(before - files()) <= 2 * len(before) // table.parts
    again.upsert(rows([5], 1))
    assert {r.id: r.version for r in again.read().collect()} == {**{i: 1 for i in range(1000)}, 5: 2, 2000: 2}
    again.replace(rows([5, 7], 0), rows([7], 9))
    assert {r.id: r.version for r in again.of(rows([5, 7, 8], 0)).collect()} == {7: 9, 8: 1}


def test_streamed_profile_follows_moving_rows(spark):
    later = {"version": 2, "update_time": ts("2026-03-01 00:00:00")}
    at = lambda day: ts(f"2026-01-{day:02d} 00:00:00")
    card = lambda i, account, day, **kw: mutable(**{"id": i, "account_id": account, "business_type": "Consumption", "status": "Closed", "provider": "ISSUER", "transaction_time": at(day), **kw})
    sale = lambda i, account, day, **kw: mutable(**{"id": i, "account_id": account, "action": "SELL", "status": "Closed", "hidden": False, "origin_amount": money(150_000), "usd_rate": money(1), "create_time": at(day), **kw})
    root = write_tables(spark, {name: [] for name in ("accounts", "card_transactions", "transfers", "crypto_transfers")})
    deliveries = [
        {"accounts": [mutable(id=1, verified_name=" A "), mutable(id=3, root_id=1)], "transfers": [_deposit(1, 3, 4000, create_time=at(3)), _deposit(2, 1, 2000, create_time=at(5)), _deposit(3, 4, 9000, create_time=at(6))], "card_transactions": [card(1, 1, 9), card(2, 3, 4)], "crypto_transfers": [sale(1, 3, 2), sale(2, 3, 8)]},
        # Account 3 gets another top-level customer, which arrives only now, and rows change their customer or status.
        {"accounts": [mutable(id=2), mutable(id=3, root_id=2, **later), mutable(id=4, root_id=2)], "transfers": [_deposit(2, 4, 2000, create_time=at(5), **later)], "card_transactions": [card(1, 1, 9, **later, status="Fail")], "crypto_transfers": [sale(2, 1, 8, **later)]},
        {"accounts": [mutable(id=1, **{**later, "version": 3}, delete_time=at(30)), mutable(id=3, root_id=1)], "crypto_transfers": [sale(2, 2, 8, **{**later, "version": 3})], "transfers": [_deposit(3, 4, 9000, create_time=at(6), **later, delete_time=at(20))]},
    ]
    for delivery in deliveries:
        for name, rows in delivery.items():
            _deliver(spark, root, name, rows)
        found = jobs.account_profile_stream(spark, root, folder=os.path.join(root, "state"))
        src = Sources(spark, root)
        for name in ("accounts", "transfers", "crypto_transfers"):
            src = src.with_table(name, latest_rows(src.raw(name), "id"))
        assert spark_rows(found) == spark_rows(account_profile(src)) and found.count() > 0


def test_streamed_profile_equals_batch_on_sample_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert spark_rows(jobs.account_profile_stream(spark, folder)) == spark_rows(account_profile(Sources(spark, folder)))
