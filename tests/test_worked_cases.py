"""Worked cases for the shared operators and pricing rules, on small tables built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.pricing import band_value, graduated
from tallyhouse.operators.allocation import allocate, allocate_by_day, allocate_spread
from tallyhouse.operators.refresh import replace_scopes
from tallyhouse.operators.temporal import attribute_month_days, attribute_owners, candidate_lists, owner_candidates, owner_timeline
from tallyhouse.plans import accounts as A
from tallyhouse.plans import costs as C
from tallyhouse.plans import issuer as I
from tallyhouse.plans import marts as M
from tallyhouse.plans import network as N
from tallyhouse.plans import owners as O
from tallyhouse.plans import processor as P
from tallyhouse.plans.context import Sources
from tallyhouse.sources import ledger as L
from tallyhouse.sources.tables import current_rows
from tables import d, money, mutable, ts, write_tables


def _costs(df, col="cost"):
    return sorted(r[col] for r in df.collect())


def test_allocate_weights(spark):
    bills = spark.createDataFrame([(d("2026-03-01"), money(800))], "month date, bill decimal(20,4)")
    rows = spark.createDataFrame([(d("2026-03-01"), 1, money(400)), (d("2026-03-01"), 2, money(200))], "month date, k int, weight decimal(20,4)")
    assert _costs(allocate(rows, bills, ["month"])) == [Decimal("266.6667"), Decimal("533.3333")]


def test_allocate_equal_weights_leave_residue(spark):
    bills = spark.createDataFrame([(d("2026-03-01"), money(100))], "month date, bill decimal(20,4)")
    rows = spark.createDataFrame([(d("2026-03-01"), k, money(1)) for k in range(3)], "month date, k int, weight decimal(20,4)")
    assert _costs(allocate(rows, bills, ["month"])) == [Decimal("33.3333")] * 3


def test_allocate_zero_weight_sum_gives_no_rows(spark):
    bills = spark.createDataFrame([(d("2026-03-01"), money(100))], "month date, bill decimal(20,4)")
    rows = spark.createDataFrame([(d("2026-03-01"), 1, money(5)), (d("2026-03-01"), 2, money(-5))], "month date, k int, weight decimal(20,4)")
    assert allocate(rows, bills, ["month"]).count() == 0


def test_rows_without_a_share_are_kept_on_demand(spark):
    bills = spark.createDataFrame([(d("2026-03-01"), money(100))], "month date, bill decimal(20,4)")
    rows = spark.createDataFrame([(d("2026-03-01"), 1, money(5)), (d("2026-04-01"), 2, money(5)), (None, 3, money(5))], "month date, k int, weight decimal(20,4)")
    assert {r["k"]: r["cost"] for r in allocate(rows, bills, ["month"], how="left").collect()} == {1: Decimal("100.0000"), 2: None, 3: None}


def test_allocate_by_day_leaves_idle_days_unallocated(spark):
    bills = spark.createDataFrame([(d("2026-03-01"), money(3100))], "month date, bill decimal(20,4)")
    rows = spark.createDataFrame(
        [(d("2026-03-01"), d("2026-03-05"), money(10)), (d("2026-03-01"), d("2026-03-09"), money(7))],
        "month date, report_date date, weight decimal(20,4)",
    )
    assert _costs(allocate_by_day(rows, bills), "fixed_fee") == [Decimal("100.0000"), Decimal("100.0000")]


def test_allocate_spread_over_days(spark):
    bills = spark.createDataFrame([(d("2026-04-01"), money(3000))], "month date, bill decimal(20,4)")
    members = spark.createDataFrame([(d("2026-04-01"), 1, 1), (d("2026-04-01"), 2, 3)], "month date, account_id int, numerator int")
    out = allocate_spread(members, bills, ["month"])
    per = {(r["account_id"]): r["cost"] for r in out.collect()}
    assert out.count() == 60 and per[1] == Decimal("25.0000") and per[2] == Decimal("75.0000")


def test_graduated_volume_fee_and_signature_tiers(spark):
    df = spark.createDataFrame([(5_000_000.0,), (12_000_000.0,), (-1000.0,)], "v double")
    got = [r[0] for r in df.select(graduated("v", N.VOLUME_BOUNDS, N.VOLUME_RATES)).collect()]
    assert [float(x) for x in got] == [27500.0, 58000.0, -5.5]
    sig = spark.createDataFrame([(600_000,), (1_200_000,)], "s long")
    got = [float(r[0]) for r in sig.select(graduated("s", P.SIGNATURE_BOUNDS, P.SIGNATURE_RATES)).collect()]
    assert got == [21750.0, 38750.0]


def test_subscription_blocks(spark):
    df = spark.createDataFrame([(50_000,), (50_001,), (100_001,)], "n long")
    got = [float(r[0]) for r in df.select(P.subscription_fee(F.col("n"))).collect()]
    assert got == [15800.0, 20800.0, 25800.0]


def test_band_edges(spark):
    df = spark.createDataFrame([(money("4.99"),), (money(5),), (money(250),)], "a decimal(20,4)")
    got = [float(r[0]) for r in df.select(band_value("a", I.FIVE_BANDS, [0.01, 0.055, 0.08, 0.12, 0.14])).collect()]
    assert got == [0.01, 0.055, 0.14]


def _card_txn(**kw):
    base = mutable(
        id=1, transaction_id="t1", account_id=10, card_id=100, status="Closed", business_type="Consumption", provider="ISSUER",
        transaction_time=ts("2026-03-10 12:00:00"), usd_amount=money(100), country="FR",
        special_source_data='{"code":{"2002":"y"}}',
    )
    base.update(kw)
    return base


def test_issuer_plain_foreign_purchase_costs_2_46(spark):
    folder = write_tables(spark, {
        "card_transactions": [_card_txn()],
        "accounts": [mutable(id=10)],
        "assignments": [mutable(id=1, account_id=10, sales_id=7, am_id=8)],
    })
    fees = I.issuer_txn_fees(Sources(spark, folder)).collect()[0].asDict()
    total = sum(v for k, v in fees.items() if k.endswith("_fee"))
    assert total == Decimal("2.46")
    assert fees["home_regular_fee"] == 0 and fees["interchange_rebate"] == Decimal("2.00")


def test_special_code_and_country_rules(spark):
    folder = write_tables(spark, {
        "card_transactions": [
            _card_txn(id=1, special_source_data='{"code":{"1103":"y"}}'),
            _card_txn(id=2, country=None),
            _card_txn(id=3, country="hk"),
            _card_txn(id=4, special_source_data='{"code":'),
        ],
        "accounts": [mutable(id=10)],
        "assignments": [],
    })
    rows = {r["txn_id"]: r for r in I.issuer_txn_detail(Sources(spark, folder)).collect()}
    assert rows[1]["has_special_code"] and not rows[4]["has_special_code"]
    assert not rows[2]["is_home"] and not rows[2]["is_abroad"]
    assert rows[3]["is_abroad"]


def test_first_crossing_is_strictly_above(spark):
    rows = spark.createDataFrame(
        [(1, ts("2026-01-01 00:00:00"), 1, money(3000)), (1, ts("2026-01-02 00:00:00"), 2, money(2000)), (1, ts("2026-01-03 00:00:00"), 3, money(1))],
        "customer_id long, ts timestamp_ntz, id long, value decimal(20,4)",
    )
    r = A.first_crossing(rows, "customer_id", 5000).collect()[0]
    assert r["crossed_at"] == ts("2026-01-03 00:00:00") and r["total"] == Decimal("5001.0000")


def test_attribution_rules(spark):
    folder = write_tables(spark, {
        "card_transactions": [
            _card_txn(id=1, account_id=11, transaction_time=ts("2026-02-01 00:00:00")),
            _card_txn(id=2, account_id=12, transaction_time=ts("2026-03-15 00:00:00")),
            _card_txn(id=3, account_id=13, transaction_time=None, original_completion_time=None),
        ],
        "accounts": [mutable(id=10), mutable(id=11, root_id=10), mutable(id=12, root_id=10), mutable(id=13)],
        "assignments": [
            # interval of 11 ending exactly at the fact's instant
            mutable(id=1, account_id=11, sales_id=1, am_id=2, create_time=ts("2026-01-01 00:00:00"), delete_time=ts("2026-02-01 00:00:00")),
            # direct interval of 12 without a manager; the root has one
            mutable(id=2, account_id=12, sales_id=3, am_id=None, create_time=ts("2026-03-01 00:00:00")),
            mutable(id=3, account_id=10, sales_id=4, am_id=5, create_time=ts("2025-12-01 00:00:00")),
        ],
    })
    src = Sources(spark, folder)
    att = {r["txn_id"]: r for r in O.txn_owner_attribution(src).collect()}
    assert att[1]["sales_id"] == 4 and att[1]["match_level"] == "root"
    assert att[2]["sales_id"] == 3 and att[2]["am_id"] is None and att[2]["match_level"] == "direct"
    assert att[3]["match_level"] == "none"
    inherited = O.inherited_owner_matches(src).filter("txn_id = 1").collect()
    assert {(r["assignment_id"], r["via"]) for r in inherited} == {(1, "own"), (3, "parent")}


def test_match_either_key_labels_card_transaction_id(spark):
    txns = spark.createDataFrame([(1, "S1"), (2, "S2"), (3, None)], "id long, source_id string")
    sets = spark.createDataFrame([(100, "S1", 1), (101, "S2", None)], "id long, transaction_id string, card_transaction_id long")
    rows = {(r["txn_id"], r["settlement_id"]): r["match_type"] for r in N.match_either_key(txns, sets).collect()}
    assert rows == {(1, 100): "card_transaction_id", (2, 101): "source_id", (3, None): None}


def test_monthly_rates_fall_back_to_default_then_one(spark):
    ledger = spark.createDataFrame(
        [
            (1, "ISSUER", "ISSUER_VRM_RATE", ts("2026-02-28 16:00:00"), money("0.9")),
            (2, "ISSUER", "ISSUER_VRM_RATE", ts("2099-01-01 00:00:00"), money("1.1")),
        ],
        "id long, provider string, tag string, statistics_time timestamp_ntz, amount decimal(20,4)",
    ).withColumn("update_time", F.col("statistics_time")).withColumn("delete_time", F.lit(None).cast("timestamp_ntz"))
    months = L.month_range(spark, "2026-02-01", "2026-03-01")
    out = {(r["month"].isoformat(), r["tag"]): (float(r["rate"]), r["source"]) for r in L.monthly_rates(ledger, months, ["ISSUER_VRM_RATE", "ISSUER_DCSF_RATE"]).collect()}
    assert out[("2026-03-01", "ISSUER_VRM_RATE")] == (0.9, "month")
    assert out[("2026-02-01", "ISSUER_VRM_RATE")] == (1.1, "default")
    assert out[("2026-02-01", "ISSUER_DCSF_RATE")] == (1.0, "none")


def test_cost_without_revenue_gives_negative_profit_and_zero_margin(spark):
    revenue = spark.createDataFrame([], "stat_date date, account_id long, category string, effective_revenue double")
    cost = spark.createDataFrame(
        [(d("2026-03-01"), 1, None, None, money(10), money(0), money(0), money(0), money(10))],
        "report_date date, account_id long, sales_id long, am_id long, card_cost decimal(38,4), banking_cost decimal(38,4), "
        "crypto_cost decimal(38,4), acquiring_cost decimal(38,4), total_cost decimal(38,4)",
    )
    r = C.gross_profit_from(revenue, cost).collect()[0]
    assert r["category"] == "CARD" and r["gross_profit"] == Decimal("-10.0000") and r["gross_margin"] == 0


def test_revenue_and_cost_without_a_customer_stay_apart(spark):
    revenue = spark.createDataFrame([(d("2026-03-01"), a, "CARD", 7.0) for a in (None, 1)], "stat_date date, account_id long, category string, effective_revenue double")
    cost = spark.createDataFrame(
        [(d("2026-03-01"), a, money(2), money(x), money(0), money(0)) for a, x in ((None, 0), (1, 3), (1, -3))],
        "report_date date, account_id long, card_cost decimal(38,4), banking_cost decimal(38,4), crypto_cost decimal(38,4), acquiring_cost decimal(38,4)",
    )
    rows = [(r["account_id"], r["category"], int(r["revenue_amount"]), int(r["cost_amount"])) for r in C.gross_profit_from(revenue, cost).collect()]
    assert sorted(rows, key=str) == [(1, "CARD", 7, 4), (None, "CARD", 0, 2), (None, "CARD", 7, 0)]


def test_status_change_removes_the_old_group(spark):
    base = dict(account_id=1, card_id=None, provider="NETWORK", business_type="Consumption", create_time=ts("2026-06-01 00:00:00"), original_amount=money(5))
    v1 = _card_txn(id=1, status="Pending", version=1, update_time=ts("2026-06-01 00:00:00"), **base)
    v2 = _card_txn(id=1, status="Closed", version=2, update_time=ts("2026-06-20 00:00:00"), **base)
    folder = write_tables(spark, {"card_transactions": [v1, v2], "cards": []})
    before = Sources(spark, folder, as_of_update="2026-06-15 00:00:00")
    src = Sources(spark, folder)
    target, fresh = M.card_daily(before), M.card_daily(src)
    keys = M.card_rows(src, src.raw("card_transactions")).select(*M.CARD_KEYS)
    out = replace_scopes(target, fresh, keys, M.CARD_KEYS).collect()
    assert [(r["status"], r["txn_count"]) for r in out] == [("Closed", 1)]


def test_current_rows_prefers_version_then_update_time(spark):
    df = spark.createDataFrame(
        [(1, 1, ts("2026-01-03 00:00:00"), "a"), (1, 2, ts("2026-01-01 00:00:00"), "b"), (1, 2, ts("2026-01-02 00:00:00"), "c")],
        "id long, version int, update_time timestamp_ntz, v string",
    )
    assert current_rows(df).collect()[0]["v"] == "c"


def test_insert_missing_keeps_existing_rows(spark):
    from tallyhouse.operators.refresh import insert_missing

    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    fresh = spark.createDataFrame([(1, "b"), (2, "c"), (None, "m")], "k int, v string")
    assert sorted(insert_missing(target, fresh, ["k"]).collect(), key=str) == sorted([(1, "a"), (None, "n"), (2, "c")], key=str)


def test_owner_fan_out_counts_each_person_once(spark):
    base = dict(create_time=ts("2026-03-01 00:00:00"), provider="NETWORK", card_id=None, original_amount=money(10))
    folder = write_tables(spark, {
        "card_transactions": [
            _card_txn(id=1, account_id=11, transaction_time=ts("2026-03-10 00:00:00"), **base),
            _card_txn(id=2, account_id=13, transaction_time=ts("2026-03-10 00:00:00"), **base),
        ],
        "cards": [],
        "accounts": [mutable(id=10), mutable(id=11, root_id=10), mutable(id=13)],
        "assignments": [
            # person 7 is both salesperson and manager of 11, and also the root's salesperson
            mutable(id=1, account_id=11, sales_id=7, am_id=7, create_time=ts("2026-01-01 00:00:00")),
            mutable(id=2, account_id=10, sales_id=7, am_id=8, create_time=ts("2026-01-01 00:00:00")),
        ],
    })
    rows = M.owner_card_daily(Sources(spark, folder)).collect()
    assert sorted((r["owner_id"], r["account_id"], r["txn_count"]) for r in rows) == [(7, 11, 1), (8, 11, 1)]


def test_issuer_months_beyond_the_reported_ones_get_the_default_rate(spark):
    default = mutable(id=1, product_line="CARD", provider="ISSUER", tag="ISSUER_VRM_RATE", statistics_time=ts("2099-01-01 00:00:00"), amount=money("0.5"), detail="default")
    rows = [_card_txn(id=i, provider="ISSUER", usd_amount=money(20), transaction_time=ts(day)) for i, day in ((1, "2026-03-05 00:00:00"), (2, "2026-09-05 00:00:00"))]
    folder = write_tables(spark, {"card_transactions": rows, "monthly_ledger": [default], "assignments": [], "accounts": []})
    daily = {r.report_date.isoformat(): (r.vrm_rate, r.service_rate) for r in I.issuer_daily(Sources(spark, folder)).collect()}
    assert daily == {"2026-03-05": (Decimal("0.5"), 1), "2026-09-05": (Decimal("0.5"), 1)}


def owner_lists(spark):
    """Customer 1 changes owners on 11 March, customer 2 inherits them, customer 3 has had none since 20 March."""
    fields = "id long, account_id long, sales_id long, am_id long, operation_manager_id long, create_time timestamp_ntz, delete_time timestamp_ntz"
    rows = [(1, 1, 10, None, None, "2026-01-05 00:00:00", "2026-03-11 09:00:00"), (2, 1, 11, 20, None, "2026-03-11 09:00:00", None), (3, 3, 12, 21, None, "2026-03-01 00:00:00", "2026-03-20 00:00:00")]
    parse = dt.datetime.fromisoformat
    timeline = owner_timeline(spark.createDataFrame([(*r[:5], parse(r[5]), r[6] and parse(r[6])) for r in rows], fields))
    accounts = spark.createDataFrame([(1, None), (2, 1), (3, None), (4, None)], "id long, root_id long")
    return timeline, accounts, candidate_lists(owner_candidates(timeline, accounts))


def test_owners_of_each_day_of_a_month_join_before_its_days_are_filled_in(spark, capsys):
    timeline, accounts, lists = owner_lists(spark)
    months = spark.createDataFrame([(a, dt.date(2026, m, 1)) for a in (1, 2, 3, 4, None) for m in (2, 3, 4)], "account_id long, month date")
    found = attribute_month_days(months, lists)
    days = months.withColumn("report_date", F.explode(F.sequence("month", F.last_day("month"))))
    expected = attribute_owners(days, timeline, accounts, F.col("report_date").cast("timestamp_ntz"))
    assert found.count() == 5 * (28 + 31 + 30) and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Join") and plan.index("Generate") < plan.index("Exchange")


def test_rows_of_one_customer_are_grouped_in_several_tasks(spark):
    rows = [(1, 10, dt.date(2026, 1, 1) + dt.timedelta(days=i % 100)) for i in range(500)]
    fanned = spark.createDataFrame(rows, "account_id long, owner_id long, create_date date").repartition("account_id")
    grouped = M.per_owner(fanned, ["account_id", "create_date"]).agg(F.count("*").alias("n")).withColumn("task", F.spark_partition_id()).collect()
    assert {r.n for r in grouped} == {5} and len({r.task for r in grouped}) > 1
