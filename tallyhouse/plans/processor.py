"""Processor and rebate card channels.

Processor: clearings priced per amount and event, authorizations from the
JSON code array, messages per card token, monthly card inventory, four
monthly pools, and the daily cost. Rebate: settlements joined to their
transactions, a daily rebate by settlement country, and the allocated bill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4, count_if, half_up, json_str, midnight, sum_if, to_day
from ..functions.pricing import graduated, started_blocks
from ..operators.aggregation import merge_metrics
from ..operators.allocation import allocate
from ..operators.sizing import bounded
from ..sources import ledger as L
from .context import GRAIN, Sources, shared_layer

SPECIAL_CODES = [1001, 1103, 1105]
INVENTORY_MONTHS = ("2025-07-01", "2026-06-01")
# Processor rates: per unit of amount, then per event or card.
PROCESSOR_RATES = {
    "clearing_amount": 0.016,
    "refund_amount": 0.016,
    "non_us_amount": 0.01,
    "consumption_volume": 0.0001,
    "clearing_count": 0.10,
    "billable_auth_count": 0.10,
    "reversal_count": 0.10,
    "refund_count": 0.20,
    "verification_count": 0.09,
    "new_card_count": 0.12 + 0.055,
    "live_card_count": 0.095,
}
# Signature fee tiers: 0.04 each up to 250k, 0.035 to 500k, 0.03 to 1M, 0.025 above.
SIGNATURE_BOUNDS = [250_000, 500_000, 1_000_000]
SIGNATURE_RATES = [0.04, 0.035, 0.03, 0.025]
REBATE_US_RATE = 0.02
REBATE_OTHER_RATE = 0.005

DAILY_COUNTS = ["clearing_count", "refund_count", "billable_auth_count", "reversal_count", "new_card_count", "live_card_count", "signature_count", "verification_count"]
DAILY_AMOUNTS = ["clearing_amount", "refund_amount", "non_us_amount", "consumption_volume"]


def card_by_token(src: Sources) -> DataFrame:
    return (src.raw("cards").select(F.col("token").alias("_token"), F.col("id").alias("card_id"), F.col("account_id")))


@shared_layer(keep=False)
def processor_settlement_detail(src: Sources, settlements: DataFrame | None = None) -> DataFrame:
    s = src.live("settlements") if settlements is None else settlements
    s = s.filter((F.col("provider") == "PROCESSOR") & F.col("transaction_type").isin("authorization.clearing", "refund.clearing"))
    s = s.join(card_by_token(src), F.col("card_hash_id") == F.col("_token"))
    country = json_str("raw_data", "$.merchantInfo.country")
    s = s.select(
        F.col("id").alias("settlement_id"),
        F.col("settlement_day").alias("report_date"),
        "card_id",
        "account_id",
        country.alias("country"),
        F.coalesce(country == "USA", F.lit(False)).alias("is_us"),
        (F.col("transaction_type") == "authorization.clearing").alias("is_clearing"),
        (F.col("transaction_type") == "refund.clearing").alias("is_refund"),
        F.abs(F.col("billing_amount")).cast("decimal(20,4)").alias("amount"),
        F.col("create_time").alias("_created"),
    )
    return src.attribute(s, "_created").drop("_created")


@shared_layer(keep=False)
def processor_txn_detail(src: Sources) -> DataFrame:
    t = src.live("card_transactions").filter((F.col("provider") == "PROCESSOR") & F.col("transaction_time").isNotNull())
    codes = F.from_json(F.col("special_source_data"), "struct<code: array<int>>").getField("code")
    special = F.exists(codes, lambda x: F.coalesce(x.isin(SPECIAL_CODES), F.lit(False)))
    t = t.select(
        F.col("id").alias("txn_id"),
        "account_id",
        "transaction_time",
        (F.col("business_type") == "Consumption").alias("is_consumption"),
        (F.col("business_type") == "Reversal").alias("is_reversal"),
        F.coalesce(codes.isNotNull() & ~special, F.lit(False)).alias("is_billable"),
        F.coalesce(F.col("usd_amount"), F.lit(0).cast("decimal(20,4)")).alias("amount"),
    )
    return src.attribute(t, "transaction_time")


def processor_message_counts(src: Sources) -> DataFrame:
    m = src.raw("processor_messages").join(card_by_token(src), F.col("primary_account_number") == F.col("_token"))
    m = src.attribute(m, "message_time").withColumn("report_date", to_day("message_time"))
    cents = F.expr("try_cast(transaction_amount AS bigint)")
    return m.groupBy(*GRAIN).agg(
        count_if(F.col("mti") != "0620").alias("signature_count"),
        count_if((F.col("message_source") == "card") & (cents == 0)).alias("verification_count"),
    )


def card_inventory_monthly(src: Sources) -> DataFrame:
    """Cards created on each day, and cards still open at the start of each later month.

    Cards are counted by their first and last month before months are filled in
    between, so no row is made for each card and month.
    """
    lo, hi = (F.lit(d).cast("date") for d in INVENTORY_MONTHS)
    c = src.raw("cards").filter((F.col("provider") == "PROCESSOR") & F.col("delete_time").isNull())
    day = to_day("create_time")
    c = c.select("account_id", F.greatest(day, lo).alias("report_date"), F.greatest(F.trunc(day, "month"), lo).alias("first"), (day >= lo).alias("is_new"), F.least(F.coalesce(F.trunc(to_day("delete_card_time"), "month"), hi), hi).alias("last"))
    c = c.filter(F.col("first") <= F.col("last"))
    started = c.groupBy("report_date", "account_id", F.col("first").alias("month")).agg(count_if(F.col("is_new")).alias("new_card_count"), F.count(F.lit(1)).alias("live_card_count"))
    spans = c.groupBy("account_id", "first", "last").agg(F.count(F.lit(1)).alias("live_card_count")).filter(F.col("first") < F.col("last"))
    month = F.explode(F.sequence(F.add_months("first", 1), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    kept = spans.select("account_id", month, "live_card_count").select(F.col("month").alias("report_date"), "account_id", "month", F.lit(0).cast("bigint").alias("new_card_count"), "live_card_count")
    counts = started.unionByName(kept).groupBy("report_date", "account_id", "month").agg(F.sum("new_card_count").alias("new_card_count"), F.sum("live_card_count").alias("live_card_count"))
    return src.attribute(counts, midnight(F.col("month"))).select(*GRAIN, "new_card_count", "live_card_count")


@shared_layer
def processor_daily(src: Sources) -> DataFrame:
    s = processor_settlement_detail(src).groupBy(*GRAIN).agg(
        count_if(F.col("is_clearing")).alias("clearing_count"),
        sum_if(F.col("is_clearing"), "amount").alias("clearing_amount"),
        count_if(F.col("is_refund")).alias("refund_count"),
        sum_if(F.col("is_refund"), "amount").alias("refund_amount"),
        sum_if(F.col("is_clearing") & ~F.col("is_us"), "amount").alias("non_us_amount"),
    )
    t = processor_txn_detail(src).withColumn("report_date", to_day("transaction_time")).groupBy(*GRAIN).agg(
        count_if(F.col("is_consumption") & F.col("is_billable")).alias("billable_auth_count"),
        count_if(F.col("is_reversal") & (F.col("amount") != 0)).alias("reversal_count"),
        sum_if(F.col("is_consumption"), "amount").alias("consumption_volume"),
    )
    daily = merge_metrics([s, t, card_inventory_monthly(src), processor_message_counts(src)], GRAIN, DAILY_COUNTS, DAILY_AMOUNTS)
    return daily.select(
        *GRAIN,
        "clearing_count",
        "clearing_amount",
        "refund_count",
        "refund_amount",
        (F.col("clearing_amount") - F.col("refund_amount")).cast(SUM4).alias("net_amount"),
        "non_us_amount",
        "billable_auth_count",
        "reversal_count",
        "consumption_volume",
        "new_card_count",
        "live_card_count",
        "signature_count",
        "verification_count",
    )


def subscription_fee(n: Column) -> Column:
    """Monthly subscription on the month's live cards: a base fee plus block charges."""
    over50 = n > 50_000
    a = F.lit(2500) + F.lit(1500) * started_blocks(n, 250_000, 100_000)
    b = F.lit(1000) + F.lit(1000) * started_blocks(n, 100_000, 100_000)
    c = F.lit(1500) + F.lit(1500) * started_blocks(n, 100_000, 100_000)
    d = F.lit(2500) * started_blocks(n, 100_000, 100_000)
    extra = F.when(over50, a + b + c).otherwise(F.lit(0)) + d
    return (F.lit(15800) + extra).cast("decimal(20,4)")


def monthly_pools(src: Sources, daily: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The bills per month of each pool, and the measure of the daily fact that shares them."""
    ledger = src.raw("monthly_ledger")
    months = daily.groupBy(F.trunc("report_date", "month").alias("month")).agg(F.sum("live_card_count").alias("_n"), F.sum("signature_count").alias("_s"))
    computed = months.select(
        "month",
        subscription_fee(F.col("_n")).alias("subscription"),
        graduated(F.col("_s"), SIGNATURE_BOUNDS, SIGNATURE_RATES).cast("decimal(20,4)").alias("signature"),
    )
    return {
        "channel": (L.picked_bill(ledger, "PROCESSOR", "CHANNEL_COST").select("month", "bill"), "net_amount"),
        "platform": (L.picked_bill(ledger, "PROCESSOR", "PLATFORM_FEE").select("month", "bill"), "live_card_count"),
        "subscription": (computed.select("month", F.col("subscription").alias("bill")), "live_card_count"),
        "signature": (computed.select("month", F.col("signature").alias("bill")), "signature_count"),
    }


def processor_fixed_fees(src: Sources, daily: DataFrame | None = None) -> DataFrame:
    daily = processor_daily(src) if daily is None else daily
    d = daily.withColumn("month", F.trunc("report_date", "month"))
    out = None
    for name, (bill, weight) in monthly_pools(src, daily).items():
        rows = d.select(*GRAIN, "month", F.col(weight).cast(SUM4).alias("weight"))
        part = allocate(rows, bounded(bill), ["month"], out="fixed_fee").select(
            *GRAIN,
            F.lit(name).alias("pool"),
            F.col("bill").cast(SUM4).alias("pool_amount"),
            F.col("weight").cast(SUM4).alias("weight"),
            F.col("weight_total").cast(SUM4).alias("weight_total"),
            "fixed_fee",
        )
        out = part if out is None else out.unionByName(part)
    return out


@shared_layer(keep=False)
def processor_cost_daily(src: Sources) -> DataFrame:
    daily = processor_daily(src)
    variable = None
    for c, r in PROCESSOR_RATES.items():
        term = F.col(c).cast("decimal(24,4)") * F.lit(r).cast("decimal(10,4)")
        variable = term if variable is None else variable + term
    # The fact has one row per grain, so each row's shares are worked out in place.
    d = daily.withColumn("month", F.trunc("report_date", "month")).withColumn("variable_cost", half_up(variable))
    fixed = F.lit(0).cast(SUM4)
    for name, (bill, weight) in monthly_pools(src, daily).items():
        d = d.withColumn("weight", F.col(weight).cast(SUM4))
        d = allocate(d, bounded(bill.select("month", "bill")), ["month"], out=f"_{name}", how="left").drop("weight", "weight_total", "bill")
        fixed = fixed + F.coalesce(F.col(f"_{name}"), F.lit(0))
    m = d.select(*GRAIN, "variable_cost", fixed.cast(SUM4).alias("fixed_fee"))
    return m.withColumn("cost", (F.col("variable_cost") + F.col("fixed_fee")).cast(SUM4))


@shared_layer(keep=False)
def rebate_txn_detail(src: Sources, settlements: DataFrame | None = None) -> DataFrame:
    s = src.live("settlements") if settlements is None else settlements
    s = s.filter(F.col("provider") == "REBATE")
    t = src.live("card_transactions").select(F.col("id").alias("txn_id"), "account_id")
    s = s.join(t, F.col("card_transaction_id") == F.col("txn_id"))
    s = s.select(
        F.col("id").alias("settlement_id"),
        "txn_id",
        "account_id",
        F.col("settlement_day").alias("report_date"),
        json_str("raw_data", "$.merchantData.location.country").alias("country"),
        F.coalesce(F.col("billing_amount").cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)")).alias("billing_amount"),
        F.col("create_time").alias("_created"),
    )
    return src.attribute(s, "_created").drop("_created")


@shared_layer(keep=False)
def rebate_daily(src: Sources) -> DataFrame:
    d = rebate_txn_detail(src)
    rate = F.when(F.coalesce(F.col("country") == "US", F.lit(False)), F.lit(REBATE_US_RATE)).otherwise(F.lit(REBATE_OTHER_RATE)).cast("decimal(10,4)")
    return d.groupBy(*GRAIN).agg(
        F.sum("billing_amount").cast(SUM4).alias("rebate_base"),
        half_up(F.sum(F.col("billing_amount") * rate)).alias("rebate"),
    )


@shared_layer(keep=False)
def rebate_fixed_fee(src: Sources) -> DataFrame:
    rows = rebate_daily(src).select(*GRAIN, F.col("rebate").alias("weight")).withColumn("month", F.trunc("report_date", "month"))
    bills = L.picked_bill(src.raw("monthly_ledger"), "REBATE", "CHANNEL_COST")
    out = allocate(rows, bills, ["month"], out="fixed_fee")
    return out.select(
        *GRAIN, "bill_id", F.col("weight").cast(SUM4).alias("weight"), F.col("weight_total").cast(SUM4).alias("weight_total"), "fixed_fee", F.col("fixed_fee").alias("cost")
    )


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_processor_settlement_detail = _q(processor_settlement_detail)
q_processor_txn_detail = _q(processor_txn_detail)
q_processor_message_counts = _q(processor_message_counts)
q_card_inventory_monthly = _q(card_inventory_monthly)
q_processor_daily = _q(processor_daily)
q_processor_fixed_fees = _q(processor_fixed_fees)
q_processor_cost_daily = _q(processor_cost_daily)
q_rebate_txn_detail = _q(rebate_txn_detail)
q_rebate_daily = _q(rebate_daily)
q_rebate_fixed_fee = _q(rebate_fixed_fee)
