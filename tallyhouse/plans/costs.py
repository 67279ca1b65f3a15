"""Channel and total cost, gross profit, and the statements built on them.

Costs from the four card channels and the vendor allocations meet on the day
grain (report_date, account_id, sales_id, am_id) by union and sum, so null
owners match null owners and no full outer join chain is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4, half_up
from ..operators.sizing import bounded
from ..sources import ledger as L
from . import issuer as I
from . import network as N
from . import processor as P
from .context import GRAIN, Sources, shared_layer
from .vendors import vendor_cost_by_line

CHANNELS = ["NETWORK", "ISSUER", "PROCESSOR", "REBATE"]
PRODUCT_LINES = ["CARD", "BANKING", "CRYPTO", "ACQUIRING"]
PROCESSOR_INCOME_RATE = 0.016
SUMMARY_PERIOD = ("2026-04-01", "2026-07-01")
STATEMENT_PERIOD = ("2026-01-01", "2026-07-01")
REPORT_MONTHS = ("2025-07-01", "2026-06-01")
# What the cost of card channels and vendors reads of the tables with versions.
COST_COLUMNS = {
    "card_transactions": [
        "id", "source_id", "account_id", "card_id", "status", "business_type", "provider", "transaction_time", "original_completion_time",
        "usd_amount", "country", "merchant_name", "special_source_data", "business_code_list",
    ],
    "settlements": [
        "id", "transaction_id", "card_transaction_id", "card_hash_id", "provider", "transaction_type", "billing_amount", "settlement_day", "raw_data", "create_time",
    ],
}


@shared_layer
def channel_costs(src: Sources) -> DataFrame:
    """(day grain, channel, cost) for every grain with a cost row in each card channel."""
    parts = [
        N.network_cost_daily(src).select(*GRAIN, F.lit("NETWORK").alias("channel"), "cost"),
        I.issuer_cost_daily(src).select(*GRAIN, F.lit("ISSUER").alias("channel"), "cost"),
        P.processor_cost_daily(src).select(*GRAIN, F.lit("PROCESSOR").alias("channel"), "cost"),
        P.rebate_fixed_fee(src).select(*GRAIN, F.lit("REBATE").alias("channel"), "cost"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def card_channel_cost_backfill(src: Sources) -> DataFrame:
    return channel_costs(src).groupBy(*GRAIN, "channel").agg(F.sum("cost").cast(SUM4).alias("cost"))


@shared_layer(keep=False)
def total_cost_daily(src: Sources) -> DataFrame:
    ch = channel_costs(src).select(*GRAIN, F.col("cost").alias("card_cost"))
    u = vendor_cost_by_line(src, PRODUCT_LINES).unionByName(ch, allowMissingColumns=True)
    names = [f"{p.lower()}_cost" for p in PRODUCT_LINES]
    lines = u.groupBy(*GRAIN).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM4).alias(c) for c in names])
    total = F.col("card_cost") + F.col("banking_cost") + F.col("crypto_cost") + F.col("acquiring_cost")
    return lines.withColumn("total_cost", total.cast(SUM4))


def gross_profit_from(revenue: DataFrame, total_cost: DataFrame) -> DataFrame:
    """Revenue minus cost per (day, customer, product line) from a revenue table and total cost."""
    key = ["report_date", "account_id", "category"]
    rev = revenue.filter(F.col("category").isin(PRODUCT_LINES)).select(
        F.col("stat_date").alias("report_date"), "account_id", "category", I.revenue_amount().cast(SUM4).alias("revenue_amount")
    )
    stack = ", ".join(f"'{p}', {p.lower()}_cost" for p in PRODUCT_LINES)
    cost = total_cost.selectExpr("report_date", "account_id", f"stack({len(PRODUCT_LINES)}, {stack}) as (category, cost_amount)")
    # Both sides meet in one aggregation. Rows without a day or customer match nothing on the other side.
    rows = rev.unionByName(cost.filter(F.col("cost_amount") != 0), allowMissingColumns=True)
    unmatched = F.when(F.col("report_date").isNull() | F.col("account_id").isNull(), F.col("revenue_amount").isNotNull())
    sums = rows.groupBy(*key, unmatched.alias("_unmatched")).agg(
        F.count("revenue_amount").alias("_billed"), *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM4).alias(c) for c in ("revenue_amount", "cost_amount")]
    )
    return I.profit_columns(sums.filter((F.col("_billed") > 0) | (F.col("cost_amount") != 0)).select(*key, "revenue_amount", "cost_amount"))


def gross_profit_daily(src: Sources) -> DataFrame:
    return gross_profit_from(src.raw("revenue"), total_cost_daily(src))


def channel_cost_summary(src: Sources, period: tuple[str, str] = SUMMARY_PERIOD) -> DataFrame:
    lo, hi = period
    c = channel_costs(src).filter((F.col("report_date") >= F.lit(lo).cast("date")) & (F.col("report_date") < F.lit(hi).cast("date")))
    per = c.groupBy("channel").agg(F.sum("cost").alias("cost"))
    names = src.spark.createDataFrame([(ch,) for ch in CHANNELS], "channel string")
    per = names.join(per, "channel", "left").select("channel", F.coalesce("cost", F.lit(0)).cast(SUM4).alias("cost"))
    total = per.agg(F.lit("TOTAL").alias("channel"), F.sum("cost").cast(SUM4).alias("cost"))
    return per.unionByName(total)


def monthly_cost_and_rebate(src: Sources) -> DataFrame:
    costs = channel_costs(src).select(F.trunc("report_date", "month").alias("month"), "channel", "cost", F.lit(0).cast(SUM4).alias("rebate"))
    rebates = [
        N.network_daily(src).select(F.trunc("report_date", "month").alias("month"), F.lit("NETWORK").alias("channel"), F.lit(0).cast(SUM4).alias("cost"), F.col("cashback").alias("rebate")),
        I.issuer_cost_daily(src).select(F.trunc("report_date", "month").alias("month"), F.lit("ISSUER").alias("channel"), F.lit(0).cast(SUM4).alias("cost"), "rebate"),
        P.rebate_daily(src).select(F.trunc("report_date", "month").alias("month"), F.lit("REBATE").alias("channel"), F.lit(0).cast(SUM4).alias("cost"), "rebate"),
    ]
    u = costs
    for r in rebates:
        u = u.unionByName(r)
    agg = u.groupBy("month", "channel").agg(F.sum("cost").alias("cost"), F.sum("rebate").alias("rebate"))
    grid = L.month_range(src.spark, *REPORT_MONTHS).withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))
    out = grid.join(agg, ["month", "channel"], "left").select(
        "month", "channel", F.coalesce("cost", F.lit(0)).cast(SUM4).alias("cost"), F.coalesce("rebate", F.lit(0)).cast(SUM4).alias("rebate")
    )
    return out.withColumn("net", (F.col("cost") - F.col("rebate")).cast(SUM4))


def interchange_metrics(src: Sources) -> DataFrame:
    parts = [
        I.issuer_cost_daily(src).select("report_date", "account_id", F.lit("ISSUER").alias("channel"), F.col("rebate").alias("income")),
        N.network_daily(src).select("report_date", "account_id", F.lit("NETWORK").alias("channel"), F.col("cashback").alias("income")),
        P.processor_daily(src).select(
            "report_date", "account_id", F.lit("PROCESSOR").alias("channel"), (F.col("clearing_amount") * F.lit(PROCESSOR_INCOME_RATE).cast("decimal(10,4)")).alias("income")
        ),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    classes = src.accounts.select(F.col("id").alias("_acct"), "account_type")
    u = u.join(classes, F.col("account_id") == F.col("_acct"), "left")
    u = u.withColumn("customer_class", F.when(F.col("account_type").isin("API", "MERCHANT"), F.col("account_type")).otherwise(F.lit("OTHER")))
    r = u.rollup("report_date", "customer_class", "channel").agg(F.sum("income").alias("income"), F.grouping_id().alias("_g"))
    r = r.filter(F.col("report_date").isNotNull() & (F.col("_g") < 7))
    return r.select(
        "report_date",
        F.coalesce("customer_class", F.lit("ALL")).alias("customer_class"),
        F.coalesce("channel", F.lit("ALL")).alias("channel"),
        half_up(F.col("income"), 3, "decimal(38,3)").alias("income"),
    )


def network_fee_statement(src: Sources, period: tuple[str, str] = STATEMENT_PERIOD) -> DataFrame:
    """The network channel's fee statement for a period: one line per priced count or volume,
    active cards, the monthly volume fee and the fixed fee, then a total line."""
    lo, hi = period

    def in_period(df):
        return df.filter((F.col("report_date") >= F.lit(lo).cast("date")) & (F.col("report_date") < F.lit(hi).cast("date")))

    daily = in_period(N.network_daily(src))
    cost = in_period(N.network_cost_daily(src))
    lines = [(c, r) for c, r in N.EVENT_RATES.items()] + [("active_card_count", N.ACTIVE_CARD_RATE)]
    bases = daily.agg(*[F.sum(c).cast(SUM4).alias(c) for c, _ in lines])
    fees = cost.agg(F.sum("volume_fee").cast(SUM4).alias("volume_fee"), F.sum("fixed_fee").cast(SUM4).alias("fixed_fee"))
    structs = [
        F.struct(F.lit(i + 1).alias("line_no"), F.lit(c).alias("line"), F.col(c).alias("base"), F.lit(r).cast("decimal(10,4)").alias("rate"),
                 half_up(F.col(c) * F.lit(r).cast("decimal(10,4)")).alias("amount"))
        for i, (c, r) in enumerate(lines)
    ]
    n = len(lines)
    structs += [
        F.struct(F.lit(n + 1).alias("line_no"), F.lit("volume_fee").alias("line"), F.lit(None).cast(SUM4).alias("base"), F.lit(None).cast("decimal(10,4)").alias("rate"), F.col("volume_fee").alias("amount")),
        F.struct(F.lit(n + 2).alias("line_no"), F.lit("fixed_fee").alias("line"), F.lit(None).cast(SUM4).alias("base"), F.lit(None).cast("decimal(10,4)").alias("rate"), F.col("fixed_fee").alias("amount")),
    ]
    out = bases.withColumn("_k", F.lit(1)).join(fees.withColumn("_k", F.lit(1)), "_k").select(F.inline(F.array(*structs)))
    total = out.agg(F.lit(n + 3).alias("line_no"), F.lit("TOTAL").alias("line"), F.lit(None).cast(SUM4).alias("base"), F.lit(None).cast("decimal(10,4)").alias("rate"), F.sum("amount").cast(SUM4).alias("amount"))
    return out.select("line_no", "line", "base", "rate", F.col("amount").cast(SUM4).alias("amount")).unionByName(total)


def issuer_fee_statement(src: Sources, period: tuple[str, str] = STATEMENT_PERIOD) -> DataFrame:
    lo, hi = period

    def in_period(df):
        return df.filter((F.col("report_date") >= F.lit(lo).cast("date")) & (F.col("report_date") < F.lit(hi).cast("date")))

    daily = in_period(I.issuer_daily(src))
    fixed = in_period(I.issuer_fixed_fee(src)).agg(F.sum("fixed_fee").cast(SUM4).alias("fixed_fee"))
    aggs = []
    for x in I.ALL_FEES:
        aggs.append(F.sum(f"{x}_base").cast(SUM4).alias(f"{x}_b"))
        aggs.append(F.sum(F.col(f"{x}_base").cast("decimal(22,4)") * F.col(f"{x}_rate").cast("decimal(16,8)")).alias(f"{x}_a"))
    sums = daily.agg(*aggs).withColumn("_k", F.lit(1)).join(fixed.withColumn("_k", F.lit(1)), "_k")
    structs = [
        F.struct(F.lit(i + 1).alias("line_no"), F.lit(x).alias("line"), F.lit(x in I.REBATES).alias("is_rebate"),
                 F.coalesce(F.col(f"{x}_b"), F.lit(0)).cast(SUM4).alias("base"), half_up(F.coalesce(F.col(f"{x}_a"), F.lit(0))).alias("amount"))
        for i, x in enumerate(I.ALL_FEES)
    ]
    structs.append(
        F.struct(F.lit(len(I.ALL_FEES) + 1).alias("line_no"), F.lit("fixed_fee").alias("line"), F.lit(False).alias("is_rebate"),
                 F.lit(None).cast(SUM4).alias("base"), F.coalesce(F.col("fixed_fee"), F.lit(0)).cast(SUM4).alias("amount"))
    )
    return sums.select(F.inline(F.array(*structs)))


def channel_rate_calibration(src: Sources) -> DataFrame:
    ledger = src.raw("monthly_ledger")
    net = N.network_cost_daily(src).groupBy(F.trunc("report_date", "month").alias("month")).agg(
        F.sum(F.col("event_cost") + F.col("volume_fee")).alias("computed")
    ).withColumn("provider", F.lit("NETWORK"))
    iss = I.issuer_cost_daily(src).groupBy(F.trunc("report_date", "month").alias("month")).agg(
        F.sum("variable_cost").alias("computed")
    ).withColumn("provider", F.lit("ISSUER"))
    computed = net.unionByName(iss)
    actual = None
    for provider in ("NETWORK", "ISSUER"):
        a = L.picked_rows(ledger, provider, "ACTUAL_COST").select("month", F.lit(provider).alias("provider"), F.col("amount").alias("actual"))
        actual = a if actual is None else actual.unionByName(a)
    j = actual.join(bounded(computed), ["provider", "month"], "left")
    j = j.withColumn("computed", F.coalesce("computed", F.lit(0)).cast(SUM4))
    rate = F.when(F.col("computed") != 0, F.round(F.try_divide(F.col("actual").cast("decimal(24,4)"), F.col("computed").cast("decimal(24,4)")), 8))
    j = j.withColumn("rate", rate.cast("decimal(20,8)"))
    return j.select(
        "provider",
        "month",
        F.col("actual").cast("decimal(20,4)").alias("actual"),
        "computed",
        "rate",
        half_up(F.col("computed").cast("decimal(22,4)") * F.col("rate").cast("decimal(16,8)")).alias("repriced"),
        (F.col("actual") - F.col("computed")).cast(SUM4).alias("gap"),
    )


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_total_cost_daily = _q(total_cost_daily)
q_gross_profit_daily = _q(gross_profit_daily)
q_channel_cost_summary = _q(channel_cost_summary)
q_monthly_cost_and_rebate = _q(monthly_cost_and_rebate)
q_interchange_metrics = _q(interchange_metrics)
q_network_fee_statement = _q(network_fee_statement)
q_issuer_fee_statement = _q(issuer_fee_statement)
q_channel_rate_calibration = _q(channel_rate_calibration)
