"""Vendor bill allocation: monthly bills from the ledger shared out to customers and days.

Each vendor is a weight definition; one allocation serves them all:

- ``weighted``: a bill is shared by daily weights per (day, customer);
  ``weighted_or_equal`` falls back to equal shares per (day, customer) when
  the month's weights sum to zero.
- ``spread``: a bill is shared by member counts per customer and month, and
  each monthly share is spread evenly over the month's days.

Weight rows of every vendor are unioned, totals per (month, provider, tag)
are aggregated and joined back as a broadcast together with the bills, and
owners are attached at midnight of each report date. Allocating all vendors
therefore costs one pass, not one per vendor. Monthly shares meet the owners'
intervals before their days are filled in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4, SUM8, WORK, days_in_month, json_str, share, to_day
from ..sources import ledger as L
from .context import Sources, shared_layer

OUT = ["report_date", "account_id", "sales_id", "am_id"]
ACQUIRING_INCOME_RATE = 0.0025
STABLECOIN_PROVIDERS = {"USDT": "WIRE_B-usdt", "USDC": "WIRE_B-usdc"}
WIRE_PROVIDERS = ["WIRE_A", "WIRE_B"]


def _usd_value():
    return F.col("origin_amount").cast("decimal(18,4)") * F.col("usd_rate").cast("decimal(18,8)")


def _daily(df: DataFrame, day: str, value, provider=None) -> DataFrame:
    keys = [to_day(day).alias("report_date"), "account_id"] + (["provider"] if provider is None else [])
    out = df.groupBy(*keys).agg(F.sum(value).cast(SUM8).alias("weight"))
    return out if provider is None else out.withColumn("provider", F.lit(provider))


def card_bank_weights(src: Sources) -> DataFrame:
    """Daily booked consumption less booked reversals and closed credits, all channels."""
    t = src.live("card_transactions").filter(F.col("transaction_time").isNotNull())
    booked = F.col("status").isin("Closed", "Pending")
    amt = F.coalesce(F.col("usd_amount"), F.lit(0).cast("decimal(20,4)"))
    signed = (
        F.when((F.col("business_type") == "Consumption") & booked, amt)
        .when((F.col("business_type") == "Reversal") & booked, -F.abs(amt))
        .when((F.col("business_type") == "Credit") & (F.col("status") == "Closed"), -F.abs(amt))
    )
    t = t.withColumn("_w", signed).filter(F.col("_w").isNotNull())
    return _daily(t, "transaction_time", F.col("_w"), "CARDBANK")


def payout_weights(src: Sources) -> DataFrame:
    """Daily closed sub-account-to-payee payouts through the payout vendor."""
    t = src.live("transfers").filter(
        (F.col("business_type_detail") == "PAYOUT")
        & (F.col("transfer_type") == "SUB_ACCOUNT_TO_PAYEE")
        & (F.col("provider") == "PAYOUTCO")
        & (F.col("status") == "Closed")
    )
    return _daily(t, "create_time", F.coalesce(F.col("usd_amount"), F.lit(0)), "PAYOUTCO")


def fx_settlement_weights(src: Sources) -> DataFrame:
    """Daily USD value of closed CNY settlements, whatever bank carried them."""
    t = src.live("transfers").filter(
        (F.col("business_type_detail") == "SETTLEMENT") & (F.col("settlement_currency") == "CNY") & (F.col("status") == "Closed")
    )
    return _daily(t, "create_time", F.coalesce(F.col("usd_amount"), F.lit(0)), "FXBANK")


def exchange_weights(src: Sources) -> DataFrame:
    """Daily USD value of closed USDT sales."""
    t = src.live("crypto_transfers").filter((F.col("action") == "SELL") & (F.col("currency") == "USDT") & (F.col("status") == "Closed"))
    return _daily(t, "create_time", _usd_value(), "EXCHANGE")


def wires(src: Sources) -> DataFrame:
    t = src.live("crypto_transfers").filter(F.col("action").isin("WIRE_OUT", "WIRE_IN") & (F.col("status") == "Closed"))
    return t.withColumn("provider", json_str("extend_field", "$.platform")).filter(F.col("provider").isin(WIRE_PROVIDERS))


def wire_variable_weights(src: Sources) -> DataFrame:
    """Daily USD value of closed wires per wire vendor."""
    return _daily(wires(src), "create_time", _usd_value())


def stablecoin_weights(src: Sources) -> DataFrame:
    """Daily USD value of closed sales, one pool per coin."""
    t = src.live("crypto_transfers").filter((F.col("action") == "SELL") & (F.col("status") == "Closed") & F.col("currency").isin(list(STABLECOIN_PROVIDERS)))
    provider = F.when(F.col("currency") == "USDT", F.lit(STABLECOIN_PROVIDERS["USDT"])).otherwise(F.lit(STABLECOIN_PROVIDERS["USDC"]))
    return _daily(t.withColumn("provider", provider), "create_time", _usd_value())


def acquiring_weights(src: Sources) -> DataFrame:
    """Daily acquiring income of the first acquirer at 0.25%, and daily clearing amounts of type cost of the second."""
    from .issuer import revenue_amount

    rev = src.raw("revenue").filter((F.col("category") == "ACQUIRING") & (F.col("provider") == "ACQ_A"))
    return rev.groupBy(F.col("stat_date").alias("report_date"), "account_id").agg(
        (F.sum(revenue_amount()) * F.lit(ACQUIRING_INCOME_RATE).cast("decimal(10,4)")).cast(SUM8).alias("weight")
    ).withColumn("provider", F.lit("ACQ_A")).unionByName(_clearing_costs(src))


def _clearing_costs(src: Sources) -> DataFrame:
    cost = src.records("account_amounts", "acquiring_clearings").filter((F.col("amount_type") == "cost") & F.col("clearing_date").isNotNull())
    by_day = cost.groupBy(F.col("clearing_date").alias("report_date"), "account_id")
    return by_day.agg(F.coalesce(F.sum("usd_amount"), F.lit(0)).cast(SUM8).alias("weight")).withColumn("provider", F.lit("ACQ_B"))


def card_hosting_members(src: Sources) -> DataFrame:
    """Issuer cards per customer not closed before each bill month's first instant (creation is not tested)."""
    bills = L.summed_bills(src.raw("monthly_ledger"), ["HOSTCO"], ["CHANNEL_COST", "CARD_CUSTOMIZATION_FEE"])
    bounds = bills.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if bounds["lo"] is None:
        return src.spark.createDataFrame([], "month date, account_id bigint, provider string, numerator bigint")
    cards = src.raw("cards").filter((F.col("provider") == "ISSUER") & F.col("delete_time").isNull())
    last = F.least(F.coalesce(F.trunc(to_day("delete_card_time"), "month"), F.lit(bounds["hi"])), F.lit(bounds["hi"]))
    # Cards are counted by their last month before the months up to it are filled in.
    counts = cards.withColumn("_last", last).filter(F.col("_last") >= F.lit(bounds["lo"])).groupBy("account_id", "_last").agg(F.count(F.lit(1)).alias("n"))
    months = counts.withColumn("month", F.explode(F.sequence(F.lit(bounds["lo"]), F.col("_last"), F.expr("INTERVAL 1 MONTH"))))
    return months.groupBy("month", "account_id").agg(F.sum("n").alias("numerator")).withColumn("provider", F.lit("HOSTCO"))


def card_production_members(src: Sources) -> DataFrame:
    """Physical cards made per customer and month, deleted or not."""
    cards = src.raw("cards").filter(F.col("form") == "PHYSICAL").withColumn("month", F.trunc(to_day("create_time"), "month"))
    return cards.groupBy("month", "account_id").agg(F.count(F.lit(1)).alias("numerator")).withColumn("provider", F.lit("PLASTIC"))


def custody_members(src: Sources) -> DataFrame:
    """Customers with a closed wallet-to-chain transfer in the month, one each."""
    t = src.live("crypto_transfers").filter((F.col("sender_type") == "WALLET") & (F.col("recipient_type") == "CHAIN") & (F.col("status") == "Closed"))
    m = t.select(F.trunc(to_day("create_time"), "month").alias("month"), "account_id").distinct()
    return m.withColumn("numerator", F.lit(1).cast("bigint")).withColumn("provider", F.lit("CUSTODY"))


def wire_fixed_members(src: Sources) -> DataFrame:
    """Customers that used a wire vendor in the month, one each."""
    m = wires(src).select(F.trunc(to_day("create_time"), "month").alias("month"), "account_id", "provider").distinct()
    return m.withColumn("numerator", F.lit(1).cast("bigint"))


def identity_check_weights(src: Sources) -> DataFrame:
    """Daily identity checks of each customer; look-ups are not billed."""
    checks = src.records("account_records", "identity_requests").filter((F.col("request_channel") == "IDCHECK") & (F.col("request_type") == "POST"))
    return _daily(checks.filter(F.col("account_id").isNotNull()), "create_time", F.lit(1), "IDCHECK")


def _members(src: Sources, rows: DataFrame, provider: str) -> DataFrame:
    """One share for each customer in every billed month that its first row does not postdate."""
    months = L.summed_bills(src.raw("monthly_ledger"), [provider], ["CHANNEL_COST"]).select("month").distinct()
    since = rows.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.trunc(to_day(F.min("create_time")), "month").alias("since"))
    shares = since.join(F.broadcast(months), F.col("since") <= F.col("month"))  # a few dozen billed months
    return shares.select("month", "account_id", F.lit(provider).alias("provider"), F.lit(1).cast("bigint").alias("numerator"))


def subaccount_members(src: Sources) -> DataFrame:
    """Customers that hold an active sub-account of the vendor."""
    held = (F.col("provider") == "SUBACCT") & (F.col("status") == "Active")
    return _members(src, src.records("account_records", "sub_accounts").filter(held), "SUBACCT")


def wallet_hosting_members(src: Sources) -> DataFrame:
    """Customers that have an enabled wallet address at the vendor."""
    hosted = (F.col("platform") == "WALLETHOST") & F.col("enabled")
    return _members(src, src.records("account_records", "wallet_addresses").filter(hosted), "WALLETHOST")


@dataclass(frozen=True)
class VendorRule:
    """One vendor's allocation: which bills, which weights, how they share."""

    name: str
    product_line: str
    tags: tuple[str, ...]
    mode: str  # "weighted", "weighted_or_equal" or "spread"
    rows: Callable[[Sources], DataFrame]


RULES = [
    VendorRule("card_hosting_cost", "CARD", ("CHANNEL_COST", "CARD_CUSTOMIZATION_FEE"), "spread", card_hosting_members),
    VendorRule("card_bank_cost", "CARD", ("CHANNEL_COST",), "weighted_or_equal", card_bank_weights),
    VendorRule("card_production_cost", "CARD", ("CHANNEL_COST",), "spread", card_production_members),
    VendorRule("payout_cost", "BANKING", ("CHANNEL_COST",), "weighted_or_equal", payout_weights),
    VendorRule("fx_settlement_cost", "BANKING", ("CHANNEL_COST",), "weighted_or_equal", fx_settlement_weights),
    VendorRule("exchange_cost", "CRYPTO", ("CHANNEL_COST",), "weighted_or_equal", exchange_weights),
    VendorRule("custody_cost", "CRYPTO", ("CHANNEL_COST",), "spread", custody_members),
    VendorRule("wire_cost", "CRYPTO", ("VARIABLE_FEE", "CHANNEL_COST"), "weighted", wire_variable_weights),
    VendorRule("wire_cost", "CRYPTO", ("FIXED_FEE",), "spread", wire_fixed_members),
    VendorRule("stablecoin_fx_cost", "CRYPTO", ("CHANNEL_COST",), "weighted", stablecoin_weights),
]
# Vendors that are billed apart from the combined vendor cost.
SEPARATE_RULES = [
    VendorRule("acquiring_cost", "ACQUIRING", ("CHANNEL_COST",), "weighted", acquiring_weights),
    VendorRule("identity_check_cost", "CARD", ("CHANNEL_COST",), "weighted", identity_check_weights),
    VendorRule("subaccount_cost", "BANKING", ("CHANNEL_COST",), "spread", subaccount_members),
    VendorRule("wallet_hosting_cost", "CRYPTO", ("CHANNEL_COST",), "spread", wallet_hosting_members),
]
SEPARATE_PROVIDERS = ["ACQ_A", "ACQ_B", "IDCHECK", "SUBACCT", "WALLETHOST"]
VENDOR_PROVIDERS = ["HOSTCO", "CARDBANK", "PLASTIC", "PAYOUTCO", "FXBANK", "EXCHANGE", "CUSTODY", "WIRE_A", "WIRE_B", "WIRE_B-usdt", "WIRE_B-usdc"]


def _tagged(rule: VendorRule, rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("tag", F.explode(F.array(*[F.lit(t) for t in rule.tags])))
    return rows.withColumn("job", F.lit(rule.name)).withColumn("product_line", F.lit(rule.product_line))


def allocate_bills(src: Sources, rules: Sequence[VendorRule]) -> tuple[DataFrame | None, DataFrame | None]:
    """Every rule's bills shared out to customers, before owners are known.

    Returns the shares by ``report_date``, then those by ``month``, whose cost is that of each day
    in it; either is None if no rule shares that way.
    """
    bills = F.broadcast(L.summed_bills(src.raw("monthly_ledger"), VENDOR_PROVIDERS + SEPARATE_PROVIDERS, L.COST_TAGS))
    daily, spread = None, None
    for rule in rules:
        rows = _tagged(rule, rule.rows(src))
        if rule.mode == "spread":
            rows = rows.select("job", "product_line", "month", "account_id", "provider", "tag", F.col("numerator").cast("decimal(20,0)").alias("numerator"))
            spread = rows if spread is None else spread.unionByName(rows)
        else:
            rows = rows.select(
                "job", "product_line", F.trunc("report_date", "month").alias("month"), "report_date", "account_id", "provider", "tag",
                "weight", F.lit(rule.mode == "weighted_or_equal").alias("equal_fallback"),
            )
            daily = rows if daily is None else daily.unionByName(rows)
    by = ["month", "provider", "tag"]
    if daily is not None:
        totals = daily.groupBy(*by).agg(F.sum("weight").alias("_total"), F.count(F.lit(1)).alias("_members"))
        tp = F.broadcast(totals.join(bills, by))
        j = daily.join(tp, by).filter((F.col("bill") != 0) & ((F.col("_total") != 0) | F.col("equal_fallback")))
        by_weight = F.col("_total") != 0
        j = j.withColumn("numerator", F.when(by_weight, F.col("weight")).otherwise(F.lit(1)).cast(SUM8))
        j = j.withColumn("denominator", F.when(by_weight, F.col("_total")).otherwise(F.col("_members")).cast(SUM8))
        j = j.withColumn("cost", share(F.col("bill"), F.col("numerator"), F.col("denominator")))
        daily = _costs(j, "report_date")
    if spread is not None:
        totals = spread.groupBy(*by).agg(F.sum("numerator").alias("denominator"))
        tp = F.broadcast(totals.join(bills, by).filter((F.col("denominator") != 0) & (F.col("bill") != 0)))
        j = spread.join(tp, by)
        ratio = F.try_divide(F.col("numerator"), F.col("denominator")).cast("decimal(30,20)")
        j = j.withColumn("_monthly", F.col("bill").cast(WORK) * ratio)
        j = j.withColumn("cost", F.round(F.col("_monthly") / days_in_month("month"), 4).cast(SUM4))
        spread = _costs(j, "month")
    return daily, spread


def allocate_vendors(src: Sources, rules: Sequence[VendorRule]) -> DataFrame:
    """Allocate every rule's bills in one pass and attach owners at midnight of each day."""
    return _to_owners(src, *allocate_bills(src, rules))


def _to_owners(src: Sources, daily: DataFrame | None, monthly: DataFrame | None) -> DataFrame:
    """Daily rows with their owners. Every day of a monthly share costs the same, so its days are filled in last."""
    if monthly is None:
        return src.attribute_at_midnight(daily)
    days = src.attribute_month_days(monthly).drop("month")
    return days if daily is None else src.attribute_at_midnight(daily).unionByName(days)


def _costs(j: DataFrame, day: str) -> DataFrame:
    money = [F.col("numerator").cast(SUM8).alias("numerator"), F.col("denominator").cast(SUM8).alias("denominator"), F.col("bill").cast(SUM4).alias("bill"), "cost"]
    return j.filter(F.col("cost") != 0).select("job", "product_line", day, "account_id", "provider", "tag", *money)


def _job(src: Sources, name: str, extra: Sequence[str], num_type: str) -> DataFrame:
    rules = [r for r in RULES + SEPARATE_RULES if r.name == name]
    out = allocate_vendors(src, rules)
    return out.select(
        *OUT, *extra, F.col("numerator").cast(num_type).alias("numerator"), F.col("denominator").cast(num_type).alias("denominator"), "bill", "cost"
    )


def card_hosting_cost(src: Sources) -> DataFrame:
    return _job(src, "card_hosting_cost", ["provider", "tag"], SUM4)


def card_bank_cost(src: Sources) -> DataFrame:
    return _job(src, "card_bank_cost", [], SUM4)


def card_production_cost(src: Sources) -> DataFrame:
    return _job(src, "card_production_cost", [], "bigint")


def payout_cost(src: Sources) -> DataFrame:
    return _job(src, "payout_cost", [], SUM4)


def fx_settlement_cost(src: Sources) -> DataFrame:
    return _job(src, "fx_settlement_cost", [], SUM4)


def exchange_cost(src: Sources) -> DataFrame:
    return _job(src, "exchange_cost", [], SUM8)


def custody_cost(src: Sources) -> DataFrame:
    return _job(src, "custody_cost", [], "bigint")


def wire_cost(src: Sources) -> DataFrame:
    return _job(src, "wire_cost", ["provider", "tag"], SUM8)


def stablecoin_fx_cost(src: Sources) -> DataFrame:
    return _job(src, "stablecoin_fx_cost", ["provider"], SUM8)


def acquiring_cost(src: Sources) -> DataFrame:
    """Two acquirers' monthly bills: one shared by daily acquiring income, the other by daily clearing costs."""
    return _job(src, "acquiring_cost", ["provider"], SUM8)


def identity_check_cost(src: Sources) -> DataFrame:
    """The identity-check vendor's monthly bill, shared by each customer's daily checks."""
    return _job(src, "identity_check_cost", ["provider"], SUM4)


def subaccount_cost(src: Sources) -> DataFrame:
    """The sub-account vendor's monthly bill, shared equally by customers with an active sub-account and spread over days."""
    return _job(src, "subaccount_cost", ["provider"], "bigint")


def wallet_hosting_cost(src: Sources) -> DataFrame:
    """The wallet hosting vendor's monthly bill, shared equally by customers with an enabled address and spread over days."""
    return _job(src, "wallet_hosting_cost", ["provider"], "bigint")


@shared_layer(keep=False, owned=False)
def vendor_shares(src: Sources) -> tuple[DataFrame, DataFrame]:
    """What each customer bears of the combined vendors' bills, by day and by month, whoever owns it."""
    return allocate_bills(src, RULES)


def vendor_cost_by_line(src: Sources, lines: Sequence[str]) -> DataFrame:
    """Daily vendor cost with a column for each product line.

    A customer's monthly shares are added up before their days are filled in,
    so that a day gets one row and not one for each vendor.
    """
    costs = {f"{p.lower()}_cost": F.when(F.col("product_line") == p, F.col("cost")) for p in lines}
    daily, monthly = vendor_shares(src)
    daily = daily.select("report_date", "account_id", *[c.alias(name) for name, c in costs.items()])
    return _to_owners(src, daily, monthly.groupBy("month", "account_id").agg(*[F.sum(c).alias(name) for name, c in costs.items()]))


@shared_layer(keep=False)
def vendor_cost(src: Sources) -> DataFrame:
    out = _to_owners(src, *vendor_shares(src))
    return out.select(
        *OUT, "product_line", "provider", "tag",
        F.col("numerator").cast(SUM4).alias("numerator"), F.col("denominator").cast(SUM4).alias("denominator"), "bill", "cost",
    )


def vendor_bill_reconcile(src: Sources) -> DataFrame:
    return reconcile_bills(L.summed_bills(src.raw("monthly_ledger"), VENDOR_PROVIDERS, L.COST_TAGS), vendor_cost(src))


def reconcile_bills(bills: DataFrame, costs: DataFrame) -> DataFrame:
    """What of each (month, provider, tag) bill the allocated daily costs carry, and what is left."""
    alloc = costs.withColumn("month", F.trunc("report_date", "month")).groupBy("month", "provider", "tag").agg(
        F.sum("cost").alias("allocated"), F.count(F.lit(1)).alias("_rows")
    )
    j = bills.join(alloc, ["month", "provider", "tag"], "left")
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast(SUM4)
    j = j.select("month", "provider", "tag", F.col("bill").cast(SUM4).alias("bill"), allocated.alias("allocated"), F.coalesce(F.col("_rows"), F.lit(0)).alias("_rows"))
    j = j.withColumn("unallocated", (F.col("bill") - F.col("allocated")).cast(SUM4))
    status = (
        F.when(F.col("_rows") == 0, F.lit("unallocated"))
        .when(F.abs(F.col("unallocated")) <= F.col("_rows") * F.lit(0.0001), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return j.withColumn("status", status).drop("_rows")


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_card_hosting_cost = _q(card_hosting_cost)
q_card_bank_cost = _q(card_bank_cost)
q_card_production_cost = _q(card_production_cost)
q_payout_cost = _q(payout_cost)
q_fx_settlement_cost = _q(fx_settlement_cost)
q_exchange_cost = _q(exchange_cost)
q_custody_cost = _q(custody_cost)
q_wire_cost = _q(wire_cost)
q_stablecoin_fx_cost = _q(stablecoin_fx_cost)
q_acquiring_cost = _q(acquiring_cost)
q_vendor_cost = _q(vendor_cost)
q_identity_check_cost = _q(identity_check_cost)
q_subaccount_cost = _q(subaccount_cost)
q_wallet_hosting_cost = _q(wallet_hosting_cost)
q_vendor_bill_reconcile = _q(vendor_bill_reconcile)
