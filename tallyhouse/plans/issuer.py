"""Issuer card channel: transactions priced by amount band, daily fee bases,
monthly multipliers, the allocated monthly bill and the channel's daily cost.

Flow: issuer_txn_detail → issuer_txn_fees → issuer_daily (+ monthly_rates)
→ issuer_fixed_fee → issuer_cost_daily → issuer_gross_profit_daily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4, half_up, to_day
from ..functions.pricing import band_value
from ..operators.allocation import allocate
from ..sources import ledger as L
from .context import GRAIN, Sources, shared_layer

# Issuer fee names in statement order: eight cost bases, then two rebates.
COST_FEES = ["reimbursement", "service", "auth_regular", "auth_vip", "vrm", "home_regular", "home_vip", "dcsf"]
REBATES = ["interchange_rebate", "incentive_rebate"]
ALL_FEES = COST_FEES + REBATES
HOME_COUNTRIES = ["HK", "HKG"]
SPECIAL_CODES = ["1001", "1103", "1105"]
FIVE_BANDS = [5, 10, 50, 250]
THREE_BANDS = [5, 50]

RATE_MONTHS = ("2025-07-01", "2026-06-01")


def rate_tag(fee: str) -> str:
    return f"ISSUER_{fee.upper()}_RATE"


@shared_layer(keep=False)
def issuer_txn_detail(src: Sources) -> DataFrame:
    t = src.live("card_transactions").filter(
        (F.col("provider") == "ISSUER")
        & F.col("business_type").isin("Consumption", "Reversal", "Credit")
        & F.col("transaction_time").isNotNull()
    )
    codes = F.from_json(F.col("special_source_data"), "struct<code: map<string,string>>").getField("code")
    special = F.coalesce(F.exists(F.map_keys(codes), lambda k: k.isin(SPECIAL_CODES)), F.lit(False))
    t = t.select(
        F.col("id").alias("txn_id"),
        "account_id",
        "transaction_time",
        "business_type",
        "status",
        F.coalesce(F.col("usd_amount"), F.lit(0).cast("decimal(20,4)")).alias("amount"),
        F.coalesce(F.col("country").isin(HOME_COUNTRIES), F.lit(False)).alias("is_home"),
        (F.col("country").isNotNull() & ~F.col("country").isin(HOME_COUNTRIES)).alias("is_abroad"),
        F.col("status").isin("Closed", "Pending").alias("is_booked"),
        special.alias("has_special_code"),
    )
    return src.attribute(t, "transaction_time")


def _fees(d: DataFrame) -> DataFrame:
    a = F.col("amount")
    cons = F.col("business_type") == "Consumption"
    abroad, home, booked = F.col("is_abroad"), F.col("is_home"), F.col("is_booked")
    plain = ~F.col("has_special_code")
    zero = F.lit(0).cast("decimal(38,8)")

    def fee(cond, value):
        return F.when(cond, value).otherwise(zero).cast("decimal(38,8)")

    service_rate = band_value(F.abs(a), FIVE_BANDS, [0.00095, 0.00145, 0.0022, 0.0037, 0.00445])
    dcsf = F.least(F.greatest(a * F.lit(0.0005).cast("decimal(10,6)"), F.lit(0.025).cast("decimal(10,4)")), F.lit(0.5).cast("decimal(10,4)"))
    return d.select(
        "*",
        fee(cons & abroad & booked, a * F.lit(0.0135).cast("decimal(10,6)")).alias("reimbursement_fee"),
        fee(abroad & booked, a * service_rate).alias("service_fee"),
        fee(cons & abroad & booked, band_value(a, FIVE_BANDS, [0.01, 0.055, 0.08, 0.12, 0.14])).alias("auth_regular_fee"),
        fee(cons & abroad & plain, band_value(a, FIVE_BANDS, [0.04, 0.22, 0.255, 0.48, 0.56])).alias("auth_vip_fee"),
        fee(cons & abroad & plain, F.lit(0.09)).alias("vrm_fee"),
        fee(cons & home & booked, band_value(a, THREE_BANDS, [0.004, 0.018, 0.032])).alias("home_regular_fee"),
        fee(cons & home & booked & plain, band_value(a, THREE_BANDS, [0.006, 0.027, 0.048])).alias("home_vip_fee"),
        fee(cons & abroad & plain, dcsf).alias("dcsf_fee"),
        fee(cons & abroad & booked, a * F.lit(0.02).cast("decimal(10,6)")).alias("interchange_rebate"),
        fee(cons & abroad & booked, a * F.lit(0.0118).cast("decimal(10,6)")).alias("incentive_rebate"),
    )


FEE_COLS = [f"{x}_fee" for x in COST_FEES] + REBATES


def issuer_txn_fees(src: Sources) -> DataFrame:
    return _fees(issuer_txn_detail(src)).select("txn_id", *FEE_COLS)


@shared_layer(keep=False)
def issuer_monthly_rates(src: Sources, first: str = RATE_MONTHS[0], last: str = RATE_MONTHS[1]) -> DataFrame:
    months = L.month_range(src.spark, first, last)
    return L.monthly_rates(src.raw("monthly_ledger"), months, [rate_tag(x) for x in ALL_FEES], "ISSUER")


def _active_months(src: Sources) -> tuple[str, str]:
    """First and last month with issuer transactions: every month gets its rates, not only reported ones."""
    times = src.raw("card_transactions").filter(F.col("provider") == "ISSUER").agg(F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last")).first()
    if times["first"] is None:
        return RATE_MONTHS
    return times["first"].strftime("%Y-%m-01"), times["last"].strftime("%Y-%m-01")


@shared_layer
def issuer_daily(src: Sources) -> DataFrame:
    fees = _fees(issuer_txn_detail(src)).withColumn("report_date", to_day("transaction_time"))
    daily = fees.groupBy(*GRAIN).agg(*[half_up(F.sum(c), 4).alias(f"{x}_base") for x, c in zip(ALL_FEES, FEE_COLS)])
    rates = issuer_monthly_rates(src, *_active_months(src))
    wide = rates.groupBy("month").pivot("tag", [rate_tag(x) for x in ALL_FEES]).agg(F.first("rate"))
    for x in ALL_FEES:
        wide = wide.withColumnRenamed(rate_tag(x), f"{x}_rate")
    daily = daily.withColumn("month", F.trunc("report_date", "month")).join(F.broadcast(wide), "month", "left")
    return daily.select(
        *GRAIN,
        *[f"{x}_base" for x in ALL_FEES],
        *[F.coalesce(F.col(f"{x}_rate"), F.lit(1)).cast("decimal(20,8)").alias(f"{x}_rate") for x in ALL_FEES],
    )


def _with_fixed_fee(src: Sources, daily: DataFrame, how: str = "inner") -> DataFrame:
    """The daily fact with each row's share of the monthly bill; ``how="left"`` keeps rows that get none."""
    rows = daily.withColumn("weight", F.col("incentive_rebate_base")).withColumn("month", F.trunc("report_date", "month"))
    return allocate(rows, L.picked_bill(src.raw("monthly_ledger"), "ISSUER", "CHANNEL_COST"), ["month"], out="fixed_fee", how=how)


def issuer_fixed_fee(src: Sources, daily: DataFrame | None = None) -> DataFrame:
    out = _with_fixed_fee(src, issuer_daily(src) if daily is None else daily)
    return out.select(*GRAIN, "bill_id", F.col("bill").cast("decimal(20,4)").alias("bill"), F.col("weight").cast(SUM4).alias("weight"), F.col("weight_total").cast(SUM4).alias("weight_total"), "fixed_fee")


def _product(base: str, rate: str):
    return F.col(base).cast("decimal(22,4)") * F.col(rate).cast("decimal(16,8)")


@shared_layer(keep=False)
def issuer_cost_daily(src: Sources) -> DataFrame:
    # The fact has one row per grain, so each row's share is worked out in place.
    daily = _with_fixed_fee(src, issuer_daily(src), "left")
    variable = None
    for x in COST_FEES:
        p = _product(f"{x}_base", f"{x}_rate")
        variable = p if variable is None else variable + p
    rebate = _product("interchange_rebate_base", "interchange_rebate_rate") + _product("incentive_rebate_base", "incentive_rebate_rate")
    fixed = F.coalesce(F.col("fixed_fee"), F.lit(0)).cast(SUM4)
    priced = daily.select(*GRAIN, half_up(variable).alias("variable_cost"), half_up(rebate).alias("rebate"), fixed.alias("fixed_fee"))
    return priced.select(*GRAIN, "variable_cost", "fixed_fee", (F.col("variable_cost") + F.col("fixed_fee")).cast(SUM4).alias("cost"), "rebate")


def revenue_amount(c: str = "effective_revenue"):
    """Revenue as money: null and NaN count 0, cast on entry before summing."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).cast("decimal(20,4)")


def profit_columns(df: DataFrame) -> DataFrame:
    """Add gross_profit and gross_margin from revenue_amount and cost_amount."""
    gp = (F.col("revenue_amount") - F.col("cost_amount")).cast(SUM4)
    df = df.withColumn("gross_profit", gp)
    margin = F.try_divide(F.col("gross_profit").cast("decimal(24,4)"), F.col("revenue_amount").cast("decimal(24,4)"))
    return df.withColumn(
        "gross_margin",
        F.when(F.col("revenue_amount") == 0, F.lit(0).cast("decimal(20,8)")).otherwise(F.round(margin, 8).cast("decimal(20,8)")),
    )


def issuer_gross_profit_daily(src: Sources) -> DataFrame:
    rev = src.raw("revenue").filter((F.col("category") == "CARD") & (F.col("provider") == "ISSUER"))
    rev = rev.groupBy(F.col("stat_date").alias("report_date"), "account_id").agg(F.sum(revenue_amount()).cast(SUM4).alias("revenue_amount"))
    cost = issuer_cost_daily(src).groupBy("report_date", "account_id").agg(F.sum("cost").cast(SUM4).alias("cost_amount"))
    cost = cost.filter(F.col("cost_amount") != 0)
    j = rev.join(cost, ["report_date", "account_id"], "full_outer")
    j = j.select(
        "report_date",
        "account_id",
        F.coalesce("revenue_amount", F.lit(0).cast(SUM4)).alias("revenue_amount"),
        F.coalesce("cost_amount", F.lit(0).cast(SUM4)).alias("cost_amount"),
    )
    return profit_columns(j)


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
MONTHLY_RATES_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) g(m)),
tags AS (SELECT unnest(['ISSUER_REIMBURSEMENT_RATE', 'ISSUER_SERVICE_RATE', 'ISSUER_AUTH_REGULAR_RATE', 'ISSUER_AUTH_VIP_RATE',
  'ISSUER_VRM_RATE', 'ISSUER_HOME_REGULAR_RATE', 'ISSUER_HOME_VIP_RATE', 'ISSUER_DCSF_RATE', 'ISSUER_INTERCHANGE_REBATE_RATE',
  'ISSUER_INCENTIVE_REBATE_RATE']) AS tag),
l AS (SELECT *, CAST(date_trunc('month', statistics_time + INTERVAL 8 HOUR) AS DATE) AS month FROM monthly_ledger
      WHERE delete_time IS NULL AND provider = 'ISSUER'),
m AS (SELECT month, tag, amount, id FROM l WHERE year(statistics_time) <> 2099
      QUALIFY row_number() OVER (PARTITION BY month, tag ORDER BY statistics_time DESC, update_time DESC, id DESC) = 1),
d AS (SELECT tag, amount, id FROM l WHERE year(statistics_time) = 2099
      QUALIFY row_number() OVER (PARTITION BY tag ORDER BY statistics_time DESC, update_time DESC, id DESC) = 1)
SELECT months.month, tags.tag, COALESCE(m.amount, d.amount, 1) AS rate,
       CASE WHEN m.id IS NOT NULL THEN 'month' WHEN d.id IS NOT NULL THEN 'default' ELSE 'none' END AS source,
       COALESCE(m.id, d.id) AS ledger_id
FROM months CROSS JOIN tags LEFT JOIN m ON m.month = months.month AND m.tag = tags.tag LEFT JOIN d ON d.tag = tags.tag
"""

ISSUER_TXN_FEES_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
d AS (
  SELECT id AS txn_id, business_type = 'Consumption' AS cons, COALESCE(usd_amount, 0) AS a,
         COALESCE(country IN ('HK', 'HKG'), false) AS home,
         country IS NOT NULL AND country NOT IN ('HK', 'HKG') AS abroad,
         status IN ('Closed', 'Pending') AS booked,
         NOT COALESCE(CASE WHEN json_valid(special_source_data) AND json_type(special_source_data, '$.code') = 'OBJECT'
                      THEN list_has_any(json_keys(special_source_data, '$.code'), ['1001', '1103', '1105']) END, false) AS plain
  FROM cur
  WHERE provider = 'ISSUER' AND delete_time IS NULL AND business_type IN ('Consumption', 'Reversal', 'Credit') AND transaction_time IS NOT NULL
)
SELECT txn_id,
  CASE WHEN cons AND abroad AND booked THEN a * 0.0135 ELSE 0 END AS reimbursement_fee,
  CASE WHEN abroad AND booked THEN a * CASE WHEN abs(a) < 5 THEN 0.00095 WHEN abs(a) < 10 THEN 0.00145 WHEN abs(a) < 50 THEN 0.0022
       WHEN abs(a) < 250 THEN 0.0037 ELSE 0.00445 END ELSE 0 END AS service_fee,
  CASE WHEN cons AND abroad AND booked THEN CASE WHEN a < 5 THEN 0.01 WHEN a < 10 THEN 0.055 WHEN a < 50 THEN 0.08 WHEN a < 250 THEN 0.12 ELSE 0.14 END
       ELSE 0 END AS auth_regular_fee,
  CASE WHEN cons AND abroad AND plain THEN CASE WHEN a < 5 THEN 0.04 WHEN a < 10 THEN 0.22 WHEN a < 50 THEN 0.255 WHEN a < 250 THEN 0.48 ELSE 0.56 END
       ELSE 0 END AS auth_vip_fee,
  CASE WHEN cons AND abroad AND plain THEN 0.09 ELSE 0 END AS vrm_fee,
  CASE WHEN cons AND home AND booked THEN CASE WHEN a < 5 THEN 0.004 WHEN a < 50 THEN 0.018 ELSE 0.032 END ELSE 0 END AS home_regular_fee,
  CASE WHEN cons AND home AND booked AND plain THEN CASE WHEN a < 5 THEN 0.006 WHEN a < 50 THEN 0.027 ELSE 0.048 END ELSE 0 END AS home_vip_fee,
  CASE WHEN cons AND abroad AND plain THEN least(greatest(a * 0.0005, 0.025), 0.5) ELSE 0 END AS dcsf_fee,
  CASE WHEN cons AND abroad AND booked THEN a * 0.02 ELSE 0 END AS interchange_rebate,
  CASE WHEN cons AND abroad AND booked THEN a * 0.0118 ELSE 0 END AS incentive_rebate
FROM d
"""


# Query entry points: (spark, folder) -> DataFrame


def q_issuer_txn_detail(spark: SparkSession, root: str) -> DataFrame:
    return issuer_txn_detail(Sources(spark, root))


def q_issuer_txn_fees(spark: SparkSession, root: str) -> DataFrame:
    return issuer_txn_fees(Sources(spark, root))


def q_monthly_rates(spark: SparkSession, root: str) -> DataFrame:
    return issuer_monthly_rates(Sources(spark, root))


def q_issuer_daily(spark: SparkSession, root: str) -> DataFrame:
    return issuer_daily(Sources(spark, root))


def q_issuer_fixed_fee(spark: SparkSession, root: str) -> DataFrame:
    return issuer_fixed_fee(Sources(spark, root))


def q_issuer_cost_daily(spark: SparkSession, root: str) -> DataFrame:
    return issuer_cost_daily(Sources(spark, root))
