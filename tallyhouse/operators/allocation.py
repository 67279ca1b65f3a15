"""Allocation of monthly pools to rows by weight.

Pools are per month (a handful of rows per month and provider), so their
totals are aggregated first and joined back as a broadcast: no window spans a
whole month, and a hot customer never pulls a month onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SUM4, WORK, days_in_month, share
from .sizing import bounded


def weight_totals(rows: DataFrame, by: Sequence[str], weight: str = "weight", total: str = "weight_total") -> DataFrame:
    return rows.groupBy(*by).agg(F.sum(weight).alias(total), F.count(F.lit(1)).alias("_members"))


def allocate(
    rows: DataFrame,
    pools: DataFrame,
    by: Sequence[str],
    weight: str = "weight",
    pool: str = "bill",
    out: str = "cost",
    total: str = "weight_total",
    how: str = "inner",
) -> DataFrame:
    """pool × weight / Σ weight within each ``by`` group, half up to 4 places.

    Signed weights are used as they are. A zero pool or a zero weight sum
    gives no rows, or with ``how="left"`` rows without a share. Rounding
    residue is not redistributed.
    """
    totals = weight_totals(rows, by, weight, total).drop("_members")
    tp = bounded(totals.join(pools, list(by)).filter((F.col(total) != 0) & (F.col(pool) != 0)))
    return rows.join(tp, list(by), how).withColumn(out, share(F.col(pool), F.col(weight), F.col(total)))


def month_days(months: DataFrame, month: str = "month") -> DataFrame:
    """Every day of each month, with the month's length (a calendar spine)."""
    return months.withColumn(
        "report_date", F.explode(F.sequence(F.col(month), F.last_day(F.col(month)), F.expr("INTERVAL 1 DAY")))
    ).withColumn("days_in_month", days_in_month(F.col(month)))


def allocate_spread(
    members: DataFrame,
    pools: DataFrame,
    by: Sequence[str],
    count: str = "numerator",
    pool: str = "bill",
    out: str = "cost",
) -> DataFrame:
    """Monthly share by member count, spread evenly over the month's days.

    share = pool × count / Σ count; each day gets share / days, rounded once
    at the end. Zero pools or zero totals give no rows.
    """
    totals = members.groupBy(*by).agg(F.sum(count).alias("denominator"))
    tp = bounded(totals.join(pools, list(by)).filter((F.col("denominator") != 0) & (F.col(pool) != 0)))
    j = members.join(tp, list(by))
    ratio = F.try_divide(F.col(count).cast("decimal(20,0)"), F.col("denominator").cast("decimal(20,0)")).cast("decimal(30,20)")
    j = j.withColumn("_monthly", F.col(pool).cast(WORK) * ratio)
    days = bounded(month_days(j.select("month").distinct()))
    j = j.join(days, "month")
    return j.withColumn(out, F.round(F.col("_monthly") / F.col("days_in_month"), 4).cast(SUM4)).drop("_monthly", "days_in_month")


def allocate_by_day(rows: DataFrame, pools: DataFrame, weight: str = "weight", pool: str = "bill", how: str = "inner") -> DataFrame:
    """Split a monthly pool evenly over calendar days, then share each day's part by weight.

    Days whose weight sum is zero keep their part unallocated; ``how="left"``
    keeps their rows, without a share.
    """
    p = pools.withColumn("day_pool", (F.col(pool).cast("decimal(24,4)") / days_in_month(F.col("month"))).cast("decimal(38,8)"))
    totals = rows.groupBy("month", "report_date").agg(F.sum(weight).alias("weight_total"))
    tp = bounded(totals.join(p, "month").filter((F.col("weight_total") != 0) & (F.col(pool) != 0)))
    j = rows.join(tp, ["month", "report_date"], how)
    ratio = F.try_divide(F.col(weight).cast("decimal(24,8)"), F.col("weight_total").cast("decimal(24,8)")).cast("decimal(30,20)")
    return j.withColumn("fixed_fee", F.round(F.col("day_pool").cast("decimal(20,8)") * ratio, 4).cast(SUM4))
