"""The hand-entered monthly ledger: vendor bills, actual costs and monthly rate multipliers.

A ledger row belongs to the month of its statistics time on the UTC+8
business clock. Rows dated in 2099 are the default of their tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ledger_month
from ..operators.sizing import bounded

# Tags that are vendor bills; income, actual-cost and rate tags never become cost.
COST_TAGS = ["CHANNEL_COST", "FIXED_FEE", "VARIABLE_FEE", "PLATFORM_FEE", "CARD_CUSTOMIZATION_FEE"]
DEFAULT_YEAR = 2099


def with_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("month", ledger_month("statistics_time"))


def live_ledger(ledger: DataFrame) -> DataFrame:
    return with_month(ledger.filter(F.col("delete_time").isNull()))


def summed_bills(ledger: DataFrame, providers: Sequence[str], tags: Sequence[str] = ("CHANNEL_COST",)) -> DataFrame:
    """Σ of live amounts per (month, provider, tag) for the given providers and tags."""
    rows = live_ledger(ledger).filter(F.col("provider").isin(list(providers)) & F.col("tag").isin(list(tags)))
    rows = rows.filter(F.year("statistics_time") != DEFAULT_YEAR)
    return rows.groupBy("month", "provider", "tag").agg(F.sum("amount").alias("bill"))


def picked_rows(ledger: DataFrame, provider: str, tag: str) -> DataFrame:
    """The one live row per month of a provider and tag: latest statistics time, update time, id."""
    rows = live_ledger(ledger).filter((F.col("provider") == provider) & (F.col("tag") == tag))
    rows = rows.filter(F.year("statistics_time") != DEFAULT_YEAR)
    w = Window.partitionBy("month").orderBy(F.col("statistics_time").desc(), F.col("update_time").desc(), F.col("id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def picked_bill(ledger: DataFrame, provider: str, tag: str = "CHANNEL_COST") -> DataFrame:
    """(month, bill_id, bill) for months that have a bill row."""
    return picked_rows(ledger, provider, tag).select("month", F.col("id").alias("bill_id"), F.col("amount").alias("bill"))


def month_range(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def monthly_rates(ledger: DataFrame, months: DataFrame, tags: Sequence[str], provider: str = "ISSUER") -> DataFrame:
    """Rate per (month, tag): the month's row, else the tag's 2099 default row, else 1.

    Ties go to the latest statistics time, then update time, then id.
    """
    rows = live_ledger(ledger).filter((F.col("provider") == provider) & F.col("tag").isin(list(tags)))
    order = [F.col("statistics_time").desc(), F.col("update_time").desc(), F.col("id").desc()]
    monthly = rows.filter(F.year("statistics_time") != DEFAULT_YEAR)
    monthly = monthly.withColumn("_rn", F.row_number().over(Window.partitionBy("month", "tag").orderBy(*order)))
    monthly = monthly.filter("_rn = 1").select("month", "tag", F.col("amount").alias("_m_rate"), F.col("id").alias("_m_id"))
    default = rows.filter(F.year("statistics_time") == DEFAULT_YEAR)
    default = default.withColumn("_rn", F.row_number().over(Window.partitionBy("tag").orderBy(*order)))
    default = default.filter("_rn = 1").select("tag", F.col("amount").alias("_d_rate"), F.col("id").alias("_d_id"))
    grid = months.withColumn("tag", F.explode(F.array(*[F.lit(t) for t in tags])))
    out = grid.join(bounded(monthly), ["month", "tag"], "left").join(bounded(default), "tag", "left")
    return out.select(
        "month",
        "tag",
        F.coalesce(F.col("_m_rate"), F.col("_d_rate"), F.lit(1)).cast("decimal(20,8)").alias("rate"),
        F.when(F.col("_m_id").isNotNull(), F.lit("month"))
        .when(F.col("_d_id").isNotNull(), F.lit("default"))
        .otherwise(F.lit("none"))
        .alias("source"),
        F.coalesce(F.col("_m_id"), F.col("_d_id")).alias("ledger_id"),
    )


def ledger_revise(ledger: DataFrame, fresh: DataFrame, as_of: str) -> DataFrame:
    """Soft-delete live rows superseded by a fresh revision of the same provider, tag and detail.

    ``ledger`` is the target; ``fresh`` the revisions, which are added as they are.
    """
    keys = fresh.select("provider", "tag", "detail").distinct()
    target = ledger.alias("t").join(
        bounded(keys.withColumn("_hit", F.lit(True))).alias("k"),
        (F.col("t.provider") == F.col("k.provider")) & (F.col("t.tag") == F.col("k.tag")) & F.col("t.detail").eqNullSafe(F.col("k.detail")),
        "left",
    )
    retire = F.col("_hit").isNotNull() & F.col("t.delete_time").isNull()
    target = target.select(
        *[F.col(f"t.{c}") for c in ledger.columns if c != "delete_time"],
        F.when(retire, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("t.delete_time")).alias("delete_time"),
    )
    return target.unionByName(fresh)
