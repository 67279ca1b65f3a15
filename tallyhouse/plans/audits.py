"""Reconciliation and data-quality checks: profiles, missing keys, duplicates,
timeline overlaps, count gaps, grain conflicts, late writes, divergence,
layer-by-layer comparisons, and a run of all checks whose findings are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import SUM4, to_day
from ..operators.temporal import owner_timeline
from ..sources.tables import current_rows
from . import commission as CM
from . import network as N
from . import vendors as V
from .context import Sources

DUPLICATE_TOP_K = 100
ROLLUP_TIME = "2026-06-15 00:00:00"
INFLATION_LIMIT = 1.05
PARTNER_TOLERANCE = 0.01
RECENT_SINCE = "2026-06-15 00:00:00"
RUN_DATE = "2026-07-01"


def table_profile_of(df: DataFrame, by: str) -> DataFrame:
    """Row count, distinct ids, deleted rows and latest times per category and overall ('ALL')."""
    r = df.rollup(by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("delete_time").isNotNull(), F.lit(1))).alias("deleted_count"),
        F.max("create_time").alias("latest_create_time"),
        F.max("update_time").alias("latest_update_time"),
        F.grouping(by).alias("_g"),
    )
    return r.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col(by)).alias(by), "row_count", "distinct_ids", "deleted_count", "latest_create_time", "latest_update_time")


def table_profile(src: Sources) -> DataFrame:
    return table_profile_of(src.raw("card_transactions"), "provider")


def settlement_missing_keys(src: Sources) -> DataFrame:
    t = src.live("card_transactions").filter(
        F.col("provider").isin("NETWORK", "PROCESSOR", "REBATE") & F.col("business_type").isin("Consumption", "Reversal", "Credit", "Refund")
    )
    s = src.live("settlements").filter(F.col("card_transaction_id").isNotNull())
    named = s.select(F.col("card_transaction_id").alias("id")).distinct()
    only_t = t.select("id").join(named, "id", "left_anti").select(F.lit("only_transactions").alias("side"), F.col("id").alias("key"))
    all_ids = src.raw("card_transactions").select("id").distinct()
    only_s = named.join(all_ids, "id", "left_anti").select(F.lit("only_settlements").alias("side"), F.col("id").alias("key"))
    return only_t.unionByName(only_s).distinct()


def repeated_keys(src: Sources) -> DataFrame:
    """Every card transaction id that has more than one row."""
    per = src.raw("card_transactions").groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("version").alias("version_count"),
        F.array_sort(F.collect_set("account_id")).alias("_accounts"),
    )
    accounts = F.array_join(F.transform("_accounts", lambda x: x.cast("string")), ",").alias("accounts")
    return per.filter(F.col("row_count") > 1).select("id", "row_count", "version_count", accounts)


def duplicate_keys(src: Sources, k: int = DUPLICATE_TOP_K) -> DataFrame:
    top = repeated_keys(src).orderBy(F.col("row_count").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("row_count").desc(), F.col("id").asc())
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.select("rank", "id", "row_count", "version_count", "accounts")


def timeline_overlaps(src: Sources) -> DataFrame:
    t = owner_timeline(src.raw("assignments"))
    w = Window.partitionBy("account_id").orderBy("valid_from", "assignment_id")
    t = t.withColumn("next_assignment_id", F.lead("assignment_id").over(w)).withColumn("next_valid_from", F.lead("valid_from").over(w))
    hit = F.col("next_assignment_id").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_valid_from")))
    return t.filter(hit).select("account_id", "assignment_id", "next_assignment_id", "valid_to", "next_valid_from", F.col("valid_to").isNull().alias("open_ended"))


def settlement_mirror_rows(settlements: DataFrame) -> DataFrame:
    """Final settlement mirror: one row per id, highest version then latest update, tombstones kept."""
    cur = current_rows(settlements)
    return cur.select(
        "id", "transaction_id", "card_transaction_id", "provider", "transaction_type", "billing_amount", "settlement_day", "version",
        F.col("delete_time").isNotNull().alias("is_deleted"), to_day("create_time").alias("dt"), "update_time", "raw_data",
    )


def daily_count_gap(src: Sources) -> DataFrame:
    raw = src.raw("settlements")
    source = raw.groupBy(to_day("update_time").alias("update_date")).agg(F.count(F.lit(1)).alias("source_count"))
    target = settlement_mirror_rows(raw).groupBy(to_day("update_time").alias("update_date")).agg(F.count(F.lit(1)).alias("target_count"))
    j = source.join(target, "update_date", "full_outer")
    j = j.select("update_date", F.coalesce("source_count", F.lit(0)).alias("source_count"), F.coalesce("target_count", F.lit(0)).alias("target_count"))
    return j.withColumn("gap", F.col("source_count") - F.col("target_count"))


def grain_conflicts(src: Sources) -> DataFrame:
    d = N.network_daily(src)
    g = d.groupBy("report_date", "account_id").agg(
        F.countDistinct(F.struct("sales_id", "am_id")).alias("owner_sets"), F.count(F.lit(1)).alias("row_count")
    )
    return g.filter(F.col("owner_sets") > 1)


def late_write_audit(src: Sources, rollup_time: str = ROLLUP_TIME) -> DataFrame:
    t = src.live("card_transactions").filter(
        (F.col("provider") == "NETWORK") & (F.col("business_type") == "Consumption") & F.col("transaction_time").isNotNull()
    )
    amt = F.coalesce(F.col("usd_amount"), F.lit(0))
    early = F.col("create_time") < F.lit(rollup_time).cast("timestamp_ntz")
    return t.groupBy(F.trunc(to_day("transaction_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("all_count"),
        F.sum(amt).cast(SUM4).alias("all_amount"),
        F.count(F.when(early, F.lit(1))).alias("early_count"),
        F.coalesce(F.sum(F.when(early, amt)), F.lit(0)).cast(SUM4).alias("early_amount"),
        F.count(F.when(~early, F.lit(1))).alias("late_count"),
        F.coalesce(F.sum(F.when(~early, amt)), F.lit(0)).cast(SUM4).alias("late_amount"),
    )


def divergence_report(src: Sources, limit: float = INFLATION_LIMIT) -> DataFrame:
    amt = F.coalesce(F.col("usd_amount"), F.lit(0))
    raw = src.raw("card_transactions").filter(F.col("transaction_time").isNotNull())
    source = raw.groupBy(to_day("transaction_time").alias("day")).agg(F.sum(amt).cast(SUM4).alias("source_amount"))
    cur = src.live("card_transactions").filter(F.col("transaction_time").isNotNull())
    target = cur.groupBy(to_day("transaction_time").alias("day")).agg(F.sum(amt).cast(SUM4).alias("target_amount"))
    days = source.join(target, "day", "full_outer").withColumn("_has_target", F.col("target_amount").isNotNull())
    days = days.select(
        "day", F.coalesce("source_amount", F.lit(0)).cast(SUM4).alias("source_amount"), F.coalesce("target_amount", F.lit(0)).cast(SUM4).alias("target_amount"), "_has_target"
    )

    def ratio():
        return F.when(F.col("target_amount") != 0, F.round(F.try_divide(F.col("source_amount").cast("decimal(24,4)"), F.col("target_amount").cast("decimal(24,4)")), 6)).cast("decimal(20,6)")

    flag = (
        F.when(~F.col("_has_target"), F.lit("missing"))
        .when((F.col("target_amount") == 0) & (F.col("source_amount") != 0), F.lit("zeroed"))
        .when(F.col("ratio") > F.lit(limit), F.lit("inflated"))
        .otherwise(F.lit("ok"))
    )
    day_rows = days.withColumn("ratio", ratio()).withColumn("flag", flag)
    r = days.withColumn("period_start", F.trunc("day", "month")).rollup("period_start").agg(
        F.sum("source_amount").cast(SUM4).alias("source_amount"), F.sum("target_amount").cast(SUM4).alias("target_amount"), F.grouping("period_start").alias("_g")
    )
    first_inflated = day_rows.filter(F.col("flag") == "inflated").agg(F.min("day").alias("first_inflated_day"))
    months = r.filter(F.col("_g") == 0).select(F.lit("month").alias("level"), "period_start", "source_amount", "target_amount")
    total = r.filter(F.col("_g") == 1).select(F.lit("total").alias("level"), F.lit(None).cast("date").alias("period_start"), "source_amount", "target_amount")
    total = total.withColumn("_k", F.lit(1)).join(first_inflated.withColumn("_k", F.lit(1)), "_k").drop("_k")
    out_days = day_rows.select(F.lit("day").alias("level"), F.col("day").alias("period_start"), "source_amount", "target_amount", "ratio", "flag", F.lit(None).cast("date").alias("first_inflated_day"))
    out_months = months.select("*", ratio().alias("ratio"), F.lit(None).cast("string").alias("flag"), F.lit(None).cast("date").alias("first_inflated_day"))
    out_total = total.select("level", "period_start", "source_amount", "target_amount", ratio().alias("ratio"), F.lit(None).cast("string").alias("flag"), "first_inflated_day")
    return out_days.unionByName(out_months).unionByName(out_total)


def partner_reconcile(src: Sources, tolerance: float = PARTNER_TOLERANCE) -> DataFrame:
    ours = src.live("card_transactions").filter(
        F.col("provider").isin("PROCESSOR", "REBATE") & F.col("business_type").isin("Consumption", "Credit", "Refund")
    ).select(F.col("id").alias("key"), F.abs(F.coalesce(F.col("usd_amount"), F.lit(0))).cast(SUM4).alias("our_amount"))
    partner = src.live("settlements").filter(
        F.col("provider").isin("PROCESSOR", "REBATE")
        & F.col("transaction_type").isin("authorization.clearing", "refund.clearing")
        & F.col("card_transaction_id").isNotNull()
    )
    partner = partner.groupBy(F.col("card_transaction_id").alias("key")).agg(F.sum(F.abs(F.col("billing_amount")).cast("decimal(20,4)")).cast(SUM4).alias("partner_amount"))
    j = ours.join(partner, "key", "full_outer")
    status = (
        F.when(F.col("partner_amount").isNull(), F.lit("only_ours"))
        .when(F.col("our_amount").isNull(), F.lit("only_partner"))
        .when(F.abs(F.col("our_amount") - F.col("partner_amount")) > F.lit(tolerance), F.lit("amount_mismatch"))
        .otherwise(F.lit("matched"))
    )
    return j.select("key", status.alias("status"), "our_amount", "partner_amount")


def _monthly(rows: DataFrame, day: str, value: str, layer: str) -> DataFrame:
    return rows.groupBy(F.trunc(day, "month").alias("month")).agg(F.coalesce(F.sum(value), F.lit(0)).cast(SUM4).alias(layer))


def raw_net_volume(src: Sources) -> DataFrame:
    """Net cleared network volume per settled transaction, joined straight from the source tables."""
    t = N.network_transactions(src).filter(F.col("business_type").isin("Consumption", "Credit") & F.col("original_completion_time").isNotNull())
    t = t.filter(~F.coalesce(F.col("merchant_name").startswith(N.EXCLUDED_MERCHANT_PREFIX), F.lit(False)))
    schemes = src.raw("cards").filter(F.col("type").isin("MASTER", "VISA")).select(F.col("id").alias("card_id"))
    cleared = F.col("transaction_type").isin("authorization.clearing", "refund.clearing") & (F.get_json_object("raw_data", "$.responseCode") == "APPROVE")
    s = N.live_settlements(src).filter(cleared & ~F.col("raw_data").contains("\\u0000"))
    s = s.select(F.col("card_transaction_id").alias("id"), (-F.col("billing_amount").cast("decimal(20,4)")).alias("net"))
    return t.join(schemes, "card_id", "left_semi").join(s, "id").select(to_day("original_completion_time").alias("day"), "net")


def layer_reconcile(src: Sources) -> DataFrame:
    """One measure per month as the raw tables, the detail layer and the last layer have it, with the differences.

    Measures are the network's net cleared volume (source tables, transaction
    detail, daily fact) and commissionable revenue, negative lines as 0 (revenue
    lines, commission estimate, commission overview). Layers that agree differ by 0.
    """
    volume = [
        _monthly(raw_net_volume(src), "day", "net", "raw_value"),
        _monthly(N.volume_rows(N.network_txn_detail(src)), "report_date", "total_net_amount", "detail_value"),
        _monthly(N.network_daily(src), "report_date", "total_net_amount", "daily_value"),
    ]
    revenue = [
        _monthly(CM.revenue_lines(src).withColumn("rev", F.greatest("revenue", F.lit(0))), "line_month", "rev", "raw_value"),
        _monthly(CM.commission_estimate(src), "line_month", "rev", "detail_value"),
        _monthly(CM.commission_overview(src), "line_month", "revenue", "daily_value"),
    ]
    parts = []
    for measure, (raw, detail, daily) in (("network_net_volume", volume), ("commission_revenue", revenue)):
        parts.append(raw.join(detail, "month", "full_outer").join(daily, "month", "full_outer").na.fill(0).withColumn("measure", F.lit(measure)))
    out = parts[0].unionByName(parts[1]).select("measure", "month", *[F.coalesce(c, F.lit(0)).cast(SUM4).alias(c) for c in ("raw_value", "detail_value", "daily_value")])
    return out.withColumn("raw_minus_detail", (F.col("raw_value") - F.col("detail_value")).cast(SUM4)).withColumn(
        "detail_minus_daily", (F.col("detail_value") - F.col("daily_value")).cast(SUM4)
    )


def cost_jump_audit(src: Sources, since: str = RECENT_SINCE) -> DataFrame:
    """Stored network cost per month and writer, what was touched lately, and what exclusions take out.

    ``recent_*`` count rows created or updated since ``since``. The settlements
    on the exclusion list, and their net volume, are repeated on every writer's
    row of their month.
    """
    cost = sum(F.coalesce(c, F.lit(0)) for c in ("event_cost", "volume_fee", "fixed_fee"))
    recent = (F.col("create_time") >= F.lit(since).cast("timestamp_ntz")) | (F.col("update_time") >= F.lit(since).cast("timestamp_ntz"))
    writes = src.records("account_amounts", "network_daily_writes").withColumn("cost", cost).withColumn("recent", recent)
    totals = writes.groupBy(F.trunc("report_date", "month").alias("month"), "writer").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("cost").cast(SUM4).alias("cost"),
        F.count_if("recent").alias("recent_rows"),
        F.coalesce(F.sum(F.when(F.col("recent"), F.col("cost"))), F.lit(0)).cast(SUM4).alias("recent_cost"),
    )
    listed = src.records("linked_records", "settlement_exclusions").select(F.col("settlement_id").alias("id"))
    left_out = src.live("settlements").filter(F.col("provider") == "NETWORK").join(listed, "id", "left_semi")
    effect = left_out.groupBy(F.trunc("settlement_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("excluded_settlements"), F.sum(-F.col("billing_amount").cast("decimal(20,4)")).cast(SUM4).alias("excluded_volume")
    )
    j = totals.join(effect, "month", "full_outer")
    return j.select("month", "writer", *[F.coalesce(c, F.lit(0)).cast(j.schema[c].dataType).alias(c) for c in j.columns if c not in ("month", "writer")])


# The checks of a full run; each gives its findings as rows.
CHECKS = {
    "settlement_missing_keys": settlement_missing_keys,
    "duplicate_keys": repeated_keys,
    "timeline_overlaps": timeline_overlaps,
    "grain_conflicts": grain_conflicts,
    "rebate_sign_audit": CM.rebate_sign_audit,
    "daily_count_gap": lambda src: daily_count_gap(src).filter(F.col("gap") != 0),
    "vendor_bill_reconcile": lambda src: V.vendor_bill_reconcile(src).filter(F.col("status") == "mismatch"),
    "partner_reconcile": lambda src: partner_reconcile(src).filter(F.col("status") != "matched"),
    "divergence_report": lambda src: divergence_report(src).filter((F.col("level") == "day") & (F.col("flag") != "ok")),
}


def run_checks(src: Sources, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Run every check, store all findings under their check and run date, and report from what is stored.

    A finding is kept as JSON with the columns of its check. Each check also
    stores one row without a finding, so that a rerun for the same date clears
    findings that are gone, and a check that finds nothing is in the report.
    """
    found = src.spark.createDataFrame([(name, None) for name in CHECKS], "check_name string, finding string")
    for name, check in CHECKS.items():
        rows = check(src)
        found = found.unionByName(rows.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*rows.columns)).alias("finding")))
    day = F.lit(run_date).cast("date")
    spread = found.withColumn("run_date", day).hint("rebalance", F.col("check_name"))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "check_name").parquet(folder)
    stored = src.spark.read.schema("finding string, run_date date, check_name string").parquet(folder).filter(F.col("run_date") == day)
    report = stored.groupBy("check_name").agg(F.count("finding").alias("findings"))
    return report.withColumn("passed", F.col("findings") == 0)


def warehouse_audit(src: Sources) -> DataFrame:
    """All checks over sources, layers and bills: how much each finds, and whether it passes."""
    return run_checks(src, src.folder("audit_findings"))


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
TABLE_PROFILE_SQL = """
SELECT COALESCE(provider, 'ALL') AS provider, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE delete_time IS NOT NULL) AS deleted_count,
       MAX(create_time) AS latest_create_time, MAX(update_time) AS latest_update_time
FROM card_transactions GROUP BY ROLLUP (provider)
"""

LATE_WRITE_AUDIT_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1)
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month,
       COUNT(*) AS all_count, COALESCE(SUM(COALESCE(usd_amount, 0)), 0) AS all_amount,
       COUNT(*) FILTER (WHERE create_time < TIMESTAMP '2026-06-15 00:00:00') AS early_count,
       COALESCE(SUM(COALESCE(usd_amount, 0)) FILTER (WHERE create_time < TIMESTAMP '2026-06-15 00:00:00'), 0) AS early_amount,
       COUNT(*) FILTER (WHERE NOT create_time < TIMESTAMP '2026-06-15 00:00:00') AS late_count,
       COALESCE(SUM(COALESCE(usd_amount, 0)) FILTER (WHERE NOT create_time < TIMESTAMP '2026-06-15 00:00:00'), 0) AS late_amount
FROM cur
WHERE delete_time IS NULL AND provider = 'NETWORK' AND business_type = 'Consumption' AND transaction_time IS NOT NULL
GROUP BY ALL
"""

TIMELINE_OVERLAPS_SQL = """
WITH t AS (
  SELECT id AS assignment_id, account_id, create_time AS valid_from, delete_time AS valid_to
  FROM assignments WHERE account_id IS NOT NULL AND create_time IS NOT NULL
), n AS (
  SELECT *, lead(assignment_id) OVER w AS next_assignment_id, lead(valid_from) OVER w AS next_valid_from
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY valid_from, assignment_id)
)
SELECT account_id, assignment_id, next_assignment_id, valid_to, next_valid_from, valid_to IS NULL AS open_ended
FROM n WHERE next_assignment_id IS NOT NULL AND (valid_to IS NULL OR valid_to > next_valid_from)
"""

SETTLEMENT_MISSING_KEYS_SQL = """
WITH t AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
s AS (SELECT * FROM settlements QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
live_t AS (SELECT id FROM t WHERE delete_time IS NULL AND provider IN ('NETWORK', 'PROCESSOR', 'REBATE')
           AND business_type IN ('Consumption', 'Reversal', 'Credit', 'Refund')),
named AS (SELECT DISTINCT card_transaction_id AS id FROM s WHERE delete_time IS NULL AND card_transaction_id IS NOT NULL)
SELECT 'only_transactions' AS side, id AS key FROM live_t WHERE id NOT IN (SELECT id FROM named)
UNION
SELECT 'only_settlements' AS side, id AS key FROM named WHERE id NOT IN (SELECT id FROM card_transactions)
"""


DUPLICATE_KEYS_SQL = """
WITH per AS (
  SELECT id, COUNT(*) AS row_count, COUNT(DISTINCT version) AS version_count,
         array_to_string(list_sort(list_distinct(list(account_id))), ',') AS accounts
  FROM card_transactions GROUP BY id HAVING COUNT(*) > 1
)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, id ASC) AS INTEGER) AS rank, id, row_count, version_count, accounts
FROM per ORDER BY row_count DESC, id ASC LIMIT 100
"""

PARTNER_RECONCILE_SQL = """
WITH t AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
s AS (SELECT * FROM settlements QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
ours AS (
  SELECT id AS key, abs(COALESCE(usd_amount, 0)) AS our_amount FROM t
  WHERE delete_time IS NULL AND provider IN ('PROCESSOR', 'REBATE') AND business_type IN ('Consumption', 'Credit', 'Refund')
), partner AS (
  SELECT card_transaction_id AS key, SUM(CAST(abs(billing_amount) AS DECIMAL(20, 4))) AS partner_amount FROM s
  WHERE delete_time IS NULL AND provider IN ('PROCESSOR', 'REBATE') AND transaction_type IN ('authorization.clearing', 'refund.clearing')
    AND card_transaction_id IS NOT NULL
  GROUP BY 1
)
SELECT COALESCE(o.key, p.key) AS key,
       CASE WHEN p.key IS NULL THEN 'only_ours' WHEN o.key IS NULL THEN 'only_partner'
            WHEN abs(o.our_amount - p.partner_amount) > 0.01 THEN 'amount_mismatch' ELSE 'matched' END AS status,
       o.our_amount, p.partner_amount
FROM ours o FULL OUTER JOIN partner p ON o.key = p.key
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_table_profile = _q(table_profile)
q_settlement_missing_keys = _q(settlement_missing_keys)
q_duplicate_keys = _q(duplicate_keys)
q_timeline_overlaps = _q(timeline_overlaps)
q_daily_count_gap = _q(daily_count_gap)
q_grain_conflicts = _q(grain_conflicts)
q_late_write_audit = _q(late_write_audit)
q_divergence_report = _q(divergence_report)
q_partner_reconcile = _q(partner_reconcile)
q_layer_reconcile = _q(layer_reconcile)
q_cost_jump_audit = _q(cost_jump_audit)
q_warehouse_audit = _q(warehouse_audit)
