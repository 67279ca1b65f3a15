"""Incremental refresh jobs, raw mirrors and ledger revisions.

A refresh derives the scopes that changes touch, computes fresh rows from the
source rows inside them and replaces exactly these scopes in a stored table,
which then equals a full recompute. The jobs here first store the target as
it stood at a cut-off and then refresh it with the changes since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import LEDGER_OFFSET_HOURS, SUM4, ledger_month, to_day
from ..operators.refresh import in_window, missing_rows, null_safe_match, preview_scopes, replace_period, replace_scopes
from ..sources import ledger as L
from ..sources.schemas import schema
from ..sources.stored import MonthTable, in_months, months_between, months_of
from ..sources.tables import current_rows, live
from . import costs as C
from . import issuer as I
from . import marts as M
from . import network as N
from . import vendors as V
from .context import GRAIN, Sources
from .months import OPEN_END, month_slice, touched_fact_months, touched_months

CUT = "2026-06-15 00:00:00"
WINDOW = ("2026-06-15", "2026-07-01")
SCOPE_WINDOW = ("2026-06-01", "2026-07-01")
AS_OF = "2026-07-01 00:00:00"
REPORT_MONTHS = ("2025-07-01", "2026-06-01")
PERIOD = ("2026-05-01", "2026-06-01")
PERIOD_CUT = "2026-05-20 00:00:00"
OWNERS_AT = "2026-01-01 00:00:00"
MIRROR_REMARKS_LIMIT = 2000
MIRROR_COLUMNS = ["id", "account_id", "card_id", "status", "business_type", "provider", "usd_amount", "remarks", "version", "update_time"]


def changed_scopes_of(txns: DataFrame, start: str, end: str) -> DataFrame:
    """(report_date, account_id) of every version of each id touched in ``[start, end)``."""
    touched = txns.filter(in_window(["create_time", "update_time", "delete_time"], start, end)).select("id").distinct()
    rows = txns.join(touched, "id", "left_semi")
    a = rows.select(to_day("transaction_time").alias("report_date"), "account_id")
    b = rows.select(to_day("original_completion_time").alias("report_date"), "account_id")
    return a.unionByName(b).filter(F.col("report_date").isNotNull()).distinct()


def changed_scopes(src: Sources, window: tuple[str, str] = SCOPE_WINDOW) -> DataFrame:
    return changed_scopes_of(src.raw("card_transactions"), *window)


def ledger_scopes_of(ledger: DataFrame, spark: SparkSession, start: str, end: str) -> DataFrame:
    changed = ledger.filter(in_window(["create_time", "update_time", "delete_time"], start, end))
    dated = changed.filter(F.year("statistics_time") != L.DEFAULT_YEAR).select("provider", ledger_month().alias("month"))
    defaults = changed.filter(F.year("statistics_time") == L.DEFAULT_YEAR).select("provider").distinct()
    lo, hi = REPORT_MONTHS
    every = defaults.withColumn("month", F.explode(F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date"), F.expr("INTERVAL 1 MONTH"))))
    return dated.unionByName(every).distinct()


def ledger_scopes(src: Sources, window: tuple[str, str] = SCOPE_WINDOW) -> DataFrame:
    return ledger_scopes_of(src.raw("monthly_ledger"), src.spark, *window)


def _before(src: Sources, cut: str, *tables: str) -> Sources:
    """The sources as they stood at ``cut``, in the named tables or, without names, in all."""
    return Sources(src.spark, src.root, as_of_update=cut, cut_tables=tables or None)


def _card_mart_rows(src: Sources, near: DataFrame) -> DataFrame:
    """Card mart groups from the transactions with an id in ``near``, all versions of each considered."""
    versions = src.raw("card_transactions").join(near.distinct(), "id", "left_semi")
    return M.card_daily_from(M.card_rows(src, live(current_rows(versions))))


def refresh_card_mart(src: Sources, mart: MonthTable, since: str) -> None:
    """Replace the groups of a stored card mart that versions stamped from ``since`` on touch.

    A changed id touches the groups of its old and new versions. Only ids with a
    version in a touched group are ranked and aggregated, and only months with
    such a group are rewritten.
    """
    raw = src.raw("card_transactions")
    changed = raw.filter(F.col("update_time") >= F.lit(since).cast("timestamp_ntz")).select("id").distinct()
    keys = M.card_rows(src, raw.join(changed, "id", "left_semi")).select(*M.CARD_KEYS).distinct()
    keys = src.save(keys, "touched_card_groups")
    dated = raw.withColumn("create_date", to_day("create_time"))
    near = null_safe_match(dated, keys, [k for k in M.CARD_KEYS if k != "first_six"], "left_semi").select("id")
    months = months_of(keys, "create_date")
    mart.replace(replace_scopes(mart.read(months), _card_mart_rows(src, near), keys, M.CARD_KEYS), months)


def card_mart_key_refresh(src: Sources, cut: str = CUT) -> DataFrame:
    """The card mart as built at ``cut``, stored, then refreshed with the changes since."""
    mart = src.month_table("card_daily", "create_date").write(M.card_daily(_before(src, cut, "card_transactions")))
    refresh_card_mart(src, mart, cut)
    return mart.read()


def _issuer_scopes(src: Sources, window: tuple[str, str] = WINDOW) -> tuple[DataFrame, DataFrame]:
    days = changed_scopes(src, window)
    months = ledger_scopes(src, window).filter(F.col("provider") == "ISSUER").select("month")
    return days, months.filter(F.col("month").isNotNull())


def _month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("report_date", "month"))


def refresh_issuer_daily(src: Sources, daily: MonthTable, fixed: MonthTable, window: tuple[str, str]) -> None:
    """Bring the stored issuer fact and its fixed-fee rows up to date with the changes in ``window``.

    Changed (day, customer) scopes and months with a changed ledger row are
    computed anew from the transactions that have a version in them. One change
    moves every share of a month's bill, so fixed fees are replaced by whole
    months, from the refreshed fact.
    """
    days, ledger_months = _issuer_scopes(src, window)
    days = src.save(days, "touched_issuer_days")
    reopened = months_of(ledger_months, "month")
    if reopened and default_rates_changed(src, window):
        reopened = sorted({*reopened, *months_of(daily.read(), "report_date")})
    raw = src.raw("card_transactions")
    dated = raw.filter(F.col("provider") == "ISSUER").withColumn("report_date", to_day("transaction_time"))
    in_days = null_safe_match(dated, days, ["report_date", "account_id"], "left_semi").select("id")
    in_reopened = _month_key(dated).filter(in_months("month", reopened)).select("id")
    near = in_days.unionByName(in_reopened).distinct()
    fresh = _month_key(I.issuer_daily(src.with_table("card_transactions", raw.join(near, "id", "left_semi"))))
    touched = sorted({*months_of(days, "report_date"), *reopened})
    months = src.spark.createDataFrame([(m,) for m in reopened], "month date")
    step = replace_scopes(_month_key(daily.read(touched)), fresh, days, ["report_date", "account_id"])
    daily.replace(replace_scopes(step, fresh, months, ["month"]).drop("month"), touched)
    fixed.replace(I.issuer_fixed_fee(src, daily.read(touched)), touched)


def default_rates_changed(src: Sources, window: tuple[str, str], provider: str = "ISSUER") -> bool:
    """Whether a default rate row changed, which reopens every month."""
    rows = src.raw("monthly_ledger").filter((F.col("provider") == provider) & (F.year("statistics_time") == L.DEFAULT_YEAR))
    return not rows.filter(in_window(["create_time", "update_time", "delete_time"], *window)).isEmpty()


def issuer_daily_scope_refresh(src: Sources, cut: str = CUT) -> DataFrame:
    """The issuer fact as built at ``cut``, stored, then refreshed with every change since."""
    before = _before(src, cut, "card_transactions")
    daily = src.month_table("issuer_daily", "report_date").write(I.issuer_daily(before))
    fixed = src.month_table("issuer_fixed_fee", "report_date").write(I.issuer_fixed_fee(before))
    refresh_issuer_daily(src, daily, fixed, (cut, OPEN_END))
    return daily.read().select(*GRAIN, "reimbursement_base", "service_base", "incentive_rebate_base")


def refresh_preview(src: Sources, cut: str = CUT) -> DataFrame:
    days, _ = _issuer_scopes(src)
    target = I.issuer_daily(_before(src, cut, "card_transactions"))
    hit = preview_scopes(target, days, ["report_date", "account_id"])
    rows = hit.groupBy(F.trunc("report_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("rows_to_replace"))
    scopes = days.groupBy(F.trunc("report_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("scope_count"))
    return rows.join(scopes, "month", "left").select("month", F.coalesce("scope_count", F.lit(0)).cast("bigint").alias("scope_count"), "rows_to_replace")


def backfill_card_mart(src: Sources, mart: MonthTable, period: tuple[str, str]) -> None:
    """Replace a period of the stored card mart, reading only transactions with a version created in it."""
    start, end = (F.lit(d).cast("date") for d in period)
    day = to_day("create_time")
    near = src.raw("card_transactions").filter((day >= start) & (day < end)).select("id")
    months = months_between(*period)
    mart.replace(replace_period(mart.read(months), _card_mart_rows(src, near), "create_date", *period), months)


def period_backfill(src: Sources, period: tuple[str, str] = PERIOD, cut: str = PERIOD_CUT) -> DataFrame:
    """One period of the card mart as built at ``cut``, stored, then replaced by a recompute of that period."""
    mart = src.month_table("card_daily_backfilled", "create_date").write(M.card_daily(_before(src, cut, "card_transactions")))
    backfill_card_mart(src, mart, period)
    start, end = (F.lit(d).cast("date") for d in period)
    out = mart.read(months_between(*period)).filter((F.col("create_date") >= start) & (F.col("create_date") < end))
    return out.select(*M.CARD_KEYS, "original_amount", "txn_count")


def retire_fees(src: Sources, fees: MonthTable, since: str, as_of: str = AS_OF) -> None:
    """Bring stored network fixed fees up to date after changes of transactions and settlements.

    Only months that the changes touch are read and computed. Their fresh fees
    replace the stored ones; a grain that no longer gets a fee stays with fee 0
    and a deletion time.
    """
    months = touched_fact_months(src, since)
    fresh = N.network_fixed_fee(month_slice(src, months, months_of(fees.read(), "report_date"))).select(*GRAIN, "fixed_fee", F.lit(None).cast("timestamp_ntz").alias("delete_time"))
    fresh = src.save(_month_key(fresh).filter(in_months("month", months)).drop("month"), "fresh_fees")
    gone = null_safe_match(fees.read(months), fresh, GRAIN, "left_anti")
    retired = gone.select(*GRAIN, F.lit(0).cast(SUM4).alias("fixed_fee"), F.coalesce("delete_time", F.lit(as_of).cast("timestamp_ntz")).alias("delete_time"))
    fees.replace(fresh.unionByName(retired), months)


def retire_obsolete_fees(src: Sources, cut: str = CUT, as_of: str = AS_OF) -> DataFrame:
    """Network fixed fees as built at ``cut``, stored, then refreshed; returns the rows that no longer get a fee."""
    old = N.network_fixed_fee(_before(src, cut, "card_transactions", "settlements"))
    fees = src.month_table("network_fixed_fee", "report_date").write(old.select(*GRAIN, "fixed_fee", F.lit(None).cast("timestamp_ntz").alias("delete_time")))
    retire_fees(src, fees, cut, as_of)
    return fees.read().filter(F.col("delete_time").isNotNull())


def refresh_cost_profit(src: Sources, cost: MonthTable, profit: MonthTable, since: str) -> list:
    """Bring the stored total cost and gross profit up to date with all changes since then; returns the months replaced.

    Both then equal a full recompute in every month. Only facts that count in
    the replaced months are read.
    """
    months = touched_months(src, since, cost.read())
    part = month_slice(src, months, months_of(cost.read(), "report_date"))
    cost.replace(_month_key(C.total_cost_daily(part)).filter(in_months("month", months)).drop("month"), months)
    fresh = C.gross_profit_from(src.raw("revenue").filter(F.trunc("stat_date", "month").isin(months)), cost.read(months))
    profit.replace(fresh, months)
    return months


def cost_profit_refresh(src: Sources, cut: str = CUT) -> DataFrame:
    """Total cost and gross profit as built at ``cut``, stored, then brought up to date; returns the profit of the months that moved."""
    before = _before(src, cut)
    cost = src.month_table("total_cost_daily", "report_date").write(C.total_cost_daily(before))
    profit = src.month_table("gross_profit_daily", "report_date").write(C.gross_profit_from(before.raw("revenue"), cost.read()))
    return profit.read(refresh_cost_profit(src, cost, profit, cut))


def assignments_at(assignments: DataFrame, at: str) -> DataFrame:
    """Owner assignments as they stood at ``at``: later ones are absent, and those ended since then are open."""
    at = F.lit(at).cast("timestamp_ntz")
    return assignments.filter(F.col("create_time") < at).withColumn("delete_time", F.when(F.col("delete_time") < at, F.col("delete_time")))


def moved_customers(before: Sources, after: Sources) -> DataFrame:
    """Customers whose own or inherited owner intervals differ between two states."""
    old = before.candidate_lists.withColumnRenamed("_cands", "_old")
    both = old.join(after.candidate_lists, "_cand_account", "full_outer")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_cands"))).select(F.col("_cand_account").alias("account_id"))


def _sales_months(cost: DataFrame, name: str) -> DataFrame:
    return cost.groupBy(F.trunc("report_date", "month").alias("month"), "account_id", "sales_id").agg(F.sum("total_cost").cast(SUM4).alias(name))


def move_cost(before: Sources, after: Sources, cost: MonthTable) -> DataFrame:
    """Give stored daily cost to the owners of today; returns who gained and lost by month and customer.

    All stored rows of a customer whose owners changed are replaced together,
    so no day stays with the old owners; other customers' rows stay as stored.
    Facts outside the months with cost of such customers are not read.
    """
    moved = after.save(moved_customers(before, after), "moved_customers")
    held = after.save(null_safe_match(cost.read(), moved, ["account_id"], "left_semi"), "cost_before")
    months = months_of(held, "report_date")
    part = month_slice(after, months, months_of(cost.read(), "report_date"))
    fresh = _month_key(C.total_cost_daily(part)).filter(in_months("month", months)).drop("month")
    fresh = after.save(null_safe_match(fresh, moved, ["account_id"], "left_semi"), "cost_after")
    cost.replace(null_safe_match(cost.read(months), moved, ["account_id"], "left_anti").unionByName(fresh), months)
    both = _sales_months(held, "cost_before").unionByName(_sales_months(fresh, "cost_after"), allowMissingColumns=True)
    out = both.groupBy("month", "account_id", "sales_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM4).alias(c) for c in ("cost_before", "cost_after")])
    return out.withColumn("change", (F.col("cost_after") - F.col("cost_before")).cast(SUM4)).filter(F.col("change") != 0)


def owner_change_refresh(src: Sources, at: str = OWNERS_AT) -> DataFrame:
    """Total cost with the owners known at ``at``, stored, then moved to the owners of today; returns what moved.

    Cost is computed for both states of the owners; what does not depend on them is computed once.
    """
    for name, columns in C.COST_COLUMNS.items():
        src.keep_live(name, columns)
    src.keep(V.vendor_shares, owned=False)
    before = src.with_table("assignments", assignments_at(src.raw("assignments"), at))
    return move_cost(before, src, src.month_table("owned_cost_daily", "report_date").write(C.total_cost_daily(before)))


def mirror_rows(txns: DataFrame) -> DataFrame:
    """One current row per id with a deletion flag, creation date and remarks cut to 2,000 characters."""
    cur = current_rows(txns)
    return cur.select(
        *[c for c in MIRROR_COLUMNS if c != "remarks"],
        F.substring("remarks", 1, MIRROR_REMARKS_LIMIT).alias("remarks"),
        F.col("delete_time").isNotNull().alias("is_deleted"),
        to_day("create_time").alias("dt"),
    ).select(*MIRROR_COLUMNS, "is_deleted", "dt")


def card_transaction_mirror(src: Sources, folder: str | None = None) -> DataFrame:
    """Upsert every card transaction into the mirror table in ``folder`` and return the mirror."""
    folder = folder or src.folder("card_transaction_mirror")
    upsert_mirror(mirror_rows(src.raw("card_transactions")), folder)
    return src.spark.read.parquet(folder).select(*MIRROR_COLUMNS, "is_deleted", "dt")


def upsert_mirror(fresh: DataFrame, folder: str, key: str = "id") -> None:
    """Upsert mirror rows by key into a dt-partitioned table, rewriting only touched partitions.

    A row replaces the stored row of its key when its (version, update time)
    is not lower, so replays and reruns leave the table unchanged. A key keeps
    its creation date, and with it its partition.
    """
    spark = fresh.sparkSession
    rows = fresh
    try:
        stored = spark.read.parquet(folder).select(*fresh.columns)
    except AnalysisException:
        stored = None
    if stored is not None:
        rows = current_rows(null_safe_match(stored, fresh.select("dt"), ["dt"], "left_semi").unionByName(fresh), key)
    spread = rows.hint("rebalance", F.col("dt"))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(folder)


def mirror_field_diff(src: Sources, cut: str = CUT) -> DataFrame:
    target = mirror_rows(_before(src, cut, "card_transactions").raw("card_transactions"))
    source = mirror_rows(src.raw("card_transactions")).filter(F.col("update_time") >= F.lit(cut).cast("timestamp_ntz"))
    fields = ["status", "usd_amount", "is_deleted", "version"]
    t = target.select("id", *[F.col(c).alias(f"_t_{c}") for c in fields], F.lit(True).alias("_present"))
    j = source.join(t, "id", "left")
    diffs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in fields]))
    j = j.withColumn("_diffs", diffs)
    label = F.when(F.col("_present").isNull(), F.lit("missing")).when(F.size("_diffs") > 0, F.lit("mismatched"))
    j = j.withColumn("label", label).filter(F.col("label").isNotNull())
    return j.select("id", "label", F.when(F.col("label") == "missing", F.lit("")).otherwise(F.array_join("_diffs", ",")).alias("changed_fields"))


def ledger_revise_job(src: Sources, as_of: str = AS_OF) -> DataFrame:
    ledger = src.raw("monthly_ledger")
    is_fresh = F.col("delete_time").isNull() & F.coalesce(F.col("remarks") == "revised", F.lit(False))
    fresh = ledger.filter(is_fresh)
    target = ledger.filter(~is_fresh)
    out = L.ledger_revise(target, fresh, as_of)
    return out.select("id", "provider", "tag", "detail", "amount", F.col("delete_time").isNull().alias("is_live"), "delete_time")


def seed_rates(spark: SparkSession, ledger_path: str, as_of: str = AS_OF) -> DataFrame:
    """Add the issuer rates that months lack to the stored ledger, and return the added rows.

    A month without a live row of a tag gets one with the rate that counts for
    it now: the tag's default, else 1. New rows are appended under new ids;
    what is stored stays as it is, and a rerun adds nothing.
    """
    ledger = spark.read.schema(schema("monthly_ledger")).parquet(ledger_path)
    tags = [I.rate_tag(fee) for fee in I.ALL_FEES]
    wanted = L.monthly_rates(ledger, L.month_range(spark, *REPORT_MONTHS), tags)
    held = L.live_ledger(ledger).filter((F.col("provider") == "ISSUER") & (F.year("statistics_time") != L.DEFAULT_YEAR))
    last = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    added = missing_rows(held, wanted, ["month", "tag"]).select(
        (F.row_number().over(Window.orderBy("month", "tag")) + F.lit(last)).alias("id"),  # a few rows for each month
        F.lit("CARD").alias("product_line"), F.lit("ISSUER").alias("provider"), "tag",
        (F.col("month").cast("timestamp_ntz") - F.expr(f"INTERVAL {LEDGER_OFFSET_HOURS} HOURS")).alias("statistics_time"),
        F.col("rate").cast("decimal(20,4)").alias("amount"), F.date_format("month", "yyyy-MM").alias("detail"), F.lit("seeded").alias("remarks"),
        now.alias("create_time"), now.alias("update_time"), F.lit(None).cast("timestamp_ntz").alias("delete_time"), F.lit(1).alias("version"),
    )
    added = spark.createDataFrame(added.collect(), schema("monthly_ledger"))  # fixed before the ledger grows
    added.write.mode("append").parquet(ledger_path)
    return added.select(F.to_date(F.concat("detail", F.lit("-01"))).alias("month"), "tag", "amount", "detail", "statistics_time")


def ledger_rate_seed(src: Sources) -> DataFrame:
    """A stored copy of the ledger, seeded with the issuer rates that months lack; returns the added rows."""
    path = src.folder("monthly_ledger")
    src.raw("monthly_ledger").write.parquet(path)
    return seed_rates(src.spark, path)


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
CHANGED_SCOPES_SQL = """
WITH touched AS (
  SELECT DISTINCT id FROM card_transactions
  WHERE (create_time >= TIMESTAMP '2026-06-01' AND create_time < TIMESTAMP '2026-07-01')
     OR (update_time >= TIMESTAMP '2026-06-01' AND update_time < TIMESTAMP '2026-07-01')
     OR (delete_time >= TIMESTAMP '2026-06-01' AND delete_time < TIMESTAMP '2026-07-01')
), rows AS (SELECT * FROM card_transactions WHERE id IN (SELECT id FROM touched))
SELECT DISTINCT report_date, account_id FROM (
  SELECT CAST(transaction_time AS DATE) AS report_date, account_id FROM rows
  UNION ALL
  SELECT CAST(original_completion_time AS DATE) AS report_date, account_id FROM rows
) WHERE report_date IS NOT NULL
"""


LEDGER_SCOPES_SQL = """
WITH changed AS (
  SELECT * FROM monthly_ledger
  WHERE (create_time >= TIMESTAMP '2026-06-01' AND create_time < TIMESTAMP '2026-07-01')
     OR (update_time >= TIMESTAMP '2026-06-01' AND update_time < TIMESTAMP '2026-07-01')
     OR (delete_time >= TIMESTAMP '2026-06-01' AND delete_time < TIMESTAMP '2026-07-01')
), months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) g(m))
SELECT DISTINCT provider, CAST(date_trunc('month', statistics_time + INTERVAL 8 HOUR) AS DATE) AS month FROM changed WHERE year(statistics_time) <> 2099
UNION
SELECT DISTINCT c.provider, months.month FROM changed c CROSS JOIN months WHERE year(c.statistics_time) = 2099
"""

LEDGER_REVISE_SQL = """
WITH fresh AS (SELECT * FROM monthly_ledger WHERE delete_time IS NULL AND remarks = 'revised'),
target AS (SELECT * FROM monthly_ledger WHERE NOT (delete_time IS NULL AND COALESCE(remarks = 'revised', false))),
revised AS (
  SELECT t.id, t.provider, t.tag, t.detail, t.amount,
         CASE WHEN t.delete_time IS NULL AND EXISTS (
                SELECT 1 FROM fresh f WHERE f.provider = t.provider AND f.tag = t.tag AND f.detail IS NOT DISTINCT FROM t.detail)
              THEN TIMESTAMP '2026-07-01 00:00:00' ELSE t.delete_time END AS delete_time
  FROM target t
  UNION ALL
  SELECT id, provider, tag, detail, amount, delete_time FROM fresh
)
SELECT id, provider, tag, detail, amount, delete_time IS NULL AS is_live, delete_time FROM revised
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_changed_scopes = _q(changed_scopes)
q_ledger_scopes = _q(ledger_scopes)
q_card_mart_key_refresh = _q(card_mart_key_refresh)
q_issuer_daily_scope_refresh = _q(issuer_daily_scope_refresh)
q_refresh_preview = _q(refresh_preview)
q_period_backfill = _q(period_backfill)
q_retire_obsolete_fees = _q(retire_obsolete_fees)
q_cost_profit_refresh = _q(cost_profit_refresh)
q_owner_change_refresh = _q(owner_change_refresh)
q_card_transaction_mirror = _q(card_transaction_mirror)
q_mirror_field_diff = _q(mirror_field_diff)
q_ledger_revise = _q(ledger_revise_job)
q_ledger_rate_seed = _q(ledger_rate_seed)
