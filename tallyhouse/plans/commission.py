"""Sales commission: rule grid, owner departments, revenue lines, cost of goods,
rebate pools, line profit, rule matching, frozen snapshots and owner totals.

Flow: owner_department → revenue_lines → monthly_cogs and rebate_pools →
line_profit → commission_estimate → commission_snapshot → commission_by_owner.
Rules, departments and monthly pools are small and broadcast; revenue lines
are joined to them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import SUM4, SUM8, business_key, ledger_month, midnight
from ..operators.sizing import bounded
from ..operators.temporal import owner_ids, top_level
from . import issuer as I
from . import network as N
from . import processor as P
from . import vendors as V
from .accounts import first_use_activation
from .context import Sources, shared_layer

AS_OF = "2026-07-01"
LOOKBACK_MONTHS = 6
SPECIAL_DEPARTMENT = 15
RULES_VALID = ("2026-01-01 00:00:00", "2099-01-01 00:00:00")
COMMISSION_CASHBACK_RATE = 0.021195
SNAPSHOT_MONTH = "2026-05-01"
SNAPSHOT_DATE = "2026-06-08"
SNAPSHOT_DAY = 8
TOPUP_AS_OF = "2026-06-21"
SOURCE_TYPES = ["revenue", "api_receipt", "api_receivable"]
PAY_DAY = 12

LINE_KEY = ["line_month", "customer_id", "category", "metric_code", "provider", "source_type", "payout_stage", "collection_month"]

FROZEN = "frozen"
SNAPSHOT_COLUMNS = ["snapshot_date", *LINE_KEY, "sales_id", "am_id", "rule_code", "rate", "rev", "profit", "commission"]
SNAPSHOT_TYPES = {c: "string" for c in ["category", "metric_code", "provider", "source_type", "payout_stage", "rule_code", "batch"]}
SNAPSHOT_TYPES |= {c: "date" for c in ["snapshot_date", "line_month", "collection_month"]}
SNAPSHOT_TYPES |= {c: "bigint" for c in ["customer_id", "sales_id", "am_id", "owner_id", "line_count"]}
SNAPSHOT_TYPES |= {c: "decimal(38,4)" for c in ["rev", "revenue", "profit", "commission"]} | {"rate": "decimal(10,6)"}

# Rule templates: (kind, rule_code, product, item, base_type, age_min, age_max, rate, invite_type, priority)
RULE_TEMPLATES = [
    ("ordinary", "gp_CARD_0_180", "CARD", None, "gp", 0, 180, 0.12, "all", 100),
    ("ordinary", "gp_CARD_181_365", "CARD", None, "gp", 181, 365, 0.06, "all", 100),
    ("ordinary", "gp_CARD_366_1095", "CARD", None, "gp", 366, 1095, 0.036, "all", 100),
    ("ordinary", "gp_BANKING_0_180", "BANKING", None, "gp", 0, 180, 0.12, "all", 100),
    ("ordinary", "gp_BANKING_181_365", "BANKING", None, "gp", 181, 365, 0.06, "all", 100),
    ("ordinary", "gp_BANKING_366_1095", "BANKING", None, "gp", 366, 1095, 0.036, "all", 100),
    ("ordinary", "gp_CRYPTO_0_180", "CRYPTO", None, "gp", 0, 180, 0.12, "all", 100),
    ("ordinary", "gp_CRYPTO_181_365", "CRYPTO", None, "gp", 181, 365, 0.06, "all", 100),
    ("ordinary", "gp_CRYPTO_366_1095", "CRYPTO", None, "gp", 366, 1095, 0.036, "all", 100),
    ("ordinary", "gp_TREASURY_0_180", "TREASURY", None, "gp", 0, 180, 0.20, "all", 100),
    ("ordinary", "gp_TREASURY_181_365", "TREASURY", None, "gp", 181, 365, 0.06, "all", 100),
    ("ordinary", "gp_TREASURY_366_1095", "TREASURY", None, "gp", 366, 1095, 0.036, "all", 100),
    ("ordinary", "api_one_off", "API", "API_ONE_OFF", "actual_fee", None, None, 0.15, "all", 100),
    ("ordinary", "api_monthly_0_365", "API", "API_MONTHLY", "actual_fee", 0, 365, 0.10, "all", 100),
    ("ordinary", "api_monthly_366_1095", "API", "API_MONTHLY", "actual_fee", 366, 1095, 0.0, "all", 100),
    ("special", "special_direct", None, None, "gp", None, None, 0.20, "direct", 10),
    ("special", "special_non_direct", None, None, "gp", None, None, 0.10, "non_direct", 10),
]
RULE_SCHEMA = (
    "kind string, rule_code string, product string, item string, base_type string, age_min int, age_max int, "
    "rate double, invite_type string, priority int"
)


@shared_layer
def commission_rule_grid(src: Sources) -> DataFrame:
    depts = src.live("memberships").select("department_id").distinct()
    depts = depts.withColumn("kind", F.when(F.col("department_id") == SPECIAL_DEPARTMENT, F.lit("special")).otherwise(F.lit("ordinary")))
    templates = src.spark.createDataFrame(RULE_TEMPLATES, RULE_SCHEMA)
    g = depts.join(F.broadcast(templates), "kind")
    return g.select(
        business_key("department_id", "rule_code").alias("rule_id"),
        "rule_code",
        "department_id",
        "product",
        "item",
        "base_type",
        "age_min",
        "age_max",
        F.col("rate").cast("decimal(10,6)").alias("rate"),
        "invite_type",
        "priority",
        F.lit(RULES_VALID[0]).cast("timestamp_ntz").alias("start_time"),
        F.lit(RULES_VALID[1]).cast("timestamp_ntz").alias("end_time"),
    )


@shared_layer
def owner_department(src: Sources) -> DataFrame:
    m = src.live("memberships")
    ruled = commission_rule_grid(src).select("department_id").distinct().withColumn("_ruled", F.lit(1))
    m = m.join(F.broadcast(ruled), "department_id", "left").withColumn("_ruled", F.coalesce("_ruled", F.lit(0)))
    w = Window.partitionBy("user_id").orderBy(F.col("_ruled").desc(), F.col("create_time").desc(), F.col("id").desc())
    m = m.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return m.select("user_id", "department_id", F.col("id").alias("membership_id"))


def _revenue_value() -> Column:
    return I.revenue_amount()


@shared_layer
def revenue_lines(src: Sources, as_of: str = AS_OF) -> DataFrame:
    r = top_level(src.raw("revenue"), src.accounts)
    return _lines_from(src, r, as_of)


def _lines_from(src: Sources, r: DataFrame, as_of: str) -> DataFrame:
    c = F.trunc("stat_date", "month")
    s = F.coalesce(F.trunc("settlement_month", "month"), c)
    api = F.col("category") == "API"
    receivable = api & (s > c)
    r = r.withColumn("_c", c).withColumn("_s", s)
    r = r.withColumn("source_type", F.when(receivable, F.lit("api_receivable")).when(api, F.lit("api_receipt")).otherwise(F.lit("revenue")))
    r = r.withColumn("line_month", F.when(receivable, F.col("_s")).otherwise(F.col("_c")))
    stage = (
        F.when(receivable, F.lit("future"))
        .when(api & ((F.col("_s") == F.col("_c")) | (F.col("_s") == F.add_months(F.col("_c"), -1))), F.lit("current"))
        .when(api, F.lit("past_due"))
        .otherwise(F.lit("current"))
    )
    r = r.withColumn("payout_stage", stage).withColumn("collection_month", F.col("_c"))
    hi = F.lit(as_of).cast("date")
    r = r.filter((F.col("line_month") < F.trunc(hi, "month")) & (F.col("line_month") >= F.add_months(F.trunc(hi, "month"), -LOOKBACK_MONTHS)))
    lines = r.groupBy(*LINE_KEY).agg(F.sum(_revenue_value()).cast(SUM4).alias("revenue"))
    lines = lines.withColumn("payable_month", F.add_months("line_month", 1))
    lines = src.attribute(lines, midnight(F.col("line_month")), account_col="customer_id")
    return lines.select(*LINE_KEY, "payable_month", "revenue", "sales_id", "am_id")


@shared_layer
def monthly_cogs(src: Sources) -> DataFrame:
    parts = [
        (N.network_cost_daily(src), "CARD", "NETWORK"),
        (I.issuer_cost_daily(src), "CARD", "ISSUER"),
        (P.processor_cost_daily(src), "CARD", "PROCESSOR"),
        (P.rebate_fixed_fee(src), "CARD", "REBATE"),
        (V.card_hosting_cost(src), "CARD", "HOSTCO"),
        (V.payout_cost(src), "BANKING", "PAYOUTCO"),
        (V.fx_settlement_cost(src), "BANKING", "FXBANK"),
    ]
    u = None
    for df, product, provider in parts:
        d = df.select("report_date", "account_id", "cost", F.lit(product).alias("product"), F.lit(provider).alias("provider"))
        u = d if u is None else u.unionByName(d)
    u = top_level(u, src.accounts).withColumn("month", F.trunc("report_date", "month"))
    out = u.groupBy("month", "customer_id", "product", "provider").agg(F.sum("cost").cast(SUM4).alias("cost"))
    return out.filter(F.col("cost") != 0)


def _signed_rebates(src: Sources) -> DataFrame:
    parts = [
        I.issuer_cost_daily(src).select("report_date", "account_id", F.lit("ISSUER").alias("provider"), F.col("rebate").cast("decimal(38,10)").alias("v")),
        N.network_daily(src).select(
            "report_date", "account_id", F.lit("NETWORK").alias("provider"),
            (F.col("cashback_base").cast("decimal(22,4)") * F.lit(COMMISSION_CASHBACK_RATE).cast("decimal(16,8)")).cast("decimal(38,10)").alias("v"),
        ),
        P.rebate_daily(src).select("report_date", "account_id", F.lit("REBATE").alias("provider"), F.col("rebate").cast("decimal(38,10)").alias("v")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    u = top_level(u, src.accounts).withColumn("month", F.trunc("report_date", "month"))
    return u.groupBy("month", "customer_id", "provider").agg(F.round(F.sum("v"), 4).cast(SUM4).alias("signed_sum"))


@shared_layer
def rebate_pools(src: Sources) -> DataFrame:
    ch = _signed_rebates(src).select("month", "customer_id", F.lit("channel_rebate").alias("pool"), "provider", F.abs("signed_sum").cast(SUM4).alias("amount"))
    cb = top_level(src.raw("revenue").filter(F.col("metric_code") == "CARD_CASHBACK"), src.accounts)
    cb = cb.groupBy(F.trunc("stat_date", "month").alias("month"), "customer_id").agg(F.abs(F.sum(_revenue_value())).cast(SUM4).alias("amount"))
    cb = cb.select("month", "customer_id", F.lit("customer_cashback").alias("pool"), F.lit(None).cast("string").alias("provider"), "amount")
    return ch.unionByName(cb).filter(F.col("amount") != 0)


def rebate_sign_audit(src: Sources) -> DataFrame:
    s = _signed_rebates(src).filter(F.col("signed_sum") < 0)
    return s.select("month", "customer_id", "provider", "signed_sum", F.abs("signed_sum").cast(SUM4).alias("pool_amount"), (F.abs("signed_sum") * 2).cast(SUM4).alias("profit_effect"))


def _ratio_share(amount: str, weight: str, total: str) -> Column:
    ratio = F.try_divide(F.col(weight).cast("decimal(24,8)"), F.col(total).cast("decimal(24,8)")).cast("decimal(30,20)")
    return F.coalesce(F.round(F.col(amount).cast("decimal(18,4)") * ratio, 8), F.lit(0)).cast(SUM8)


def _commissionable(profit: Column) -> Column:
    """A line's profit in whole money; only the special department carries losses."""
    rounded = F.round(profit, 4).cast(SUM4)
    special = F.coalesce(F.col("department_id") == SPECIAL_DEPARTMENT, F.lit(False))
    return F.when(special, rounded).otherwise(F.greatest(rounded, F.lit(0).cast(SUM4))).cast(SUM4)


@shared_layer
def line_profit(src: Sources) -> DataFrame:
    lines = revenue_lines(src).withColumn("rev", F.greatest(F.col("revenue"), F.lit(0)).cast(SUM4))
    w_provider = Window.partitionBy("line_month", "customer_id", "provider")
    w_card = Window.partitionBy("line_month", "customer_id")
    lines = lines.withColumn("_prov_rev", F.sum("rev").over(w_provider))
    lines = lines.withColumn("_card_rev", F.sum(F.when(F.col("category") == "CARD", F.col("rev")).otherwise(F.lit(0))).over(w_card))
    cogs = monthly_cogs(src).groupBy(F.col("month").alias("line_month"), "customer_id", "provider").agg(F.sum("cost").alias("_cost"))
    pools = rebate_pools(src)
    ch = pools.filter(F.col("pool") == "channel_rebate").select(F.col("month").alias("line_month"), "customer_id", "provider", F.col("amount").alias("_rebate"))
    cb = pools.filter(F.col("pool") == "customer_cashback").select(F.col("month").alias("line_month"), "customer_id", F.col("amount").alias("_cashback"))
    key = ["line_month", "customer_id", "provider"]
    lines = lines.join(cogs, key, "left").join(ch, key, "left").join(cb, ["line_month", "customer_id"], "left")
    lines = lines.withColumn("cost_share", F.when(F.col("_prov_rev") != 0, _ratio_share("_cost", "rev", "_prov_rev")).otherwise(F.lit(0)).cast(SUM8))
    lines = lines.withColumn("rebate_share", F.when(F.col("_prov_rev") != 0, _ratio_share("_rebate", "rev", "_prov_rev")).otherwise(F.lit(0)).cast(SUM8))
    is_card = F.col("category") == "CARD"
    lines = lines.withColumn(
        "cashback_share", F.when(is_card & (F.col("_card_rev") != 0), _ratio_share("_cashback", "rev", "_card_rev")).otherwise(F.lit(0)).cast(SUM8)
    )
    depts = owner_department(src).select(F.col("user_id").alias("sales_id"), "department_id")
    lines = lines.join(depts, "sales_id", "left")
    lines = lines.withColumn("profit", _commissionable(F.col("rev") - F.col("cost_share") + F.col("rebate_share") - F.col("cashback_share")))
    return lines.select(*LINE_KEY, "sales_id", "am_id", "department_id", "rev", "cost_share", "rebate_share", "cashback_share", "profit")


def price_lines(src: Sources, lines: DataFrame) -> DataFrame:
    """Match each line to its best commission rule and apply the rule's rate.

    ``lines`` carries customer_id, category, metric_code, line_month,
    sales_id, department_id, rev and profit. The rules of each department,
    a small list sorted by (priority, rule_id), are joined on the department
    and the first rule whose conditions hold is taken; lines stay in place.
    """
    act = first_use_activation(src)
    act_date = (
        F.when(F.col("category") == "CARD", F.col("card_activation_time"))
        .when(F.col("category") == "BANKING", F.col("transfer_activation_time"))
        .when(F.col("category") == "CRYPTO", F.col("crypto_activation_time"))
    )
    lines = lines.join(act, "customer_id", "left").withColumn("age_days", F.datediff(F.col("line_month"), F.to_date(act_date)).cast("int"))
    refs = src.accounts.select(F.col("id").alias("customer_id"), F.col("referrer_id").alias("_referrer"))
    lines = lines.join(refs, "customer_id", "left")
    lines = lines.withColumn("invite", F.when(F.col("_referrer") == F.col("sales_id"), F.lit("direct")).otherwise(F.lit("non_direct")))
    grid = commission_rule_grid(src)
    fields = ["priority", "rule_id", "rule_code", "product", "item", "base_type", "age_min", "age_max", "rate", "invite_type", "start_time", "end_time"]
    rules = bounded(grid.groupBy(F.col("department_id").alias("_rule_dept")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_rules")))
    lines = lines.join(rules, F.col("department_id") == F.col("_rule_dept"), "left")
    at = midnight(F.col("line_month"))

    def matches(r):
        return (
            (r["product"].isNull() | (r["product"] == F.col("category")))
            & (r["item"].isNull() | (r["item"] == F.col("metric_code")))
            & ((r["invite_type"] == "all") | (r["invite_type"] == F.col("invite")))
            & (r["age_min"].isNull() | (r["age_min"] <= F.col("age_days")))
            & (r["age_max"].isNull() | (F.col("age_days") <= r["age_max"]))
            & (r["start_time"] <= at)
            & (at < r["end_time"])
        )

    # Rules are sorted by (priority, rule_id), so the first match is the best rule.
    lines = lines.withColumn("_rule", F.get(F.filter(F.col("_rules"), lambda r: F.coalesce(matches(r), F.lit(False))), 0))
    base = F.when(F.col("_rule.base_type") == "gp", F.col("profit")).when(F.col("_rule.base_type") == "actual_fee", F.col("rev"))
    commission = F.round(F.col("_rule.rate").cast("decimal(10,6)") * base.cast("decimal(24,4)"), 4).cast(SUM4)
    kept = [c for c in lines.columns if c not in ("_rule_dept", "_rules", "_rule")]
    return lines.select(*kept, F.col("_rule.rule_code").alias("rule_code"), F.col("_rule.rate").alias("rate"), commission.alias("commission"))


@shared_layer
def commission_estimate(src: Sources) -> DataFrame:
    priced = price_lines(src, line_profit(src))
    return priced.select(
        *LINE_KEY, "sales_id", "am_id", "department_id", "age_days", "invite", "rule_code", "rate", "rev", "profit", "commission"
    )


def snapshot_lines(src: Sources, month: str = SNAPSHOT_MONTH, snapshot_date: str = SNAPSHOT_DATE) -> DataFrame:
    """The commission lines of a month with their rule and rate, dated as a snapshot."""
    e = commission_estimate(src).filter(F.col("line_month") == F.lit(month).cast("date"))
    return e.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:])


def owner_totals(snapshot: DataFrame) -> DataFrame:
    """Current-payout totals of every owner in a snapshot; each distinct owner of a line gets full credit."""
    s = snapshot.withColumn("owner_id", F.explode(owner_ids("sales_id", "am_id")))
    current = F.col("payout_stage") == "current"
    return s.groupBy("snapshot_date", "line_month", "owner_id").agg(
        F.count(F.when(current, F.lit(1))).alias("line_count"),
        F.coalesce(F.sum(F.when(current, F.col("rev"))), F.lit(0)).cast(SUM4).alias("revenue"),
        F.coalesce(F.sum(F.when(current, F.col("commission"))), F.lit(0)).cast(SUM4).alias("commission"),
    )


class SnapshotStore:
    """Frozen commission snapshots and their owner totals, stored in one folder.

    Lines are partitioned by snapshot date, month and batch: the frozen lines
    are one batch and every top-up is another. Writing a batch again replaces
    it alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.lines_path, self.totals_path = f"{folder}/commission_snapshot", f"{folder}/commission_by_owner"

    def freeze(self, lines: DataFrame) -> None:
        """Store a snapshot, then its owner totals from the stored lines."""
        self._write(lines.withColumn("batch", F.lit(FROZEN)), self.lines_path, "batch")
        dates = lines.select("snapshot_date", "line_month").distinct()
        frozen = self.lines(FROZEN).join(F.broadcast(dates), ["snapshot_date", "line_month"], "left_semi")  # one row a snapshot
        self._write(owner_totals(frozen), self.totals_path)

    def add(self, lines: DataFrame, batch: str) -> None:
        """Store late lines beside the frozen ones; owner totals stay as written."""
        self._write(lines.withColumn("batch", F.lit(batch)), self.lines_path, "batch")

    def lines(self, batch: str) -> DataFrame:
        return self._read(self.lines_path, [*SNAPSHOT_COLUMNS, "batch"]).filter(F.col("batch") == batch).drop("batch")

    def totals(self) -> DataFrame:
        return self._read(self.totals_path, ["snapshot_date", "line_month", "owner_id", "line_count", "revenue", "commission"])

    def _write(self, df: DataFrame, path: str, *more: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "line_month", *more).parquet(path)

    def _read(self, path: str, columns: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(", ".join(f"{c} {SNAPSHOT_TYPES[c]}" for c in columns)).parquet(path).select(*columns)


def stored_snapshot(src: Sources, month: str = SNAPSHOT_MONTH, snapshot_date: str = SNAPSHOT_DATE) -> SnapshotStore:
    store = SnapshotStore(src.spark, src.folder("commission"))
    store.freeze(snapshot_lines(src, month, snapshot_date))
    return store


def commission_snapshot(src: Sources) -> DataFrame:
    """Freeze a month's commission lines and return them as stored."""
    return stored_snapshot(src).lines(FROZEN)


def commission_by_owner(src: Sources) -> DataFrame:
    """Owner totals of a frozen snapshot, as stored with it."""
    return stored_snapshot(src).totals()


def commission_overview(src: Sources) -> DataFrame:
    e = commission_estimate(src)
    return e.groupBy("line_month", "source_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("rule_code").isNull(), F.lit(1))).alias("unmatched_count"),
        F.sum("rev").cast(SUM4).alias("revenue"),
        F.sum("profit").cast(SUM4).alias("profit"),
        F.coalesce(F.sum("commission"), F.lit(0)).cast(SUM4).alias("commission"),
    )


def payout_schedule(src: Sources) -> DataFrame:
    e = commission_estimate(src).withColumn("owner_id", F.explode(owner_ids("sales_id", "am_id")))
    per = e.groupBy("owner_id", "line_month", "source_type").agg(F.coalesce(F.sum("commission"), F.lit(0)).alias("commission"))
    owners = e.select("owner_id", "line_month").distinct().withColumn("source_type", F.explode(F.array(*[F.lit(t) for t in SOURCE_TYPES])))
    out = owners.join(per, ["owner_id", "line_month", "source_type"], "left")
    return out.select(
        "owner_id",
        "line_month",
        "source_type",
        F.coalesce("commission", F.lit(0)).cast(SUM4).alias("commission"),
        F.make_date(F.year(F.add_months("line_month", 1)), F.month(F.add_months("line_month", 1)), F.lit(PAY_DAY)).alias("pay_date"),
    )


def late_lines(src: Sources, month: str = SNAPSHOT_MONTH, snapshot_date: str = SNAPSHOT_DATE, as_of: str = TOPUP_AS_OF) -> DataFrame:
    """API bills of a month that arrived after its snapshot, priced as future payouts."""
    r = src.raw("revenue").filter(
        (F.col("category") == "API")
        & (F.trunc("settlement_month", "month") == F.lit(month).cast("date"))
        & (F.col("create_time") >= F.lit(snapshot_date).cast("timestamp_ntz"))
        & (F.col("create_time") < F.lit(as_of).cast("timestamp_ntz"))
    )
    r = top_level(r, src.accounts)
    key = ["line_month", "customer_id", "metric_code"]
    lines = r.groupBy(F.lit(month).cast("date").alias("line_month"), "customer_id", "metric_code").agg(
        F.sum(_revenue_value()).cast(SUM4).alias("revenue")
    )
    lines = lines.withColumn("category", F.lit("API"))
    lines = src.attribute(lines, midnight(F.col("line_month")), account_col="customer_id")
    depts = owner_department(src).select(F.col("user_id").alias("sales_id"), "department_id")
    lines = lines.join(depts, "sales_id", "left")
    lines = lines.withColumn("rev", F.greatest(F.col("revenue"), F.lit(0)).cast(SUM4)).withColumn("profit", F.col("rev"))
    priced = price_lines(src, lines)
    return priced.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        "line_month",
        "customer_id",
        "category",
        "metric_code",
        F.lit(None).cast("string").alias("provider"),
        F.lit("api_receivable").alias("source_type"),
        F.lit("future").alias("payout_stage"),
        F.lit(None).cast("date").alias("collection_month"),
        *SNAPSHOT_COLUMNS[9:],
    )


def late_billing_topup(src: Sources, month: str = SNAPSHOT_MONTH, snapshot_date: str = SNAPSHOT_DATE, as_of: str = TOPUP_AS_OF) -> DataFrame:
    """Add a month's late API bills to its frozen snapshot and return the added lines.

    The snapshot is built from the revenue known on its date. Its lines and
    owner totals are left as written.
    """
    known = Sources(src.spark, src.root, as_of_update=snapshot_date, cut_tables=["revenue"])
    store, batch = stored_snapshot(known, month, snapshot_date), f"late_until_{as_of}"
    store.add(late_lines(src, month, snapshot_date, as_of), batch)
    return store.lines(batch).select("snapshot_date", "line_month", "customer_id", "metric_code", "payout_stage", "sales_id", "rev", "commission")


# Hand-entered amounts of a customer: (tag, measure, sign).
ADJUSTMENT_TAGS = [
    ("OFFLINE_API_INCOME", "offline_income", 1),
    ("OFFLINE_PHYSICAL_CARD_FEE", "offline_income", 1),
    ("OFFLINE_REFUND", "refund", 1),
    ("INCOME_ADJUSTMENT_INCREASE", "income_correction", 1),
    ("INCOME_ADJUSTMENT_DECREASE", "income_correction", -1),
    ("CASHBACK_ADJUSTMENT_INCREASE", "cashback_correction", 1),
    ("CASHBACK_ADJUSTMENT_DECREASE", "cashback_correction", -1),
]


def ledger_adjustments(src: Sources) -> DataFrame:
    """Revenue and cashback of each top-level customer, month and product line after hand-entered amounts.

    Offline income and income corrections add to revenue and refunds reduce
    it; cashback corrections change cashback alone. A customer with ledger rows
    but no revenue in a month has a row as well.
    """
    tags = F.broadcast(src.spark.createDataFrame(ADJUSTMENT_TAGS, "tag string, measure string, sign int"))
    entries = src.records("account_amounts", "customer_ledger").join(tags, "tag")
    entries = entries.select(ledger_month().alias("month"), "account_id", "product_line", "measure", (F.col("amount") * F.col("sign")).cast(SUM4).alias("amount"))
    kind = F.when(F.col("metric_code") == "CARD_CASHBACK", F.lit("cashback")).otherwise(F.lit("revenue"))
    billed = src.raw("revenue").select(
        F.trunc("stat_date", "month").alias("month"), "account_id", F.col("category").alias("product_line"), kind.alias("measure"), _revenue_value().cast(SUM4).alias("amount")
    )
    rows = top_level(billed.unionByName(entries), src.accounts)

    def total(measure: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col("amount"))), F.lit(0)).cast(SUM4).alias(measure)

    measures = ["revenue", "offline_income", "income_correction", "refund", "cashback", "cashback_correction"]
    out = rows.groupBy("month", "customer_id", "product_line").agg(*[total(m) for m in measures])
    return out.select(
        "*",
        (F.col("revenue") + F.col("offline_income") + F.col("income_correction") - F.col("refund")).cast(SUM4).alias("adjusted_revenue"),
        (F.col("cashback") + F.col("cashback_correction")).cast(SUM4).alias("adjusted_cashback"),
    )


def crypto_acceptance_cost(src: Sources, rate: float = 0.0009) -> DataFrame:
    """Monthly crypto acceptance cost per top-level customer.

    Acceptance volume is the USD value of closed crypto deposits; 0.09% is
    charged on fee-bearing volume, and on fee-free volume too when the
    customer's salesperson belongs to the special department.
    """
    t = src.live("crypto_transfers").filter((F.col("action") == "DEPOSIT") & (F.col("status") == "Closed"))
    t = top_level(t, src.accounts).withColumn("month", F.trunc(F.to_date("create_time"), "month"))
    usd = F.col("origin_amount").cast("decimal(18,4)") * F.col("usd_rate").cast("decimal(18,8)")
    per = t.groupBy("month", "customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("fee") > 0, usd)), F.lit(0)).alias("fee_bearing_volume"),
        F.coalesce(F.sum(F.when(F.col("fee") <= 0, usd)), F.lit(0)).alias("fee_free_volume"),
    )
    per = src.attribute(per, midnight(F.col("month")), account_col="customer_id")
    depts = owner_department(src).select(F.col("user_id").alias("sales_id"), "department_id")
    per = per.join(depts, "sales_id", "left")
    special = F.coalesce(F.col("department_id") == SPECIAL_DEPARTMENT, F.lit(False))
    base = F.col("fee_bearing_volume") + F.when(special, F.col("fee_free_volume")).otherwise(F.lit(0))
    return per.select(
        "month", "customer_id", "sales_id", "department_id",
        F.round(F.col("fee_bearing_volume"), 4).cast(SUM4).alias("fee_bearing_volume"),
        F.round(F.col("fee_free_volume"), 4).cast(SUM4).alias("fee_free_volume"),
        F.round(base * F.lit(rate).cast("decimal(10,6)"), 4).cast(SUM4).alias("cost"),
    )


def profit_corrections(src: Sources) -> DataFrame:
    """What the estimate leaves out of a customer's profit, per month and category.

    Hand-entered income, refunds and corrections of revenue and cashback, and
    for crypto the acceptance cost.
    """
    a = ledger_adjustments(src)
    entered = (F.col("adjusted_revenue") - F.col("revenue")) - (F.col("adjusted_cashback") - F.col("cashback"))
    entered = a.select(F.col("month").alias("line_month"), "customer_id", F.col("product_line").alias("category"), entered.alias("correction"))
    accepted = crypto_acceptance_cost(src).select(
        F.col("month").alias("line_month"), "customer_id", F.lit("CRYPTO").alias("category"), (-F.col("cost")).alias("correction")
    )
    return entered.unionByName(accepted).groupBy("line_month", "customer_id", "category").agg(F.sum("correction").cast(SUM4).alias("correction"))


@shared_layer
def closed_lines(src: Sources) -> DataFrame:
    """Commission lines of the last months with all corrections shared by revenue, as snapshots dated the 8th of the next month."""
    key = ["line_month", "customer_id", "category"]
    lines = line_profit(src).withColumn("_all_rev", F.sum("rev").over(Window.partitionBy(*key)))
    lines = lines.join(profit_corrections(src), key, "left")
    profit = F.col("rev") - F.col("cost_share") + F.col("rebate_share") - F.col("cashback_share") + _ratio_share("correction", "rev", "_all_rev")
    priced = price_lines(src, lines.withColumn("profit", _commissionable(profit)))
    return priced.select(F.date_add(F.add_months("line_month", 1), SNAPSHOT_DAY - 1).alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:])


def close_months(src: Sources, store: SnapshotStore) -> DataFrame:
    """Freeze the lines of every closed month and total them per owner, beside what the estimate had promised.

    Only lines due for payout count. Each distinct owner of a line gets full
    credit. Other snapshots in the store stay as they are.
    """
    lines = closed_lines(src)
    store.freeze(lines)
    dates = lines.select("snapshot_date", "line_month").distinct()
    frozen = store.lines(FROZEN).join(F.broadcast(dates), ["snapshot_date", "line_month"], "left_semi")  # one row a month
    columns = ["line_month", "payout_stage", "sales_id", "am_id"]
    zero = F.lit(0).cast(SUM4)
    rows = frozen.select(*columns, F.lit(1).alias("line"), "profit", "commission", zero.alias("estimated_commission")).unionByName(
        commission_estimate(src).select(*columns, F.lit(0).alias("line"), zero.alias("profit"), zero.alias("commission"), F.col("commission").alias("estimated_commission"))
    )
    due = rows.filter(F.col("payout_stage") == "current").withColumn("owner_id", F.explode(owner_ids("sales_id", "am_id")))
    return due.groupBy("line_month", "owner_id").agg(
        F.sum("line").alias("line_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM4).alias(c) for c in ("profit", "commission", "estimated_commission")],
    )


def commission_month_close(src: Sources) -> DataFrame:
    """Close the last months' commission with everything the estimate leaves out; totals per owner."""
    return close_months(src, SnapshotStore(src.spark, src.folder("closed_commission")))


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
OWNER_DEPARTMENT_SQL = """
SELECT user_id, department_id, id AS membership_id FROM memberships WHERE delete_time IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time DESC, id DESC) = 1
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_commission_rule_grid = _q(commission_rule_grid)
q_owner_department = _q(owner_department)
q_revenue_lines = _q(revenue_lines)
q_monthly_cogs = _q(monthly_cogs)
q_rebate_pools = _q(rebate_pools)
q_rebate_sign_audit = _q(rebate_sign_audit)
q_line_profit = _q(line_profit)
q_commission_estimate = _q(commission_estimate)
q_commission_snapshot = _q(commission_snapshot)
q_commission_by_owner = _q(commission_by_owner)
q_commission_overview = _q(commission_overview)
q_payout_schedule = _q(payout_schedule)
q_late_billing_topup = _q(late_billing_topup)
q_crypto_acceptance_cost = _q(crypto_acceptance_cost)
q_ledger_adjustments = _q(ledger_adjustments)
q_commission_month_close = _q(commission_month_close)
