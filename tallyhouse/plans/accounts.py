"""Customer profile: first-use and threshold activation times per top-level customer.

Threshold activation needs the first row at which a running total passes a
limit. A single window over all of a customer's rows would put a very large
customer on one task, so the running total is split: day totals are
accumulated per customer (a few hundred rows), and only rows within one day
are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.temporal import top_level
from .context import Sources, shared_layer

DEPOSIT_LIMIT = 5000
CRYPTO_SALES_LIMIT = 200000


def first_crossing(rows: DataFrame, key: str, limit: float, value: str = "value") -> DataFrame:
    """Per ``key``: total of ``value`` and the time of the first row (by time, then id)
    whose running total, including the row, is strictly above ``limit``.

    ``rows`` has ``key``, ``ts``, ``id`` and ``value``.
    """
    r = rows.withColumn("_day", F.to_date("ts"))
    day_w = Window.partitionBy(key, "_day").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("_in_day", F.sum(value).over(day_w))
    days = r.groupBy(key, "_day").agg(F.sum(value).alias("_day_total"))
    before_w = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_day_total").over(before_w), F.lit(0)))
    r = r.join(days.select(key, "_day", "_before"), [key, "_day"])
    r = r.withColumn("_running", F.col("_before") + F.col("_in_day"))
    first = F.min(F.when(F.col("_running") > F.lit(limit), F.struct("ts", "id"))).getField("ts")
    return r.groupBy(key).agg(F.sum(value).alias("total"), first.alias("crossed_at"))


def deposits(src: Sources) -> DataFrame:
    t = src.live("transfers").filter(F.col("business_type_detail").isin("DEPOSIT", "INBOUND") & (F.col("status") == "Closed"))
    t = top_level(t, src.accounts)
    return t.select("customer_id", F.col("create_time").alias("ts"), "id", F.coalesce(F.col("usd_amount"), F.lit(0)).cast("decimal(20,4)").alias("value"))


def crypto_sales(src: Sources) -> DataFrame:
    t = src.live("crypto_transfers").filter((F.col("action") == "SELL") & (F.col("status") == "Closed") & ~F.col("hidden"))
    t = top_level(t, src.accounts)
    value = F.col("origin_amount").cast("decimal(18,4)") * F.col("usd_rate").cast("decimal(18,8)")
    return t.select("customer_id", F.col("create_time").alias("ts"), "id", value.alias("value"))


@shared_layer
def threshold_activation(src: Sources) -> DataFrame:
    d = first_crossing(deposits(src), "customer_id", DEPOSIT_LIMIT).select(
        "customer_id", F.col("total").cast("decimal(38,4)").alias("deposit_total"), F.col("crossed_at").alias("deposit_activation_time")
    )
    c = first_crossing(crypto_sales(src), "customer_id", CRYPTO_SALES_LIMIT).select(
        "customer_id", F.col("total").cast("decimal(38,8)").alias("crypto_sales_total"), F.col("crossed_at").alias("crypto_activation_time")
    )
    j = d.join(c, "customer_id", "full_outer")
    return j.select("customer_id", "deposit_total", "deposit_activation_time", "crypto_sales_total", "crypto_activation_time")


@shared_layer
def first_use_activation(src: Sources) -> DataFrame:
    card = src.live("card_transactions").filter((F.col("business_type") == "Consumption") & (F.col("status") == "Closed"))
    card = top_level(card, src.accounts).groupBy("customer_id").agg(F.min("transaction_time").alias("card_activation_time"))
    tr = top_level(src.live("transfers").filter(F.col("status") == "Closed"), src.accounts)
    tr = tr.groupBy("customer_id").agg(F.min("create_time").alias("transfer_activation_time"))
    cr = top_level(src.live("crypto_transfers").filter(F.col("status") == "Closed"), src.accounts)
    cr = cr.groupBy("customer_id").agg(F.min("create_time").alias("crypto_activation_time"))
    j = card.join(tr, "customer_id", "full_outer").join(cr, "customer_id", "full_outer")
    j = j.filter(F.col("card_activation_time").isNotNull() | F.col("transfer_activation_time").isNotNull() | F.col("crypto_activation_time").isNotNull())
    return j.select("customer_id", "card_activation_time", "transfer_activation_time", "crypto_activation_time")


def trim_space(c: str) -> Column:
    """Remove outer white space, Unicode spaces included."""
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def account_profile(src: Sources) -> DataFrame:
    acc = src.accounts.filter(F.col("delete_time").isNull())
    tops = acc.filter(F.col("root_id").isNull())
    children = acc.filter(F.col("root_id").isNotNull()).groupBy(F.col("root_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("child_count"))
    p = tops.select(
        F.col("id").alias("customer_id"), "account_type", "api_mode", "risk_level", "referrer_id", trim_space("verified_name").alias("verified_name")
    )
    p = p.join(children, "customer_id", "left").withColumn("child_count", F.coalesce("child_count", F.lit(0)).cast("bigint"))
    p = p.join(first_use_activation(src), "customer_id", "left")
    th = threshold_activation(src).select(
        "customer_id", F.col("deposit_activation_time").alias("deposit_threshold_time"), F.col("crypto_activation_time").alias("crypto_threshold_time")
    )
    p = p.join(th, "customer_id", "left")
    return p.select(
        "customer_id", "account_type", "api_mode", "risk_level", "referrer_id", "verified_name", "child_count",
        "card_activation_time", "transfer_activation_time", "crypto_activation_time", "deposit_threshold_time", "crypto_threshold_time",
    )


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
THRESHOLD_ACTIVATION_SQL = """
WITH dep AS (
  SELECT COALESCE(a.root_id, t.account_id) AS customer_id, t.create_time, t.id, COALESCE(t.usd_amount, 0) AS v
  FROM transfers t LEFT JOIN accounts a ON a.id = t.account_id
  WHERE t.delete_time IS NULL AND t.business_type_detail IN ('DEPOSIT', 'INBOUND') AND t.status = 'Closed'
), sal AS (
  SELECT COALESCE(a.root_id, t.account_id) AS customer_id, t.create_time, t.id, t.origin_amount * t.usd_rate AS v
  FROM crypto_transfers t LEFT JOIN accounts a ON a.id = t.account_id
  WHERE t.delete_time IS NULL AND t.action = 'SELL' AND t.status = 'Closed' AND NOT t.hidden
), dr AS (
  SELECT *, SUM(v) OVER (PARTITION BY customer_id ORDER BY create_time, id ROWS UNBOUNDED PRECEDING) AS run FROM dep
), sr AS (
  SELECT *, SUM(v) OVER (PARTITION BY customer_id ORDER BY create_time, id ROWS UNBOUNDED PRECEDING) AS run FROM sal
), d AS (
  SELECT customer_id, SUM(v) AS deposit_total, MIN(create_time) FILTER (WHERE run > 5000) AS deposit_activation_time FROM dr GROUP BY ALL
), s AS (
  SELECT customer_id, SUM(v) AS crypto_sales_total, MIN(create_time) FILTER (WHERE run > 200000) AS crypto_activation_time FROM sr GROUP BY ALL
)
SELECT COALESCE(d.customer_id, s.customer_id) AS customer_id, deposit_total, deposit_activation_time, crypto_sales_total, crypto_activation_time
FROM d FULL OUTER JOIN s ON d.customer_id = s.customer_id
"""

FIRST_USE_ACTIVATION_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
c AS (
  SELECT COALESCE(a.root_id, t.account_id) AS customer_id, MIN(t.transaction_time) AS card_activation_time
  FROM cur t LEFT JOIN accounts a ON a.id = t.account_id
  WHERE t.delete_time IS NULL AND t.business_type = 'Consumption' AND t.status = 'Closed' GROUP BY ALL
), tr AS (
  SELECT COALESCE(a.root_id, t.account_id) AS customer_id, MIN(t.create_time) AS transfer_activation_time
  FROM transfers t LEFT JOIN accounts a ON a.id = t.account_id WHERE t.delete_time IS NULL AND t.status = 'Closed' GROUP BY ALL
), cr AS (
  SELECT COALESCE(a.root_id, t.account_id) AS customer_id, MIN(t.create_time) AS crypto_activation_time
  FROM crypto_transfers t LEFT JOIN accounts a ON a.id = t.account_id WHERE t.delete_time IS NULL AND t.status = 'Closed' GROUP BY ALL
), ids AS (SELECT customer_id FROM c UNION SELECT customer_id FROM tr UNION SELECT customer_id FROM cr)
SELECT ids.customer_id, c.card_activation_time, tr.transfer_activation_time, cr.crypto_activation_time
FROM ids LEFT JOIN c USING (customer_id) LEFT JOIN tr USING (customer_id) LEFT JOIN cr USING (customer_id)
WHERE COALESCE(c.card_activation_time, tr.transfer_activation_time, cr.crypto_activation_time) IS NOT NULL
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_threshold_activation = _q(threshold_activation)
q_first_use_activation = _q(first_use_activation)
q_account_profile = _q(account_profile)
