"""Owner timeline, attribution of card transactions to owners, and roll-up to top-level customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import sum4, to_day
from ..operators.temporal import inherited_matches, owner_timeline, top_level
from ..sources.extracts import intake
from .context import Sources


def timeline(src: Sources) -> DataFrame:
    return owner_timeline(src.raw("assignments"))


def _facts(src: Sources) -> DataFrame:
    t = src.live("card_transactions")
    return t.select(F.col("id").alias("txn_id"), "account_id", F.coalesce("transaction_time", "original_completion_time").alias("t"))


def txn_owner_attribution(src: Sources) -> DataFrame:
    out = src.attribute(_facts(src), "t", with_level=True, owners=("sales_id", "am_id", "operation_manager_id"))
    return out.select("txn_id", "account_id", "sales_id", "am_id", "operation_manager_id", "match_level")


def inherited_owner_matches(src: Sources) -> DataFrame:
    m = inherited_matches(_facts(src), src.timeline, src.accounts, "t")
    return m.select("txn_id", "assignment_id", "via", "sales_id", "am_id")


def root_rollup(src: Sources) -> DataFrame:
    t = src.live("card_transactions").filter(
        (F.col("business_type") == "Consumption") & (F.col("status") == "Closed") & F.col("transaction_time").isNotNull()
    )
    t = top_level(t, src.accounts)
    return t.groupBy("customer_id", F.trunc(to_day("transaction_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), sum4("usd_amount").alias("usd_amount")
    )


def auth_extract_intake(src: Sources) -> DataFrame:
    good, _ = intake(src.raw("authorizations"))
    return good


def auth_extract_quarantine(src: Sources) -> DataFrame:
    _, bad = intake(src.raw("authorizations"))
    return bad


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
ROOT_ROLLUP_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1)
SELECT COALESCE(a.root_id, t.account_id) AS customer_id, CAST(date_trunc('month', t.transaction_time) AS DATE) AS month,
       COUNT(*) AS txn_count, COALESCE(SUM(t.usd_amount), 0) AS usd_amount
FROM cur t LEFT JOIN accounts a ON a.id = t.account_id
WHERE t.delete_time IS NULL AND t.business_type = 'Consumption' AND t.status = 'Closed' AND t.transaction_time IS NOT NULL
GROUP BY ALL
"""

OWNER_TIMELINE_SQL = """
SELECT id AS assignment_id, account_id, sales_id, am_id, operation_manager_id, create_time AS valid_from, delete_time AS valid_to
FROM assignments WHERE account_id IS NOT NULL AND create_time IS NOT NULL
"""


TXN_OWNER_ATTRIBUTION_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
f AS (SELECT id AS txn_id, account_id, COALESCE(transaction_time, original_completion_time) AS t FROM cur WHERE delete_time IS NULL),
tl AS (SELECT id AS assignment_id, account_id, sales_id, am_id, operation_manager_id, create_time AS valid_from, delete_time AS valid_to FROM assignments WHERE account_id IS NOT NULL AND create_time IS NOT NULL),
cand AS (
  SELECT f.txn_id, 0 AS pr, tl.assignment_id, tl.valid_from, tl.sales_id, tl.am_id, tl.operation_manager_id
  FROM f JOIN tl ON tl.account_id = f.account_id AND tl.valid_from <= f.t AND (tl.valid_to IS NULL OR f.t < tl.valid_to)
  UNION ALL
  SELECT f.txn_id, 1 AS pr, tl.assignment_id, tl.valid_from, tl.sales_id, tl.am_id, tl.operation_manager_id
  FROM f JOIN accounts a ON a.id = f.account_id JOIN tl ON tl.account_id = a.root_id AND tl.valid_from <= f.t AND (tl.valid_to IS NULL OR f.t < tl.valid_to)
),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY pr, valid_from DESC, assignment_id DESC) = 1)
SELECT f.txn_id, f.account_id, b.sales_id, b.am_id, b.operation_manager_id,
       CASE b.pr WHEN 0 THEN 'direct' WHEN 1 THEN 'root' ELSE 'none' END AS match_level
FROM f LEFT JOIN best b ON b.txn_id = f.txn_id
"""

INHERITED_OWNER_MATCHES_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1),
f AS (SELECT id AS txn_id, account_id, COALESCE(transaction_time, original_completion_time) AS t FROM cur WHERE delete_time IS NULL),
tl AS (SELECT id AS assignment_id, account_id, sales_id, am_id, operation_manager_id, create_time AS valid_from, delete_time AS valid_to FROM assignments WHERE account_id IS NOT NULL AND create_time IS NOT NULL),
m AS (
  SELECT f.txn_id, tl.assignment_id, 'own' AS via, tl.sales_id, tl.am_id
  FROM f JOIN tl ON tl.account_id = f.account_id AND tl.valid_from <= f.t AND (tl.valid_to IS NULL OR f.t <= tl.valid_to)
  UNION ALL
  SELECT f.txn_id, tl.assignment_id, 'parent' AS via, tl.sales_id, tl.am_id
  FROM f JOIN accounts a ON a.id = f.account_id JOIN tl ON tl.account_id = a.root_id AND tl.valid_from <= f.t AND (tl.valid_to IS NULL OR f.t <= tl.valid_to)
)
SELECT * FROM m
UNION ALL
SELECT txn_id, NULL AS assignment_id, NULL AS via, NULL AS sales_id, NULL AS am_id FROM f WHERE txn_id NOT IN (SELECT txn_id FROM m)
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_owner_timeline = _q(timeline)
q_txn_owner_attribution = _q(txn_owner_attribution)
q_inherited_owner_matches = _q(inherited_owner_matches)
q_root_rollup = _q(root_rollup)
q_auth_extract_intake = _q(auth_extract_intake)
q_auth_extract_quarantine = _q(auth_extract_quarantine)
