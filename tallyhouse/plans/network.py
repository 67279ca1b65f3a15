"""Network card channel: settlement matching, authorization and transaction detail,
daily distinct counts and volumes, active cards, the daily fact, the allocated
monthly bill and the priced daily cost.

Distinct counts use a two-step aggregation: first one row per (grain, id) with
the flags it meets, then sums per grain. This avoids Spark's row
expansion for many ``count(distinct ...)`` columns at once, and the daily
fact feeds all five of its parts (authorizations, refunds, volumes, declines,
active cards) through the same two aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM4, half_up, json_day, json_str, month_start, to_day
from ..functions.pricing import graduated
from ..operators.allocation import allocate_by_day
from ..operators.sizing import bounded
from ..sources import ledger as L
from ..sources.extracts import collapse_extracts, parse_auth_time
from .context import GRAIN, Sources, shared_layer

SETTLEMENT_WINDOW = ("2025-06-01", "2026-07-09")
EXCLUDED_MERCHANT_PREFIX = "PAYOUTPFX"
DOMESTIC = ["US", "USA"]
VERIFICATION_CODE = "1010"
# Advice request types that never count as authorizations or declines.
ADVICE_TYPES = [
    "Settlement Advice",
    "Card load via OCT Advice",
    "Refund Advice",
    "Refund Advice Completion",
    "E-Commerce or MOTO Advice",
    "ATM Cash Withdrawal Advice",
    "Purchase Advice",
]
CASHBACK_RATE = 0.02057316
TXN_COLS = ["source_id", "account_id", "card_org", "business_type", "business_code_list", "country", "txn_time", "original_completion_time"]
OWNER_SNAPSHOT_AS_OF = "2026-07-01 00:00:00"

AUTH_COUNTS = [
    "m_dom_auth_count", "m_int_auth_count", "v_dom_auth_count", "v_int_auth_count",
    "m_int_reversal_count", "v_int_reversal_count", "dom_reversal_count",
    "av_m_dom_count", "av_m_int_count", "av_v_dom_count", "av_v_int_count",
]
REFUND_COUNTS = ["m_int_refund_count", "v_int_refund_count", "dom_refund_count"]
VOLUMES = ["m_dom_clearing_vol", "m_int_clearing_vol", "v_dom_clearing_vol", "v_int_clearing_vol", "total_net_amount", "cashback_base"]
DECLINE_COUNTS = [
    "m_int_decline_count", "v_int_decline_count", "dom_decline_count",
    "ac_m_int_decline_count", "ac_v_int_decline_count", "ac_dom_decline_count",
]

# Network rate card: per event or per unit of volume.
EVENT_RATES = {
    "m_dom_auth_count": 0.1090, "m_int_auth_count": 0.4845, "v_dom_auth_count": 0.0725, "v_int_auth_count": 0.4770,
    "av_m_dom_count": 0.1090, "av_m_int_count": 0.4845, "av_v_dom_count": 0.0725, "av_v_int_count": 0.4770,
    "m_dom_clearing_vol": 0.0021, "m_int_clearing_vol": 0.0111, "v_dom_clearing_vol": 0.0016, "v_int_clearing_vol": 0.0116,
    "m_int_reversal_count": 0.7190, "v_int_reversal_count": 0.7140, "dom_reversal_count": 0.1780,
    "m_int_refund_count": 0.4845, "v_int_refund_count": 0.4770, "dom_refund_count": 0.1090,
    "m_int_decline_count": 0.3595, "v_int_decline_count": 0.3570, "dom_decline_count": 0.0890,
    "ac_m_int_decline_count": 0.3595, "ac_v_int_decline_count": 0.3570, "ac_dom_decline_count": 0.0890,
}
ACTIVE_CARD_RATE = 0.10
# Monthly volume fee tiers: 0.55% up to 5M, 0.45% from 5M to 10M, 0.40% above.
VOLUME_BOUNDS = [5_000_000, 10_000_000]
VOLUME_RATES = [0.0055, 0.0045, 0.0040]


def network_transactions(src: Sources) -> DataFrame:
    return src.live("card_transactions").filter(F.col("provider") == "NETWORK")


def live_settlements(src: Sources) -> DataFrame:
    s = src.live("settlements")
    lo, hi = src.settlement_window or SETTLEMENT_WINDOW
    return s.filter((F.col("create_time") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("create_time") < F.lit(hi).cast("timestamp_ntz")))


def matched_pairs(txns: DataFrame, settlements: DataFrame) -> DataFrame:
    """(txn_id, settlement_id, match_type) for every pair matching on either key.

    The OR-join is split into two equi-joins; a pair found both ways is
    labelled with the card-transaction id.
    """
    t = txns.select(F.col("id").alias("txn_id"), "source_id")
    s = settlements.select(F.col("id").alias("settlement_id"), F.col("transaction_id").alias("_s_tid"), "card_transaction_id")
    by_id = t.join(s, F.col("txn_id") == F.col("card_transaction_id")).select("txn_id", "settlement_id", F.lit(0).alias("_p"))
    by_source = t.join(s, F.col("source_id") == F.col("_s_tid")).select("txn_id", "settlement_id", F.lit(1).alias("_p"))
    pairs = by_id.unionByName(by_source).groupBy("txn_id", "settlement_id").agg(F.min("_p").alias("_p"))
    return pairs.withColumn("match_type", F.when(F.col("_p") == 0, F.lit("card_transaction_id")).otherwise(F.lit("source_id"))).drop("_p")


def match_either_key(txns: DataFrame, settlements: DataFrame) -> DataFrame:
    """The matched pairs, and one row with null settlement id and match type for every unmatched transaction."""
    return txns.select(F.col("id").alias("txn_id")).join(matched_pairs(txns, settlements), "txn_id", "left")


def settlement_match(src: Sources) -> DataFrame:
    return match_either_key(network_transactions(src), live_settlements(src))


def without_settlements(settlements: DataFrame, excluded: Sequence[int] | DataFrame) -> DataFrame:
    """Leave out the settlements that a list of ids, or a table with a column settlement_id, names."""
    if isinstance(excluded, DataFrame):
        return settlements.join(excluded.select(F.col("settlement_id").alias("id")), "id", "left_anti")
    return settlements.filter(~F.col("id").isin(list(excluded))) if excluded else settlements


@shared_layer(owned=False)
def priced_transactions(src: Sources) -> DataFrame:
    """Consumption and credits of the network's cards, dated by ``txn_time``, before owners are known."""
    t = network_transactions(src).filter(F.col("business_type").isin("Consumption", "Credit"))
    t = t.filter(~F.coalesce(F.col("merchant_name").startswith(EXCLUDED_MERCHANT_PREFIX), F.lit(False)))
    cards = src.raw("cards").select(F.col("id").alias("_card_id"), F.col("type").alias("card_org"))
    t = t.join(cards, F.col("card_id") == F.col("_card_id")).filter(F.col("card_org").isin("MASTER", "VISA"))
    return t.withColumn("txn_time", F.coalesce("transaction_time", "original_completion_time")).select("id", *TXN_COLS)


@shared_layer(owned=False)
def readable_settlements(src: Sources) -> DataFrame:
    """Settlements in the window with the fields of their payload."""
    s = live_settlements(src).filter(~F.coalesce(F.col("raw_data").contains("\\u0000"), F.lit(False)))
    return s.select(
        "id",
        "transaction_id",
        "card_transaction_id",
        "transaction_type",
        F.col("billing_amount").cast("decimal(20,4)").alias("_billing"),
        F.substring(json_str("raw_data", "$.txnLocation"), -2, 2).alias("settle_country"),
        json_str("raw_data", "$.responseCode").alias("resp_code"),
        json_str("raw_data", "$.reasonCode").alias("reason_code"),
        json_day("raw_data", "$.postDate").alias("post_date"),
    )


@shared_layer
def network_txn_detail(src: Sources, excluded_settlements: Sequence[int] | DataFrame = ()) -> DataFrame:
    # Both sides are read three times; written once, their versions are ranked once.
    t, s = priced_transactions(src), without_settlements(readable_settlements(src), excluded_settlements)
    pairs = matched_pairs(t, s)
    s_cols = s.withColumnRenamed("id", "settlement_id").drop("transaction_id", "card_transaction_id")
    # Settlement columns join the pairs first: transactions without a settlement never meet on a null key.
    d = src.attribute(t, "txn_time").withColumnRenamed("id", "txn_id").join(pairs.join(s_cols, "settlement_id"), "txn_id", "left")
    tt = F.col("transaction_type")
    return d.select(
        "txn_id",
        "settlement_id",
        "match_type",
        *TXN_COLS,
        "settle_country",
        F.coalesce(F.coalesce(F.col("settle_country"), F.col("country")).isin(DOMESTIC), F.lit(False)).alias("is_dom"),
        "resp_code",
        "reason_code",
        "transaction_type",
        F.coalesce(tt == "authorization.clearing", F.lit(False)).alias("is_clearing"),
        F.coalesce(tt == "authorization.reversal", F.lit(False)).alias("is_reversal"),
        F.coalesce(tt == "refund.clearing", F.lit(False)).alias("is_refund"),
        F.coalesce(F.col("_billing"), F.lit(0).cast("decimal(20,4)")).alias("billing_amount"),
        "post_date",
        "sales_id",
        "am_id",
    )


def _has_code(code: str) -> Column:
    return F.coalesce(F.exists(F.split(F.col("business_code_list"), ","), lambda x: F.trim(x) == code), F.lit(False))


def _role_rows(d: DataFrame, role: str, key, flags: dict[str, Column], amounts: dict[str, Column] | None = None) -> DataFrame:
    """Rows of one part of the daily fact: grain, part name, distinct-count key, flags and amounts."""
    amounts = amounts or {}
    return d.select(
        *GRAIN,
        F.lit(role).alias("_role"),
        key.cast("string").alias("_key"),
        *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()],
        *[c.alias(n) for n, c in amounts.items()],
    )


def counted(rows: DataFrame, flags: Sequence[str], amounts: Sequence[str] = ()) -> DataFrame:
    """Per grain: distinct keys meeting each flag, and sums of the amounts (0 when absent).

    One hash aggregation per (grain, part, key) gathers the flags met, a bit
    each, and sums the amounts; a second sums per grain. Parts of different kinds
    unioned together therefore share the same two aggregations.
    """
    bits = {n: F.lit(1 << i).cast("bigint") for i, n in enumerate(flags)}
    met = sum((F.when(F.col(n), bit).otherwise(F.lit(0)) for n, bit in bits.items()), F.lit(0).cast("bigint"))
    per_key = rows.groupBy(*GRAIN, "_role", "_key").agg(F.bit_or(met).alias("_met"), *[F.sum(a).alias(a) for a in amounts])
    return per_key.groupBy(*GRAIN).agg(
        *[F.count(F.when(F.col("_met").bitwiseAND(bit) != 0, F.lit(1))).alias(n) for n, bit in bits.items()],
        *[F.coalesce(F.sum(a), F.lit(0)).cast(SUM4).alias(a) for a in amounts],
    )


def _auth_rows(detail: DataFrame) -> DataFrame:
    d = detail.filter(F.col("source_id").isNotNull() & F.col("txn_time").isNotNull()).withColumn("report_date", to_day("txn_time"))
    cons = F.col("business_type") == "Consumption"
    dom = F.coalesce(F.col("country"), F.lit("")).isin(DOMESTIC)
    m, v = F.col("card_org") == "MASTER", F.col("card_org") == "VISA"
    plain = ~_has_code(VERIFICATION_CODE)
    approved = F.col("resp_code") == "APPROVE"
    auth = cons & plain & approved & F.col("transaction_type").isin("authorization.clearing", "authorization.reversal")
    rev = cons & plain & approved & (F.col("reason_code") == "APPROVE") & (F.col("transaction_type") == "authorization.reversal")
    av = cons & _has_code(VERIFICATION_CODE) & (F.col("resp_code").isNull() | (F.col("resp_code") != "DECLINE"))
    flags = {
        "m_dom_auth_count": auth & m & dom,
        "m_int_auth_count": auth & m & ~dom,
        "v_dom_auth_count": auth & v & dom,
        "v_int_auth_count": auth & v & ~dom,
        "m_int_reversal_count": rev & m & ~dom,
        "v_int_reversal_count": rev & v & ~dom,
        "dom_reversal_count": rev & dom,
        "av_m_dom_count": av & m & dom,
        "av_m_int_count": av & m & ~dom,
        "av_v_dom_count": av & v & dom,
        "av_v_int_count": av & v & ~dom,
    }
    return _role_rows(d, "auth", F.col("source_id"), flags)


def _refund_rows(detail: DataFrame) -> DataFrame:
    d = detail.filter(F.col("source_id").isNotNull() & F.col("post_date").isNotNull()).withColumn("report_date", F.col("post_date"))
    refund = (F.col("business_type") == "Credit") & (F.col("transaction_type") == "refund.clearing") & (F.col("resp_code") == "APPROVE")
    us = F.coalesce(F.col("settle_country").isin(DOMESTIC), F.lit(False))
    flags = {
        "m_int_refund_count": refund & (F.col("card_org") == "MASTER") & ~us,
        "v_int_refund_count": refund & (F.col("card_org") == "VISA") & ~us,
        "dom_refund_count": refund & us,
    }
    return _role_rows(d, "refund", F.col("source_id"), flags)


def volume_rows(detail: DataFrame) -> DataFrame:
    d = detail.filter(F.col("original_completion_time").isNotNull()).withColumn("report_date", to_day("original_completion_time"))
    ok = (
        F.col("business_type").isin("Consumption", "Credit")
        & F.col("transaction_type").isin("authorization.clearing", "refund.clearing")
        & (F.col("match_type") == "card_transaction_id")
        & (F.col("resp_code") == "APPROVE")
    )
    ok = F.coalesce(ok, F.lit(False))
    us = F.coalesce(F.col("settle_country").isin(DOMESTIC), F.lit(False))
    m, v = F.col("card_org") == "MASTER", F.col("card_org") == "VISA"

    def vol(cond):
        return F.when(ok & cond, -F.col("billing_amount"))

    amounts = {
        "m_dom_clearing_vol": vol(m & us),
        "m_int_clearing_vol": vol(m & ~us),
        "v_dom_clearing_vol": vol(v & us),
        "v_int_clearing_vol": vol(v & ~us),
        "total_net_amount": vol(m | v),
        "cashback_base": vol(m | v),
    }
    return _role_rows(d, "volume", F.lit(None), {}, amounts)


def network_auth_counts(src: Sources, detail: DataFrame | None = None) -> DataFrame:
    d = network_txn_detail(src) if detail is None else detail
    return counted(_auth_rows(d), AUTH_COUNTS)


def network_refund_counts(src: Sources, detail: DataFrame | None = None) -> DataFrame:
    d = network_txn_detail(src) if detail is None else detail
    return counted(_refund_rows(d), REFUND_COUNTS)


def network_net_volume(src: Sources, detail: DataFrame | None = None) -> DataFrame:
    d = network_txn_detail(src) if detail is None else detail
    return counted(volume_rows(d), [], VOLUMES)


@shared_layer(keep=False)
def network_auth_detail(src: Sources) -> DataFrame:
    a = collapse_extracts(src.raw("authorizations")).withColumn("auth_time", parse_auth_time()).filter(F.col("auth_time").isNotNull())
    cards = (
        src.raw("cards").select(F.col("token").alias("card_proxy"), F.col("id").alias("card_id"), "account_id", F.col("type").alias("card_org"))
    )
    a = a.join(cards, "card_proxy")
    a = a.select(
        "auth_txn_guid",
        "auth_time",
        "card_id",
        "account_id",
        "card_org",
        F.when(F.col("merchant_country").isNotNull(), F.col("merchant_country") == "USA").alias("is_dom"),
        F.coalesce(F.col("response_code") == "DECLINE", F.lit(False)).alias("is_decline"),
        F.coalesce(F.col("request_description") == "Account Verification", F.lit(False)).alias("is_verification"),
        F.coalesce(F.col("request_description").isin(ADVICE_TYPES), F.lit(False)).alias("is_excluded"),
        "txn_amount",
    )
    return src.attribute(a, "auth_time")


def _decline_rows(auth_detail: DataFrame) -> DataFrame:
    a = auth_detail.filter(F.col("is_decline") & ~F.col("is_excluded")).withColumn("report_date", to_day("auth_time"))
    ver = F.col("is_verification")
    m, v = F.col("card_org") == "MASTER", F.col("card_org") == "VISA"
    # A null is_dom is in neither region.
    dom, intl = F.coalesce(F.col("is_dom"), F.lit(False)), F.coalesce(~F.col("is_dom"), F.lit(False))
    flags = {
        "m_int_decline_count": ~ver & m & intl,
        "v_int_decline_count": ~ver & v & intl,
        "dom_decline_count": ~ver & dom,
        "ac_m_int_decline_count": ver & m & intl,
        "ac_v_int_decline_count": ver & v & intl,
        "ac_dom_decline_count": ver & dom,
    }
    return _role_rows(a, "decline", F.col("auth_txn_guid"), flags)


def network_decline_counts(src: Sources, auth_detail: DataFrame | None = None) -> DataFrame:
    a = network_auth_detail(src) if auth_detail is None else auth_detail
    return counted(_decline_rows(a), DECLINE_COUNTS)


@shared_layer(keep=False)
def current_owner_snapshot(src: Sources, as_of: str = OWNER_SNAPSHOT_AS_OF) -> DataFrame:
    acc = src.accounts.filter(F.col("delete_time").isNull()).select(F.col("id").alias("account_id"))
    return src.attribute(acc, F.lit(as_of).cast("timestamp_ntz"), with_level=True, owners=("sales_id", "am_id", "operation_manager_id"))


def _active_rows(src: Sources, auth_detail: DataFrame, as_of: str) -> DataFrame:
    """One row per authorization, dated the first of its month, with the customer's current owners."""
    owners = current_owner_snapshot(src, as_of).select("account_id", "sales_id", "am_id")
    a = auth_detail.drop("sales_id", "am_id").withColumn("report_date", month_start("auth_time")).join(owners, "account_id", "left")
    return _role_rows(a, "active", F.col("card_id"), {"active_card_count": F.lit(True)})


def active_cards_monthly(src: Sources, auth_detail: DataFrame | None = None, as_of: str = OWNER_SNAPSHOT_AS_OF) -> DataFrame:
    a = network_auth_detail(src) if auth_detail is None else auth_detail
    return counted(_active_rows(src, a, as_of), ["active_card_count"])


@shared_layer
def network_daily(src: Sources, excluded_settlements: Sequence[int] | DataFrame = ()) -> DataFrame:
    detail = network_txn_detail(src, excluded_settlements)
    auth_detail = network_auth_detail(src)
    # All five parts share one two-step aggregation over their role-tagged rows.
    parts = [_auth_rows(detail), _refund_rows(detail), volume_rows(detail), _decline_rows(auth_detail), _active_rows(src, auth_detail, OWNER_SNAPSHOT_AS_OF)]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    daily = counted(rows, AUTH_COUNTS + REFUND_COUNTS + DECLINE_COUNTS + ["active_card_count"], VOLUMES)
    net = F.col("m_dom_clearing_vol") + F.col("m_int_clearing_vol") + F.col("v_dom_clearing_vol") + F.col("v_int_clearing_vol")
    return daily.select(
        *GRAIN,
        *AUTH_COUNTS,
        *REFUND_COUNTS,
        *VOLUMES[:4],
        *VOLUMES[4:],
        *DECLINE_COUNTS,
        "active_card_count",
        net.cast(SUM4).alias("net_amount"),
        half_up(F.col("cashback_base") * F.lit(CASHBACK_RATE).cast("decimal(12,8)")).alias("cashback"),
    )


def _with_fixed_fee(src: Sources, daily: DataFrame, how: str = "inner") -> DataFrame:
    """The daily fact with each row's part of the monthly bill; ``how="left"`` keeps rows that get none."""
    rows = daily.withColumn("weight", F.col("net_amount")).withColumn("month", F.trunc("report_date", "month"))
    return allocate_by_day(rows, L.picked_bill(src.raw("monthly_ledger"), "NETWORK", "CHANNEL_COST"), how=how)


def network_fixed_fee(src: Sources, daily: DataFrame | None = None) -> DataFrame:
    out = _with_fixed_fee(src, network_daily(src) if daily is None else daily)
    return out.select(*GRAIN, "bill_id", "day_pool", F.col("weight").cast(SUM4).alias("weight"), F.col("weight_total").cast(SUM4).alias("weight_total"), "fixed_fee")


@shared_layer(keep=False)
def network_cost_daily(src: Sources, excluded_settlements: Sequence[int] | DataFrame = ()) -> DataFrame:
    daily = network_daily(src, excluded_settlements)
    # Counts are priced in whole ten-thousandths, which is exact and much faster than decimals.
    units, event = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(24,4)")
    for c, r in {**EVENT_RATES, "active_card_count": ACTIVE_CARD_RATE}.items():
        if c in VOLUMES:
            event = event + F.col(c).cast("decimal(24,4)") * F.lit(r).cast("decimal(10,4)")
        else:
            units = units + F.col(c) * F.lit(round(r * 10_000))
    event = event + units.cast("decimal(20,0)") * F.lit(0.0001).cast("decimal(10,4)")
    d = _with_fixed_fee(src, daily, "left")
    months = daily.groupBy(F.trunc("report_date", "month").alias("month")).agg(F.sum("total_net_amount").cast(SUM4).alias("_m"))
    months = months.withColumn("_tier", graduated("_m", VOLUME_BOUNDS, VOLUME_RATES))
    d = d.join(bounded(months), "month")
    share = F.try_divide(F.col("total_net_amount").cast("decimal(24,4)"), F.col("_m").cast("decimal(24,4)")).cast("decimal(30,20)")
    vol_fee = (
        F.when(F.col("_m") == 0, F.lit(0))
        .when(F.col("_m") <= 5_000_000, F.col("total_net_amount").cast("decimal(24,4)") * F.lit(0.0055).cast("decimal(10,4)"))
        .otherwise(F.col("_tier").cast("decimal(24,8)") * share)
    )
    d = d.withColumn("event_cost", half_up(event)).withColumn("volume_fee", half_up(vol_fee))
    d = d.withColumn("fixed_fee", F.coalesce(F.col("fixed_fee"), F.lit(0)).cast(SUM4))
    return d.select(*GRAIN, "event_cost", "volume_fee", "fixed_fee", (F.col("event_cost") + F.col("volume_fee") + F.col("fixed_fee")).cast(SUM4).alias("cost"))


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
CURRENT_OWNER_SNAPSHOT_SQL = """
WITH f AS (SELECT id AS account_id, root_id FROM accounts WHERE delete_time IS NULL),
tl AS (SELECT id AS assignment_id, account_id, sales_id, am_id, operation_manager_id, create_time AS valid_from, delete_time AS valid_to FROM assignments WHERE account_id IS NOT NULL AND create_time IS NOT NULL),
snap AS (SELECT TIMESTAMP '2026-07-01 00:00:00' AS t),
cand AS (
  SELECT f.account_id, 0 AS pr, tl.assignment_id, tl.valid_from, tl.sales_id, tl.am_id, tl.operation_manager_id
  FROM f CROSS JOIN snap JOIN tl ON tl.account_id = f.account_id AND tl.valid_from <= snap.t AND (tl.valid_to IS NULL OR snap.t < tl.valid_to)
  UNION ALL
  SELECT f.account_id, 1 AS pr, tl.assignment_id, tl.valid_from, tl.sales_id, tl.am_id, tl.operation_manager_id
  FROM f CROSS JOIN snap JOIN tl ON tl.account_id = f.root_id AND tl.valid_from <= snap.t AND (tl.valid_to IS NULL OR snap.t < tl.valid_to)
),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY pr, valid_from DESC, assignment_id DESC) = 1)
SELECT f.account_id, b.sales_id, b.am_id, b.operation_manager_id,
       CASE b.pr WHEN 0 THEN 'direct' WHEN 1 THEN 'root' ELSE 'none' END AS match_level
FROM f LEFT JOIN best b ON b.account_id = f.account_id
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_settlement_match = _q(settlement_match)
q_network_txn_detail = _q(network_txn_detail)
q_network_auth_counts = _q(network_auth_counts)
q_network_refund_counts = _q(network_refund_counts)
q_network_net_volume = _q(network_net_volume)
q_network_auth_detail = _q(network_auth_detail)
q_network_decline_counts = _q(network_decline_counts)
q_current_owner_snapshot = _q(current_owner_snapshot)
q_active_cards_monthly = _q(active_cards_monthly)
q_network_daily = _q(network_daily)
q_network_fixed_fee = _q(network_fixed_fee)
q_network_cost_daily = _q(network_cost_daily)
