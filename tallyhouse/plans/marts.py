"""Daily activity marts per customer, and the same marts per owner.

Customer marts group live rows by account, creation date and status plus the
listed keys; null keys group together. Owner marts fan each row out to the
distinct owners of its customer (own and top-level intervals, end inclusive)
and aggregate the same measures per owner.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MONEY, SUM4, count_if, json_decimal, sum4, sum_if, to_day
from ..operators.sizing import over_all_partitions
from ..operators.temporal import covering_owners
from .context import Sources

CARD_KEYS = ["account_id", "create_date", "status", "provider", "first_six", "business_type"]
CARD_MEASURES = ["original_amount", "settle_amount", "txn_count", "fee"]
INBOUND_BANKS = ["BANK_A", "BANK_B", "BANK_C", "BANK_D"]
PROFIT_BANKS = ["BANK_A", "BANK_B", "BANK_C"]
CRYPTO_KEYS = ["account_id", "create_date", "status", "sender_type", "recipient_type", "hidden", "currency", "action"]
CARD_FEE_KEYS = [*CARD_KEYS, "transaction_currency", "country"]
MOVEMENT_KEYS = ["account_id", "create_date", "business_type", "status"]
OPENING_KEYS = ["account_id", "create_date", "status", "card_provider", "first_six"]
TRANSFER_KEYS = ["account_id", "create_date", "status", "business_type_detail", "business_code", "currency", "settlement_currency"]
PRODUCTION_REMARK = "Physical card production fee"
POSTAGE_REMARK = "Physical card postage fee"


def card_rows(src: Sources, txns: DataFrame | None = None) -> DataFrame:
    """Current live card transactions with the BIN of their card (null when the card is unknown)."""
    t = src.live("card_transactions") if txns is None else txns
    cards = src.raw("cards").select(F.col("id").alias("_card_id"), "first_six")
    t = t.join(cards, F.col("card_id") == F.col("_card_id"), "left").drop("_card_id")
    return t.withColumn("create_date", to_day("create_time"))


def card_measures() -> list[Column]:
    return [
        sum4("original_amount").alias("original_amount"),
        sum4("settle_amount").alias("settle_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        sum4("fee").alias("fee"),
    ]


def card_daily_from(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CARD_KEYS).agg(*card_measures())


def card_daily(src: Sources) -> DataFrame:
    return card_daily_from(card_rows(src))


def card_fee_rows(src: Sources) -> DataFrame:
    """Card transactions with the fees that their payload and remarks name, read once per transaction."""
    atm = F.regexp_replace(F.col("remarks"), r"\s+$", "").endswith("ATM fee")
    fees = {
        "fx_fee": json_decimal("special_source_data", "$.markupFee"),
        "wallet_fee": json_decimal("special_source_data", "$.applePayFee"),
        "settle_fee": json_decimal("special_source_data", "$.settleFee"),
        "atm_fee": F.when(atm, F.col("fee")),
    }
    return card_rows(src).withColumns(fees)


def card_fee_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("txn_count"), *[sum4(c).alias(c) for c in ("fx_fee", "wallet_fee", "settle_fee", "atm_fee")]]


def card_fee_daily(src: Sources) -> DataFrame:
    return card_fee_rows(src).groupBy(*CARD_FEE_KEYS).agg(*card_fee_measures())


def movement_rows(src: Sources, record: str) -> DataFrame:
    """Live card wallet or card group movements with their creation date."""
    return src.records("account_amounts", record).withColumn("create_date", to_day("create_time"))


def movement_measures(amount: str) -> list[Column]:
    return [sum4(amount).alias(amount), F.count(F.lit(1)).alias("txn_count"), sum4("fee").alias("fee")]


def card_wallet_daily(src: Sources) -> DataFrame:
    """Card wallet movements per customer, day, business type and status."""
    return movement_rows(src, "card_wallet_transactions").groupBy(*MOVEMENT_KEYS).agg(*movement_measures("origin_amount"))


def card_group_daily(src: Sources) -> DataFrame:
    """Movements of shared card groups per customer, day, business type and status."""
    return movement_rows(src, "card_group_transactions").groupBy(*MOVEMENT_KEYS).agg(*movement_measures("original_amount"))


def opening_rows(src: Sources) -> DataFrame:
    t = src.live("card_transactions").filter(F.col("business_type") == "CardOpeningFee")
    cards = src.raw("cards").select(F.col("id").alias("_card_id"), F.col("provider").alias("card_provider"), "first_six")
    return t.join(cards, F.col("card_id") == F.col("_card_id")).withColumn("create_date", to_day("create_time"))


def opening_measures() -> list[Column]:
    return [sum4("usd_amount").alias("opening_fee"), F.count(F.lit(1)).alias("opening_count")]


def card_opening_daily(src: Sources) -> DataFrame:
    return opening_rows(src).groupBy(*OPENING_KEYS).agg(*opening_measures())


def physical_card_rows(src: Sources) -> DataFrame:
    charges = (F.col("business_type") == "PhysicalCardFee") & F.col("remarks").isin(PRODUCTION_REMARK, POSTAGE_REMARK)
    return src.live("card_transactions").filter(charges).withColumn("create_date", to_day("create_time"))


def physical_card_measures() -> list[Column]:
    prod, post = F.col("remarks") == PRODUCTION_REMARK, F.col("remarks") == POSTAGE_REMARK
    return [
        sum_if(prod, "usd_amount").cast(SUM4).alias("production_fee"),
        count_if(prod).alias("production_count"),
        sum_if(post, "usd_amount").cast(SUM4).alias("postage_fee"),
        count_if(post).alias("postage_count"),
    ]


def physical_card_daily(src: Sources) -> DataFrame:
    return physical_card_rows(src).groupBy("account_id", "create_date", "status").agg(*physical_card_measures())


def transfer_rows(src: Sources) -> DataFrame:
    return src.live("transfers").withColumn("create_date", to_day("create_time"))


def transfer_measures() -> list[Column]:
    fee_usd = F.col("fee").cast("decimal(18,4)") * F.col("usd_rate").cast("decimal(18,8)")
    return [
        sum4("usd_amount").alias("usd_amount"),
        F.count(F.lit(1)).alias("transfer_count"),
        F.round(F.coalesce(F.sum(fee_usd), F.lit(0)), 4).cast(SUM4).alias("usd_fee"),
    ]


def transfer_daily(src: Sources) -> DataFrame:
    return transfer_rows(src).groupBy(*TRANSFER_KEYS).agg(*transfer_measures())


def fund_service_fees(src: Sources) -> DataFrame:
    """Every live fund profit record with the sum of its service fees, 0 if it has none."""
    service = F.filter("fees", lambda f: f["type"] == "SERVICE")
    total = F.aggregate(service, F.lit(0).cast(SUM4), lambda sum_, f: (sum_ + F.coalesce(f["amount"], F.lit(0))).cast(SUM4))
    funds = src.records("account_amounts", "fund_profits")
    return funds.select(
        F.col("id").alias("fund_id"), "account_id", "profit_date", "currency", "profit", F.coalesce(total, F.lit(0)).cast(SUM4).alias("service_fee"), "create_time"
    )


def _spread() -> Column:
    return F.col("conversion.rate_diff_income_from_usd_amount")


def fx_measures() -> list[Column]:
    kind = F.col("business_type_detail")
    closed_conv = F.coalesce(F.col("conversion.status") == "Closed", F.lit(False))
    inbound = (kind == "INBOUND") & F.col("provider").isin(INBOUND_BANKS)
    cny = (kind == "SETTLEMENT") & (F.col("settlement_currency") == "CNY") & closed_conv
    return [
        sum_if(F.coalesce(inbound, F.lit(False)), "usd_amount").cast(SUM4).alias("inbound_volume"),
        sum_if(F.coalesce(cny, F.lit(False)), _spread()).cast(SUM4).alias("cny_spread"),
        sum_if(kind == "FX_CONVERSION", "usd_amount").cast(SUM4).alias("fx_volume"),
        sum_if((kind == "FX_CONVERSION") & closed_conv, _spread()).cast(SUM4).alias("fx_spread"),
    ]


def transfer_fx_daily(src: Sources) -> DataFrame:
    t = src.live("transfers").withColumn("create_date", to_day("create_time"))
    return t.groupBy("account_id", "create_date", "status").agg(*fx_measures())


def _usd(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,4)") * F.col("usd_rate").cast("decimal(18,8)")


def crypto_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transfer_count"),
        F.round(F.sum(_usd("origin_amount")), 4).cast(SUM4).alias("origin_usd"),
        F.round(F.sum(_usd("settlement_amount")), 4).cast(SUM4).alias("settlement_usd"),
        F.round(F.sum(_usd("fee")), 4).cast(SUM4).alias("fee_usd"),
        F.round(F.sum(_usd("fee2")), 4).cast(SUM4).alias("fee2_usd"),
        F.round(F.sum(_usd("cross_chain_fee")), 4).cast(SUM4).alias("cross_chain_fee_usd"),
    ]


def crypto_daily(src: Sources) -> DataFrame:
    t = src.live("crypto_transfers").withColumn("create_date", to_day("create_time"))
    return t.groupBy(*CRYPTO_KEYS).agg(*crypto_measures())


def fan_out_owners(src: Sources, facts: DataFrame, at: str | Column) -> DataFrame:
    """One row per (fact, distinct owner) of own and parent intervals covering ``at``, end inclusive."""
    return covering_owners(facts, src.timeline, src.accounts, at)


def _card_time() -> Column:
    return F.coalesce(F.col("transaction_time"), F.col("original_completion_time"))


def owner_mart(src: Sources, rows: DataFrame, at: str | Column, keys: list[str], measures: list[Column]) -> DataFrame:
    """A daily mart again per owner: every distinct owner of a row gets its full amounts once."""
    return per_owner(fan_out_owners(src, rows, at), keys).agg(*measures)


def per_owner(fanned: DataFrame, keys: list[str]) -> GroupedData:
    """Rows grouped by owner and keys.

    They are dealt by the whole grain, as Spark would else group them where the
    owners were joined: there all rows of a customer, however many, lie in one task.
    """
    return over_all_partitions(fanned, "owner_id", *keys).groupBy("owner_id", *keys)


def owner_card_daily(src: Sources) -> DataFrame:
    return owner_mart(src, card_rows(src), _card_time(), CARD_KEYS, card_measures())


def owner_card_fee_daily(src: Sources) -> DataFrame:
    return owner_mart(src, card_fee_rows(src), _card_time(), CARD_FEE_KEYS, card_fee_measures())


def owner_card_opening_daily(src: Sources) -> DataFrame:
    return owner_mart(src, opening_rows(src), _card_time(), OPENING_KEYS, opening_measures())


def owner_physical_card_daily(src: Sources) -> DataFrame:
    return owner_mart(src, physical_card_rows(src), _card_time(), ["account_id", "create_date", "status"], physical_card_measures())


def owner_card_wallet_daily(src: Sources) -> DataFrame:
    return owner_mart(src, movement_rows(src, "card_wallet_transactions"), "create_time", MOVEMENT_KEYS, movement_measures("origin_amount"))


def owner_card_group_daily(src: Sources) -> DataFrame:
    return owner_mart(src, movement_rows(src, "card_group_transactions"), "create_time", MOVEMENT_KEYS, movement_measures("original_amount"))


def owner_transfer_daily(src: Sources) -> DataFrame:
    return owner_mart(src, transfer_rows(src), "create_time", TRANSFER_KEYS, transfer_measures())


def owner_fund_profits(src: Sources) -> DataFrame:
    """Fund profit records once per distinct owner of their customer at creation; amounts are repeated, not split."""
    fanned = fan_out_owners(src, fund_service_fees(src), "create_time")
    return fanned.select("fund_id", "owner_id", "account_id", "profit_date", "currency", "profit", "service_fee")


def owner_transfer_profit(src: Sources) -> DataFrame:
    t = src.live("transfers").withColumn("create_date", to_day("create_time"))
    fanned = fan_out_owners(src, t, "create_time")
    amt = F.coalesce(F.col("usd_amount"), F.lit(0)).cast(MONEY)
    inbound = (F.col("business_type_detail") == "INBOUND") & F.col("provider").isin(PROFIT_BANKS)
    inbound_profit = F.greatest(F.coalesce(F.col("fee"), F.lit(0)).cast("decimal(24,8)") - amt * F.lit(0.0005).cast("decimal(10,6)"), F.lit(0))
    fx = (F.col("business_type_detail") == "FX_CONVERSION") & F.coalesce(F.col("conversion.status") == "Closed", F.lit(False))
    fx_profit = F.greatest(F.coalesce(_spread(), F.lit(0)).cast("decimal(24,8)") - amt * F.lit(0.001).cast("decimal(10,6)"), F.lit(0))
    return per_owner(fanned, ["account_id", "create_date", "status"]).agg(
        *fx_measures(),
        F.round(F.coalesce(F.sum(F.when(inbound, inbound_profit)), F.lit(0)), 4).cast(SUM4).alias("inbound_profit"),
        F.round(F.coalesce(F.sum(F.when(fx, fx_profit)), F.lit(0)), 4).cast(SUM4).alias("fx_profit"),
    )


def owner_crypto_profit(src: Sources) -> DataFrame:
    t = src.live("crypto_transfers").withColumn("create_date", to_day("create_time"))
    fanned = fan_out_owners(src, t, "create_time")
    sale = F.greatest(F.col("fee").cast("decimal(24,8)") - F.col("origin_amount").cast("decimal(20,4)") * F.lit(0.0009).cast("decimal(10,6)"), F.lit(0))
    wire = F.greatest(F.col("fee").cast("decimal(24,8)") - F.lit(25), F.lit(0))
    m = crypto_measures()
    return per_owner(fanned, CRYPTO_KEYS).agg(
        m[0],
        m[1],
        m[3],
        F.round(F.coalesce(F.sum(F.when(F.col("action") == "SELL", sale)), F.lit(0)), 4).cast(SUM4).alias("sale_profit"),
        F.round(F.coalesce(F.sum(F.when(F.col("action").isin("WIRE_OUT", "WIRE_IN"), wire)), F.lit(0)), 4).cast(SUM4).alias("wire_profit"),
    )


def owner_card_records(src: Sources) -> DataFrame:
    cards = src.raw("cards").filter(F.col("delete_time").isNull())
    fanned = fan_out_owners(src, cards, "create_time")
    return fanned.select(F.col("id").alias("card_id"), "owner_id", "account_id", "provider", "create_time")


# Expected-result SQL (DuckDB) stating what the queries above return; the tests compare against it.
CARD_DAILY_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1)
SELECT t.account_id, CAST(t.create_time AS DATE) AS create_date, t.status, t.provider, c.first_six, t.business_type,
       COALESCE(SUM(t.original_amount), 0) AS original_amount, COALESCE(SUM(t.settle_amount), 0) AS settle_amount,
       COUNT(*) AS txn_count, COALESCE(SUM(t.fee), 0) AS fee
FROM cur t LEFT JOIN cards c ON c.id = t.card_id
WHERE t.delete_time IS NULL
GROUP BY ALL
"""

TRANSFER_DAILY_SQL = """
SELECT account_id, CAST(create_time AS DATE) AS create_date, status, business_type_detail, business_code, currency, settlement_currency,
       COALESCE(SUM(usd_amount), 0) AS usd_amount, COUNT(*) AS transfer_count, ROUND(COALESCE(SUM(fee * usd_rate), 0), 4) AS usd_fee
FROM transfers WHERE delete_time IS NULL
GROUP BY ALL
"""

CRYPTO_DAILY_SQL = """
SELECT account_id, CAST(create_time AS DATE) AS create_date, status, sender_type, recipient_type, hidden, currency, action,
       COUNT(*) AS transfer_count,
       ROUND(SUM(origin_amount * usd_rate), 4) AS origin_usd, ROUND(SUM(settlement_amount * usd_rate), 4) AS settlement_usd,
       ROUND(SUM(fee * usd_rate), 4) AS fee_usd, ROUND(SUM(fee2 * usd_rate), 4) AS fee2_usd,
       ROUND(SUM(cross_chain_fee * usd_rate), 4) AS cross_chain_fee_usd
FROM crypto_transfers WHERE delete_time IS NULL
GROUP BY ALL
"""

PHYSICAL_CARD_DAILY_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1)
SELECT account_id, CAST(create_time AS DATE) AS create_date, status,
       COALESCE(SUM(usd_amount) FILTER (WHERE remarks = 'Physical card production fee'), 0) AS production_fee,
       COUNT(*) FILTER (WHERE remarks = 'Physical card production fee') AS production_count,
       COALESCE(SUM(usd_amount) FILTER (WHERE remarks = 'Physical card postage fee'), 0) AS postage_fee,
       COUNT(*) FILTER (WHERE remarks = 'Physical card postage fee') AS postage_count
FROM cur
WHERE delete_time IS NULL AND business_type = 'PhysicalCardFee'
  AND remarks IN ('Physical card production fee', 'Physical card postage fee')
GROUP BY ALL
"""

CARD_OPENING_DAILY_SQL = """
WITH cur AS (SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, update_time DESC) = 1)
SELECT t.account_id, CAST(t.create_time AS DATE) AS create_date, t.status, c.provider AS card_provider, c.first_six,
       COALESCE(SUM(t.usd_amount), 0) AS opening_fee, COUNT(*) AS opening_count
FROM cur t JOIN cards c ON c.id = t.card_id
WHERE t.delete_time IS NULL AND t.business_type = 'CardOpeningFee'
GROUP BY ALL
"""


CARD_WALLET_DAILY_SQL = """
SELECT account_id, CAST(create_time AS DATE) AS create_date, business_type, status,
       COALESCE(SUM(origin_amount), 0) AS origin_amount, COUNT(*) AS txn_count, COALESCE(SUM(fee), 0) AS fee
FROM account_amounts WHERE record = 'card_wallet_transactions' AND delete_time IS NULL
GROUP BY ALL
"""

FUND_SERVICE_FEES_SQL = """
SELECT id AS fund_id, account_id, profit_date, currency, profit,
       COALESCE(list_sum([f.amount FOR f IN fees IF f.type = 'SERVICE']), 0) AS service_fee
FROM account_amounts WHERE record = 'fund_profits' AND delete_time IS NULL
"""

# Each owner of a transfer once: roles and own or parent intervals that name one person collapse.
OWNER_TRANSFER_DAILY_SQL = """
WITH reach AS (SELECT id AS account_id, id AS via FROM accounts UNION SELECT id, root_id FROM accounts WHERE root_id IS NOT NULL),
spans AS (
  SELECT r.account_id, u.owner_id, a.create_time AS valid_from, a.delete_time AS valid_to
  FROM assignments a JOIN reach r ON r.via = a.account_id, LATERAL (SELECT unnest([a.sales_id, a.am_id]) AS owner_id) u
  WHERE a.create_time IS NOT NULL AND u.owner_id IS NOT NULL
), owned AS (
  SELECT DISTINCT t.id, s.owner_id FROM transfers t JOIN spans s ON s.account_id = t.account_id
  WHERE s.valid_from <= t.create_time AND (s.valid_to IS NULL OR t.create_time <= s.valid_to)
)
SELECT o.owner_id, account_id, CAST(create_time AS DATE) AS create_date, status, business_type_detail, business_code, currency, settlement_currency,
       COALESCE(SUM(usd_amount), 0) AS usd_amount, COUNT(*) AS transfer_count, ROUND(COALESCE(SUM(fee * usd_rate), 0), 4) AS usd_fee
FROM transfers JOIN owned o USING (id) WHERE delete_time IS NULL
GROUP BY ALL
"""

TRANSFER_FX_DAILY_SQL = """
SELECT account_id, CAST(create_time AS DATE) AS create_date, status,
  COALESCE(SUM(usd_amount) FILTER (WHERE business_type_detail = 'INBOUND' AND provider IN ('BANK_A', 'BANK_B', 'BANK_C', 'BANK_D')), 0) AS inbound_volume,
  COALESCE(SUM(conversion.rate_diff_income_from_usd_amount) FILTER (
    WHERE business_type_detail = 'SETTLEMENT' AND settlement_currency = 'CNY' AND conversion.status = 'Closed'), 0) AS cny_spread,
  COALESCE(SUM(usd_amount) FILTER (WHERE business_type_detail = 'FX_CONVERSION'), 0) AS fx_volume,
  COALESCE(SUM(conversion.rate_diff_income_from_usd_amount) FILTER (
    WHERE business_type_detail = 'FX_CONVERSION' AND conversion.status = 'Closed'), 0) AS fx_spread
FROM transfers WHERE delete_time IS NULL
GROUP BY ALL
"""


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Sources(spark, root))

    run.__name__ = f"q_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


q_card_daily = _q(card_daily)
q_card_fee_daily = _q(card_fee_daily)
q_card_wallet_daily = _q(card_wallet_daily)
q_card_group_daily = _q(card_group_daily)
q_card_opening_daily = _q(card_opening_daily)
q_physical_card_daily = _q(physical_card_daily)
q_transfer_daily = _q(transfer_daily)
q_transfer_fx_daily = _q(transfer_fx_daily)
q_crypto_daily = _q(crypto_daily)
q_owner_card_daily = _q(owner_card_daily)
q_owner_transfer_profit = _q(owner_transfer_profit)
q_owner_crypto_profit = _q(owner_crypto_profit)
q_owner_card_records = _q(owner_card_records)
q_fund_service_fees = _q(lambda src: fund_service_fees(src).drop("create_time"))
q_owner_fund_profits = _q(owner_fund_profits)
q_owner_card_fee_daily = _q(owner_card_fee_daily)
q_owner_card_opening_daily = _q(owner_card_opening_daily)
q_owner_physical_card_daily = _q(owner_physical_card_daily)
q_owner_card_wallet_daily = _q(owner_card_wallet_daily)
q_owner_card_group_daily = _q(owner_card_group_daily)
q_owner_transfer_daily = _q(owner_transfer_daily)
