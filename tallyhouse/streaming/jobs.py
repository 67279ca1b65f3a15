"""Streaming jobs: settlement mirror, owner timeline, processor settlement
enrichment, deposit activation and customer profile, fed by tables read as streams.

Each job returns the final state table after processing everything the
source holds. Progress is checkpointed, so a restart resumes without loss,
and every state update is an idempotent upsert, so a replay applies nothing
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_day
from ..operators.temporal import owner_timeline, top_level
from ..plans.accounts import account_profile
from ..plans.context import Sources
from ..plans.processor import processor_settlement_detail
from ..sources.schemas import schema
from ..sources.tables import table_path
from .changefeed import KeyedTable, MovingRows, latest_rows, read_stream, run_available, upsert_latest, work_folder

DEPOSIT_LIMIT = 5000
MIRROR_OUT = ["id", "transaction_id", "card_transaction_id", "provider", "transaction_type", "billing_amount", "settlement_day", "version", "is_deleted", "dt"]


def _settlement_mirror_rows(batch: DataFrame) -> DataFrame:
    return batch.withColumn("is_deleted", F.col("delete_time").isNotNull()).withColumn("dt", to_day("create_time"))


def settlement_mirror_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Mirror of settlements kept current from their change feed; deletes stay as tombstones."""
    folder = folder or work_folder(spark, "settlement_mirror")
    mirror = os.path.join(folder, "mirror")

    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_latest(_settlement_mirror_rows(batch), mirror, "id", "dt")

    stream = read_stream(spark, table_path(root, "settlements"), schema("settlements"), max_files)
    run_available(stream, handle, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(mirror).select(*MIRROR_OUT)


def owner_timeline_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Owner timeline kept current from the assignment feed."""
    folder = folder or work_folder(spark, "owner_timeline")
    state = KeyedTable(spark, os.path.join(folder, "assignments"), "id", schema("assignments"))

    def handle(batch: DataFrame, epoch: int) -> None:
        state.upsert(batch)

    stream = read_stream(spark, table_path(root, "assignments"), schema("assignments"), max_files)
    run_available(stream, handle, os.path.join(folder, "checkpoint"))
    return owner_timeline(state.read())


def processor_settlement_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Processor settlements enriched with card, customer, US flag and owners as they arrive.

    Each batch merges its rows into a settlement state, then recomputes the
    detail of the touched settlement ids from that state and replaces them
    in the detail table; a soft delete removes its detail row.
    """
    folder = folder or work_folder(spark, "processor_settlements")
    src = Sources(spark, root)
    state = KeyedTable(spark, os.path.join(folder, "settlements"), "id", schema("settlements"))
    detail = KeyedTable(spark, os.path.join(folder, "detail"), "settlement_id", processor_settlement_detail(src).schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("provider") == "PROCESSOR")
        state.upsert(rows)
        current = state.of(rows).filter(F.col("delete_time").isNull())
        detail.replace(rows.select(F.col("id").alias("settlement_id")), processor_settlement_detail(src, current))

    stream = read_stream(spark, table_path(root, "settlements"), schema("settlements"), max_files)
    run_available(stream, handle, os.path.join(folder, "checkpoint"))
    return detail.read().select("settlement_id", "report_date", "card_id", "account_id", "is_us", "is_clearing", "is_refund", "amount", "sales_id", "am_id")


def _customers_of(touched: DataFrame, accounts: DataFrame) -> DataFrame:
    """The top-level customers of some accounts, fixed before the tables behind them change."""
    return top_level(touched, accounts).select("customer_id").distinct().checkpoint()


def _members(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts whose activity counts for these top-level customers: their own and their children's."""
    own = customers.select(F.col("customer_id").alias("account_id"))
    children = accounts.join(customers.withColumnRenamed("customer_id", "root_id"), "root_id", "left_semi").select(F.col("id").alias("account_id"))
    return own.unionByName(children).distinct()


def deposit_activation_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming activation: a customer whose closed deposits total more than 5,000 activates at their earliest deposit.

    Only customers that a batch concerns are computed anew. A deposit that a
    later version moves to another customer, or that stops being a closed
    deposit, no longer counts for the customer it left.
    """
    folder = folder or work_folder(spark, "deposit_activation")
    accounts = Sources(spark, root).accounts
    feed = MovingRows(spark, os.path.join(folder, "transfers"), ["business_type_detail", "status", "create_time", "usd_amount"], schema("transfers"))
    activation = KeyedTable(spark, os.path.join(folder, "activation"), "customer_id", "customer_id bigint, deposit_total decimal(38,4), stream_activation_time timestamp_ntz")

    def handle(batch: DataFrame, epoch: int) -> None:
        customers = _customers_of(feed.apply(batch), accounts)
        rows = feed.rows.of(_members(customers, accounts)).filter(F.col("business_type_detail").isin("DEPOSIT", "INBOUND"))
        deposits = top_level(rows.filter(F.col("delete_time").isNull() & (F.col("status") == "Closed")), accounts)
        totals = deposits.groupBy("customer_id").agg(
            F.sum(F.coalesce(F.col("usd_amount"), F.lit(0))).cast("decimal(38,4)").alias("deposit_total"),
            F.min(F.struct("create_time", "id")).getField("create_time").alias("stream_activation_time"),
        )
        activation.replace(customers, totals.filter(F.col("deposit_total") > DEPOSIT_LIMIT))
        feed.settle()

    stream = read_stream(spark, table_path(root, "transfers"), schema("transfers"), max_files)
    run_available(stream, handle, os.path.join(folder, "checkpoint"))
    return activation.read()


#: What the customer profile needs from each feed of activity.
ACTIVITY = {
    "card_transactions": ["business_type", "status", "transaction_time"],
    "transfers": ["business_type_detail", "status", "create_time", "usd_amount"],
    "crypto_transfers": ["action", "status", "hidden", "create_time", "origin_amount", "usd_rate"],
}


def account_profile_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """The customer profile kept current from the feeds of accounts, card transactions, transfers and crypto transfers.

    All four keep one stored profile, and in any order and batching it ends
    equal to the batch profile. A batch computes anew the customers it concerns,
    with the batch rules, from the stored rows of these customers alone. A row
    that moves to another customer, and an account that gets another top-level
    customer, correct the customer they left as well.
    """
    folder = folder or work_folder(spark, "account_profile")
    src = Sources(spark, root)
    accounts = KeyedTable(spark, os.path.join(folder, "accounts"), "id", schema("accounts"))
    feeds = {name: MovingRows(spark, os.path.join(folder, name), columns, schema(name)) for name, columns in ACTIVITY.items()}
    profile = KeyedTable(spark, os.path.join(folder, "profile"), "customer_id", account_profile(src).schema)

    def update(customers: DataFrame, known: DataFrame) -> None:
        members = _members(customers, known)
        part = src.with_table("accounts", known.join(members.withColumnRenamed("account_id", "id"), "id", "left_semi"))
        for name, feed in feeds.items():
            part = part.with_table(name, feed.rows.of(members))
        profile.replace(customers, account_profile(part).join(customers, "customer_id", "left_semi"))

    def accounts_changed(batch: DataFrame, epoch: int) -> None:
        known = latest_rows(accounts.read().unionByName(batch), "id")
        tops = [rows.select(F.explode(F.array("id", F.coalesce("root_id", "id"))).alias("customer_id")) for rows in (accounts.of(batch), batch)]
        update(tops[0].unionByName(tops[1]).distinct().checkpoint(), known)
        accounts.upsert(batch)  # last, so that a replayed batch still finds the top-level customer that was left

    def activity_changed(name: str):
        def handle(batch: DataFrame, epoch: int) -> None:
            known = accounts.read()
            update(_customers_of(feeds[name].apply(batch), known), known)
            feeds[name].settle()

        return handle

    for name, handle in {"accounts": accounts_changed, **{name: activity_changed(name) for name in feeds}}.items():
        stream = read_stream(spark, table_path(root, name), schema(name), max_files)
        run_available(stream, handle, os.path.join(folder, f"checkpoint-{name}"))
    return profile.read()


__all__ = ["settlement_mirror_stream", "owner_timeline_stream", "processor_settlement_stream", "deposit_activation_stream", "account_profile_stream"]
