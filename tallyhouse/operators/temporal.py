"""Owner timeline and time-aware attribution of facts to owners.

An owner assignment is valid over ``[valid_from, valid_to)``; a null end is
open. A fact is attributed to the interval of its own customer that holds the
fact's instant, else to one of the customer's top-level customer (``root_id``).
Both candidate sets are resolved on the small timeline first, so the large
fact side is joined exactly once, on the customer id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import midnight
from .sizing import over_all_partitions

OWNER_COLS = ["sales_id", "am_id", "operation_manager_id"]


def owner_timeline(assignments: DataFrame) -> DataFrame:
    """Assignment rows as validity intervals; ended history is kept.

    Rows lacking a customer or a start are dropped. A soft delete ends the
    interval, so deleted assignments still cover their past.
    """
    return assignments.filter(F.col("account_id").isNotNull() & F.col("create_time").isNotNull()).select(
        F.col("id").alias("assignment_id"),
        "account_id",
        "sales_id",
        "am_id",
        "operation_manager_id",
        F.col("create_time").alias("valid_from"),
        F.col("delete_time").alias("valid_to"),
    )


def root_map(accounts: DataFrame) -> DataFrame:
    """(account_id, root_id) for customers that have a top-level customer."""
    return accounts.filter(F.col("root_id").isNotNull()).select(F.col("id").alias("account_id"), "root_id")


def owner_candidates(timeline: DataFrame, accounts: DataFrame) -> DataFrame:
    """Intervals each customer can take owners from: its own (priority 0), then its root's (priority 1)."""
    direct = timeline.withColumn("priority", F.lit(0))
    via_root = (
        root_map(accounts)
        .join(timeline.withColumnRenamed("account_id", "root_id"), "root_id")
        .drop("root_id")
        .withColumn("priority", F.lit(1))
    )
    return direct.unionByName(via_root)


def candidate_lists(candidates: DataFrame) -> DataFrame:
    """One row per customer with its candidate intervals in preference order.

    Order: own intervals before root intervals, then the latest start, then
    the larger assignment id. The list is small (a customer's owner history
    plus its root's), so the fact side joins it on the customer id and picks
    the first covering interval in place: no shuffle of the facts by fact key.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("priority").asc(), F.col("valid_from").desc(), F.col("assignment_id").desc())
    ranked = candidates.withColumn("_rank", F.row_number().over(w))
    fields = ["_rank", "assignment_id", "priority", "valid_from", "valid_to", *OWNER_COLS]
    return ranked.groupBy(F.col("account_id").alias("_cand_account")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_cands"))


def _covers(c: Column, at: Column, end_inclusive: bool) -> Column:
    upper = (at <= c["valid_to"]) if end_inclusive else (at < c["valid_to"])
    return (c["valid_from"] <= at) & (c["valid_to"].isNull() | upper)


def attribute_owners(
    facts: DataFrame,
    timeline: DataFrame,
    accounts: DataFrame,
    at: str | Column,
    account_col: str = "account_id",
    owners: Sequence[str] = ("sales_id", "am_id"),
    with_level: bool = False,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Attach the owners of each fact's customer at instant ``at``.

    Direct intervals win over root intervals; among them the latest start,
    then the larger assignment id. The chosen interval supplies all owners
    whole, even a null manager. Facts without a match (or without an
    instant) get null owners and level 'none'. The output has exactly one
    row per input row. ``lists`` may pass prepared ``candidate_lists``.
    """
    lists = candidate_lists(owner_candidates(timeline, accounts)) if lists is None else lists
    at_col = F.col(at) if isinstance(at, str) else at
    f = facts.withColumn("_at", at_col)
    j = f.join(lists, F.col(account_col) == F.col("_cand_account"), "left")
    hit = F.get(F.filter(F.col("_cands"), lambda c: _covers(c, F.col("_at"), False)), 0)
    j = j.withColumn("_hit", hit)
    extra = [F.col("_hit")[o].alias(o) for o in owners]
    if with_level:
        extra.append(
            F.when(F.col("_hit.priority") == 0, F.lit("direct"))
            .when(F.col("_hit.priority") == 1, F.lit("root"))
            .otherwise(F.lit("none"))
            .alias("match_level")
        )
    return j.select(*[c for c in facts.columns if c not in owners], *extra)


def attribute_month_days(rows: DataFrame, lists: DataFrame, account_col: str = "account_id", owners: Sequence[str] = ("sales_id", "am_id")) -> DataFrame:
    """One row for each day (``report_date``) of a row's ``month``, with the owners at the day's first instant.

    ``lists`` are ``candidate_lists``; owners are chosen as in ``attribute_owners``. Owner
    intervals join the monthly rows, and days are filled in last, so that no shuffle or
    sort meets a row per day.
    """
    j = over_all_partitions(rows, account_col).join(lists, F.col(account_col) == F.col("_cand_account"), "left")
    first, last = midnight("month"), midnight(F.last_day("month"))
    j = j.withColumn("_cands", F.filter("_cands", lambda c: (c["valid_from"] <= last) & (c["valid_to"].isNull() | (first < c["valid_to"]))))
    best = F.get("_cands", 0)
    all_month = best.isNull() | (_covers(best, first, False) & _covers(best, last, False))

    def span(start: Column, end: Column, hit: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), *[hit[o].alias(o) for o in owners])

    def on_day(day: Column) -> Column:
        return span(day, day, F.get(F.filter("_cands", lambda c: _covers(c, midnight(day), False)), 0))

    # Most months have one owner throughout: intervals are then searched once a month, not once a day.
    whole = F.array(span(F.col("month"), F.last_day("month"), best))
    j = j.withColumn("_span", F.explode(F.when(all_month, whole).otherwise(F.transform(F.sequence("month", F.last_day("month")), on_day))))
    j = j.select(*rows.columns, *[F.col("_span")[o].alias(o) for o in owners], F.col("_span.start").alias("_start"), F.col("_span.end").alias("_end"))
    return j.select(*rows.columns, F.explode(F.sequence("_start", "_end")).alias("report_date"), *owners)


def inherited_matches(facts: DataFrame, timeline: DataFrame, accounts: DataFrame, at: str | Column, account_col: str = "account_id") -> DataFrame:
    """Every own and parent interval covering the instant, end inclusive, unranked.

    One row per (fact, interval, way reached); facts without a match keep one
    row with null interval columns (``assignment_id``, ``via``, owners).
    """
    lists = candidate_lists(owner_candidates(timeline, accounts))
    at_col = F.col(at) if isinstance(at, str) else at
    f = facts.withColumn("_at", at_col)
    j = f.join(lists, F.col(account_col) == F.col("_cand_account"), "left")
    hits = F.filter(F.col("_cands"), lambda c: _covers(c, F.col("_at"), True))
    j = j.withColumn("_m", F.explode_outer(hits))
    return j.select(
        *facts.columns,
        F.col("_m.assignment_id").alias("assignment_id"),
        F.when(F.col("_m.priority") == 0, F.lit("own")).when(F.col("_m.priority") == 1, F.lit("parent")).alias("via"),
        *[F.col("_m")[o].alias(o) for o in OWNER_COLS],
    )


def covering_owners(facts: DataFrame, timeline: DataFrame, accounts: DataFrame, at: str | Column, account_col: str = "account_id") -> DataFrame:
    """One row per (fact, distinct owner) over all own and parent intervals covering ``at``, end inclusive.

    The owner set is built in place from the fact's candidate list, so a
    person met twice, or in both roles, counts once without a shuffle; facts
    without an owner are dropped.
    """
    lists = candidate_lists(owner_candidates(timeline, accounts))
    at_col = F.col(at) if isinstance(at, str) else at
    f = facts.withColumn("_at", at_col)
    j = f.join(lists, F.col(account_col) == F.col("_cand_account"), "left")
    hits = F.filter(F.col("_cands"), lambda c: _covers(c, F.col("_at"), True))
    owners = F.array_distinct(F.array_compact(F.flatten(F.transform(hits, lambda c: F.array(c["sales_id"], c["am_id"])))))
    return j.select(*facts.columns, F.explode(owners).alias("owner_id"))


def owner_ids(*cols: str) -> Column:
    """Distinct non-null owner ids of a row as an array, for one-row-per-owner fan-out."""
    return F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in cols])))


def top_level(df: DataFrame, accounts: DataFrame, account_col: str = "account_id", out: str = "customer_id") -> DataFrame:
    """Add the top-level customer: the account's root when it has one, else itself."""
    roots = root_map(accounts).withColumnRenamed("account_id", "_acct")
    j = df.join(roots, F.col(account_col) == F.col("_acct"), "left")
    return j.withColumn(out, F.coalesce(F.col("root_id"), F.col(account_col))).drop("_acct", "root_id")
