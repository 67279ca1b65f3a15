"""Filtering captures by dated URL lists.

A list changes over time: entries are added and removed. Each entry becomes
validity intervals, and a capture is judged by the entries that were active
when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each entry's intervals are copied so many times, and captures of one host spread over the copies.
COPIES = 32


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def lookup_keys(url: Column, labels: int, steps: int) -> Column:
    """Everything a list may name to cover a URL, in lower case: its host, the domains above it, and the host with each leading part of the path.

    Names of more than ``labels`` domain labels or ``steps`` path parts are left out.
    """
    host = host_of(url)
    parts = F.split(host, r"\.")
    last = F.size(parts)
    domains = F.transform(F.sequence(F.greatest(last - labels + 1, F.lit(1)), last), lambda i: F.array_join(F.slice(parts, i, last), "."))
    path = F.lower(F.regexp_extract(url, r"^[^:]*://[^/?#]*/([^?#]*)", 1))
    first = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, steps)
    prefixes = F.transform(F.sequence(F.lit(0), F.size(first)), lambda i: F.concat_ws("/", host, F.slice(first, 1, i)))
    return F.when(host.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, prefixes)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, entry, active_from, active_to`` from dated list changes.

    ``entries`` has ``list_name, entry, action`` (``add`` or ``remove``) and
    ``listed_at``. An entry is active from an addition up to, but without, the
    next removal; of changes at one instant, a removal counts last. Without a
    removal it stays active (null end). Repeated additions change nothing. Rows
    with a null in any of the four columns are left out.
    """
    rows = entries.select("list_name", F.regexp_replace(F.lower(F.trim("entry")), r"^[a-z]+://|/+$", "").alias("entry"), "action", "listed_at").dropna()
    last = rows.groupBy("list_name", "entry", "listed_at").agg(F.max(F.col("action") == "remove").alias("removed"))
    history = Window.partitionBy("list_name", "entry").orderBy("listed_at")
    changes = last.withColumn("before", F.lag("removed").over(history)).filter("before is null or before != removed")
    spans = changes.withColumn("active_to", F.lead("listed_at").over(history)).filter("not removed")
    return spans.select("list_name", "entry", F.col("listed_at").alias("active_from"), "active_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists covered each capture at the time it was fetched.

    ``captures`` has ``page_id, url, fetched_at``. Returns these with ``lists``
    (names in order, empty if none) and ``blocked``, one row per input row. An
    entry covers its host with all subdomains, or the paths below it; upper and
    lower case are the same. No name deeper than the deepest entry is looked up,
    so very long URLs cost no more than others. Captures without a URL, host or
    fetch time are covered by none. Further columns are ignored.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at")
    spans = validity_intervals(entries)
    steps, labels = F.size(F.split("entry", "/")) - 1, F.size(F.split(F.substring_index("entry", "/", 1), r"\."))
    deepest = spans.agg(F.coalesce(F.max(labels), F.lit(1)).alias("labels"), F.coalesce(F.max(steps), F.lit(0)).alias("steps")).first()
    names = F.explode_outer(lookup_keys(F.col("url"), deepest.labels, deepest.steps))
    keys = rows.select("row", "page_id", "url", "fetched_at", names.alias("entry")).withColumn("copy", F.pmod(F.xxhash64("row"), F.lit(COPIES)))
    spans = spans.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    active = (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    same = (F.col("k.entry") == F.col("s.entry")) & (F.col("k.copy") == F.col("s.copy"))
    met = keys.alias("k").join(spans.alias("s"), same & active, "left")
    lists = F.array_sort(F.collect_set("list_name"))
    found = met.groupBy("row", "page_id", "url", "fetched_at").agg(lists.alias("lists"))
    return found.select("page_id", "url", "fetched_at", "lists", (F.size("lists") > 0).alias("blocked"))
