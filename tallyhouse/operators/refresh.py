"""Incremental refresh: scopes touched by changes, and replacing only those scopes.

Replacement is compute-then-publish: fresh rows are computed first, then the
target's rows inside the scopes are dropped (null-safe anti join) and the
fresh rows of the same scopes added (null-safe semi join). Vanished groups
disappear, rows outside the scopes are untouched, and a rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_window(cols: Sequence[str], start: str, end: str) -> Column:
    cond = None
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    for c in cols:
        hit = (F.col(c) >= lo) & (F.col(c) < hi)
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))


def null_safe_match(left: DataFrame, keys: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where null matches null."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols]
    return left.join(k, cond, how)


def replace_scopes(target: DataFrame, fresh: DataFrame, scopes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Target rows outside the scopes, plus fresh rows inside them."""
    kept = null_safe_match(target, scopes, cols, "left_anti")
    added = null_safe_match(fresh, scopes, cols, "left_semi")
    return kept.unionByName(added)


def missing_rows(target: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fresh rows whose keys the target does not hold yet."""
    return null_safe_match(fresh, target.select(*keys), keys, "left_anti")


def insert_missing(target: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus the fresh rows whose keys it does not hold yet; existing rows are kept as they are."""
    return target.unionByName(missing_rows(target, fresh, keys))


def replace_period(target: DataFrame, fresh: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Replace every target row with ``col`` in ``[start, end)`` by the fresh rows of that period."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    inside = (F.col(col) >= lo) & (F.col(col) < hi)
    return target.filter(~F.coalesce(inside, F.lit(False))).unionByName(fresh.filter(inside))


def preview_scopes(target: DataFrame, scopes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The target rows a scope refresh would replace, without changing anything."""
    return null_safe_match(target, scopes, cols, "left_semi")
