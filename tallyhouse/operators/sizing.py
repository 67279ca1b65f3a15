"""Broadcast policy.

Only frames whose size is bounded by construction (months, tags, channels,
rule grids per department, monthly totals) carry an explicit broadcast hint.
Dimension tables that grow with the business (cards, accounts, owner
intervals) get no hint: Catalyst broadcasts them when the scan statistics put
them under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-checks the measured size at run time. Above the threshold the join stays a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a frame whose size is bounded by construction."""
    return F.broadcast(df)


def over_all_partitions(df: DataFrame, *cols: str) -> DataFrame:
    """Deal rows by ``cols`` over all shuffle partitions of the session.

    Adaptive execution merges partitions by their bytes, which suits no rows that
    take much more time or memory after the shuffle; these are left apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
