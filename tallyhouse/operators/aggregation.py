"""Aligning metric sets from several sources on one grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_metrics(frames: Sequence[DataFrame], grain: Sequence[str], counts: Sequence[str], amounts: Sequence[str], amount_type: str = "decimal(38,4)") -> DataFrame:
    """Align metric sets on one grain by union and sum: absent metrics are 0 and null keys group together."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.groupBy(*grain).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(amount_type).alias(c) for c in amounts],
    )
