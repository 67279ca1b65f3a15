"""Price schedules as column expressions: bands, graduated tiers and blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col


def band_value(amount: str | Column, limits: Sequence[float], values: Sequence[float]) -> Column:
    """The value of the one band holding ``amount``.

    ``limits`` are exclusive upper bounds of all bands but the last, so
    ``len(values) == len(limits) + 1``.
    """
    if len(values) != len(limits) + 1:
        raise ValueError("need one more value than limits")
    a = col(amount)
    expr = None
    for limit, value in zip(limits, values[:-1]):
        lit_value = F.lit(value).cast("decimal(20,8)")
        expr = F.when(a < F.lit(limit), lit_value) if expr is None else expr.when(a < F.lit(limit), lit_value)
    last = F.lit(values[-1]).cast("decimal(20,8)")
    return last if expr is None else expr.otherwise(last)


def graduated(total: str | Column, bounds: Sequence[float], rates: Sequence[float]) -> Column:
    """Charge each slice of ``total`` at its own rate.

    ``bounds`` are the upper ends of all slices but the last. The first slice
    is open below, so a negative total is charged at the first rate.
    """
    if len(rates) != len(bounds) + 1:
        raise ValueError("need one more rate than bounds")
    t = col(total).cast("decimal(28,4)")
    parts = []
    lower = None
    for i, rate in enumerate(rates):
        upper = F.lit(bounds[i]).cast("decimal(28,4)") if i < len(bounds) else None
        if lower is None:
            piece = F.least(t, upper) if upper is not None else t
        else:
            above = F.greatest(t - lower, F.lit(0).cast("decimal(28,4)"))
            piece = F.least(above, upper - lower) if upper is not None else above
        parts.append(piece * F.lit(rate).cast("decimal(20,8)"))
        lower = upper
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def started_blocks(count: str | Column, free_to: float, block: float) -> Column:
    """Number of started blocks of ``block`` units beyond ``free_to`` (0 when within)."""
    c = col(count)
    return F.when(c > F.lit(free_to), F.ceil((c - F.lit(free_to)) / F.lit(block))).otherwise(F.lit(0)).cast("bigint")
