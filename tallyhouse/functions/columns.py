"""Column expressions shared by every job: money types, rounding, clocks, JSON.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"
RATE = "decimal(20,8)"
SUM4 = "decimal(38,4)"
SUM8 = "decimal(38,8)"
# Working type for allocation arithmetic: narrow enough that a product with a
# ratio keeps more than ten decimal places under Spark's precision rules.
WORK = "decimal(18,4)"
RATIO = "decimal(30,20)"

# Business clock offset of ledger months: bills are dated at the first instant
# of the month at UTC+8 but stored as UTC wall-clock time.
LEDGER_OFFSET_HOURS = 8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: str | Column, scale: int = 4, dtype: str | None = SUM4) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    out = F.round(col(c), scale)
    return out.cast(dtype) if dtype else out


def round_up(c: str | Column, scale: int) -> Column:
    """Round away from zero to ``scale`` places."""
    c = col(c)
    return F.when(c >= 0, F.ceil(c, scale)).otherwise(F.floor(c, scale))


def sum4(c: str | Column) -> Column:
    """Exact sum of a money column, 0 when every value is null."""
    return F.coalesce(F.sum(col(c).cast(MONEY)), F.lit(0)).cast(SUM4)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: str | Column, dtype: str = MONEY) -> Column:
    return F.coalesce(F.sum(F.when(cond, col(value).cast(dtype))), F.lit(0).cast(dtype))


def to_day(c: str | Column) -> Column:
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def ledger_month(c: str | Column = "statistics_time") -> Column:
    """Month a ledger row belongs to: its statistics time shifted to UTC+8."""
    return F.trunc(F.to_date(col(c) + F.expr(f"INTERVAL {LEDGER_OFFSET_HOURS} HOURS")), "month")


def midnight(c: str | Column) -> Column:
    """Timestamp at the first instant of a date (business-local wall clock)."""
    return col(c).cast("date").cast("timestamp_ntz")


def days_in_month(c: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(c)))


def day(text: str) -> Column:
    return F.lit(text).cast("date")


def json_str(c: str | Column, path: str) -> Column:
    """Text at a JSON path; null for a missing field or unparseable text."""
    return F.get_json_object(col(c), path)


def json_day(c: str | Column, path: str) -> Column:
    """Date at the start of the text at a JSON path; null if there is none."""
    return F.substring(json_str(c, path), 1, 10).try_cast("date")


def json_decimal(c: str | Column, path: str, dtype: str = MONEY) -> Column:
    """Decimal at a JSON path; 0 for missing, JSON null, unparseable or non-numeric."""
    return F.coalesce(F.expr(f"try_cast(get_json_object({_sql(c)}, '{path}') AS {dtype})"), F.lit(0).cast(dtype))


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("json_decimal needs a column name")


def share(amount: str | Column, weight: str | Column, total: str | Column, scale: int = 4) -> Column:
    """amount × weight / total, rounded half up to ``scale`` places.

    The weight ratio is taken first at 20 places and the product keeps more
    than ten places, so the final rounding is exact for realistic amounts.
    A zero total gives null.
    """
    ratio = F.try_divide(col(weight).cast("decimal(24,8)"), col(total).cast("decimal(24,8)")).cast(RATIO)
    return F.round(col(amount).cast(WORK) * ratio, scale).cast(SUM4)


def business_key(*cols: str | Column) -> Column:
    """Repeatable 60-bit row id from grain columns (first 15 hex digits of MD5)."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("\\N")) for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("bigint")
