"""Stored Parquet tables that jobs replace month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_day

PLACEHOLDER = "is_placeholder"


def months_of(df: DataFrame, day: str) -> list[dt.date | None]:
    """The distinct months of a date or time column: a short list, whatever the size of ``df``."""
    return [r[0] for r in df.select(F.trunc(to_day(day), "month")).distinct().collect()]


def months_between(start: str, end: str) -> list[dt.date]:
    """First days of the months that ``[start, end)`` touches."""
    month, months = dt.date.fromisoformat(start).replace(day=1), []
    while month < dt.date.fromisoformat(end):
        months.append(month)
        month = (month + dt.timedelta(days=32)).replace(day=1)
    return months


def in_months(col: str, months: Sequence[dt.date | None]) -> Column:
    known = F.coalesce(F.col(col).isin([m for m in months if m is not None]), F.lit(False))
    return known | F.isnull(col) if None in months else known


class MonthTable:
    """A Parquet table partitioned by the month of ``day``, one of its date or time columns.

    Replaced months get a placeholder row each, which ``read`` leaves out, so
    that a month whose last row is gone is replaced as well. New files are
    staged first and take their place when the job commits: a job may replace
    months that it also reads, and one that fails leaves them as they were.
    """

    def __init__(self, spark: SparkSession, path: str, day: str, month: str = "month"):
        self.spark, self.path, self.day, self.month = spark, path, day, month
        self._schema = None

    def exists(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def write(self, df: DataFrame) -> MonthTable:
        """Replace the whole table."""
        return self._save(self._placed(df), "static")

    def replace(self, df: DataFrame, months: Sequence[dt.date | None]) -> MonthTable:
        """Replace the given months by ``df``, which holds rows of these months only."""
        marks = self.spark.createDataFrame([(m,) for m in months], f"{self.month} date").withColumn(PLACEHOLDER, F.lit(True))
        return self._save(self._placed(df).unionByName(marks, allowMissingColumns=True), "dynamic")

    def read(self, months: Sequence[dt.date | None] | None = None) -> DataFrame:
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        df = reader.parquet(self.path).filter(~F.col(PLACEHOLDER))
        if months is not None:
            df = df.filter(in_months(self.month, months))
        return df.drop(PLACEHOLDER) if self.month == self.day else df.drop(PLACEHOLDER, self.month)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.month, F.trunc(to_day(self.day), "month")).withColumn(PLACEHOLDER, F.lit(False))

    def _save(self, rows: DataFrame, mode: str) -> MonthTable:
        self._schema = rows.schema
        # Months meet in few files, and adaptive execution splits the large ones.
        spread = rows.hint("rebalance", F.col(self.month))
        spread.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(self.month).parquet(self.path)
        return self
