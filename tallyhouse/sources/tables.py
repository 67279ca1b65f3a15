"""Reading the source tables with their declared schemas, and row preparation.

A folder holds one Parquet file (or directory) per table. ``Tables`` reads each
with its declared schema, so a scan prunes columns and pushes filters down to
Parquet. ``current`` reduces delivered versions to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .schemas import DDL, schema


def table_path(root: str, name: str) -> str:
    """A table is one Parquet file or a folder of them, named ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def current_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the highest version, then the latest update time.

    Exact repeats of a row are interchangeable, so any one of them is kept.
    The rank-1 filter lets Spark limit each window group before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("version").desc_nulls_last(), F.col("update_time").desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def live(df: DataFrame) -> DataFrame:
    return df.filter(F.col("delete_time").isNull())


class Tables:
    """Lazy access to the source tables of one folder.

    ``as_of_update`` restricts every mutable table to rows updated before that
    instant (or created before it, where a table has no update time), which
    rebuilds the state the tables had at that moment.
    """

    def __init__(self, spark: SparkSession, root: str, as_of_update: str | None = None):
        self.spark = spark
        self.root = root
        self.as_of_update = as_of_update
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name)
            if self.as_of_update is not None:
                cut = F.lit(self.as_of_update).cast("timestamp_ntz")
                if "update_time" in df.columns:
                    df = df.filter(F.col("update_time") < cut)
                elif "create_time" in df.columns:
                    df = df.filter(F.col("create_time") < cut)
            self._cache[name] = df
        return self._cache[name]

    def current(self, name: str) -> DataFrame:
        """Current version per id, soft-deleted ones included."""
        return current_rows(self.raw(name))

    def live(self, name: str) -> DataFrame:
        """Current, not soft-deleted rows. Tables with unique ids skip the version reduction."""
        if name in ("card_transactions", "settlements"):
            return live(self.current(name))
        df = self.raw(name)
        return live(df) if "delete_time" in df.columns else df

    @staticmethod
    def names() -> list[str]:
        return list(DDL)
