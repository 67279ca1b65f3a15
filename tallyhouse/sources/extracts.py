"""Monthly authorization extracts: one table from many period files, with parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import schema
from .stored import MonthTable, in_months, months_of

AUTH_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
EXTRACT_COLUMNS = ["auth_txn_guid", "card_proxy", "request_description", "response_code", "reason_code", "merchant_country", "txn_amount"]


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly files below a folder as one table.

    Columns are matched by name, and those that a file lacks are null. The month
    of a row (``extract_month``, as yyyy-MM) is the last one in its file's path;
    digits of the random id that Spark puts into file names are none.
    """
    file = F.element_at(F.regexp_extract_all("_metadata.file_path", F.lit(r"\d{4}-(?:0[1-9]|1[0-2])(?![0-9a-f])"), 0), -1)
    columns = StructType([f for f in schema("authorizations") if f.name != "extract_month"])
    return spark.read.schema(columns).option("recursiveFileLookup", True).parquet(folder).select("*", file.alias("extract_month"))


def parse_auth_time(c: str = "trans_date_time"):
    """12-hour US timestamps (``MM/dd/yyyy hh:mm:ss AM``); any other form is null."""
    return F.try_to_timestamp(F.col(c), F.lit(AUTH_TIME_FORMAT)).cast("timestamp_ntz")


def collapse_extracts(auths: DataFrame) -> DataFrame:
    """One row per auth_txn_guid across overlapping extracts: the earliest extract wins."""
    w = Window.partitionBy("auth_txn_guid").orderBy(F.col("extract_month").asc_nulls_last())
    return auths.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def intake(auths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantine). Repeats collapse first; rows whose time does not parse go to quarantine."""
    one = collapse_extracts(auths).withColumn("auth_time", parse_auth_time())
    good = one.filter(F.col("auth_time").isNotNull()).select(
        "auth_txn_guid", "card_proxy", "auth_time", *EXTRACT_COLUMNS[2:], F.col("extract_month").alias("origin_extract")
    )
    bad = one.filter(F.col("auth_time").isNull()).select(
        "auth_txn_guid", "trans_date_time", F.col("extract_month").alias("origin_extract"), F.lit("bad_time").alias("reason")
    )
    return good, bad


def load_extracts(spark: SparkSession, files: str, loaded: MonthTable, unusable: MonthTable) -> DataFrame:
    """Load a folder of monthly files into stored tables and report what became of each file's rows.

    A row whose time does not parse is kept apart with the reason. Of the usable
    rows of one authorization, that of the earliest month is loaded, whether its
    file comes in this folder or came before; the others are repeats. Only months
    with new files, and those that lose a row to an earlier month, are written,
    so a rerun changes nothing. Both tables are kept by ``month``.
    """
    month = F.to_date(F.concat("extract_month", F.lit("-01"))).alias("month")
    rows = read_extract_files(spark, files).select("*", month, parse_auth_time().alias("auth_time"))
    months = months_of(rows, "month")
    usable = rows.filter(F.col("auth_time").isNotNull())
    if loaded.exists():
        stored = loaded.read()
        usable = usable.unionByName(stored.filter(~in_months("month", months)))
    first = Window.partitionBy("auth_txn_guid").orderBy("month")
    ranked = usable.withColumn("place", F.row_number().over(first))
    lost = months_of(ranked.filter((F.col("place") > 1) & ~in_months("month", months)), "month")
    loaded.replace(ranked.filter((F.col("place") == 1) & in_months("month", [*months, *lost])).drop("place"), [*months, *lost])
    unusable.replace(rows.filter(F.col("auth_time").isNull()).withColumn("reason", F.lit("bad_time")), months)

    counts = [rows.groupBy("month").agg(F.count("*").alias("n"), F.lit("delivered").alias("what"))]
    counts += [table.read(months).groupBy("month").agg(F.count("*").alias("n"), F.lit(what).alias("what")) for table, what in ((loaded, "loaded"), (unusable, "unusable"))]
    report = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy(F.date_format("month", "yyyy-MM").alias("extract_month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == w, F.col("n"))), F.lit(0)).alias(f"{w}_rows") for w in ("delivered", "unusable", "loaded")]
    )
    repeated = (F.col("delivered_rows") - F.col("unusable_rows") - F.col("loaded_rows")).alias("repeated_rows")
    return report.select("extract_month", "delivered_rows", "unusable_rows", repeated, "loaded_rows")
