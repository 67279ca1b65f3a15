"""Reading corpus tables, and the word definition that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import Workspace

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """``row, doc``: every row under a number of its own, also if it repeats a ``doc_id`` or has none.

    Numbers may change when a plan runs again, so they are written with the rows.
    """
    return work.save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
