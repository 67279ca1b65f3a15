"""Written intermediate tables of one run, in the cluster's shared checkpoint folder.

Writing a table and reading it back cuts its lineage: later plans stay short,
a lost executor costs no recomputation, and the planner knows the table's real
size when it decides whether a join side is small enough to broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .session import shared_folder


class Workspace:
    """A folder of this run's own under ``spark.checkpoint.dir``, removed when the application ends."""

    def __init__(self, spark: SparkSession):
        base = shared_folder(spark)
        self.spark = spark
        self.folder = f"{base.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
        self._tables = 0
        self._latest: dict[str, str] = {}
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table of this run and return it as read back."""
        path = f"{self.folder}/{self._tables:03d}-{name}"
        self._tables += 1
        df.write.option("compression", "zstd").parquet(path)
        self._latest[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete the latest table saved under that name, once nothing will read it again."""
        self._fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._latest.pop(name)), True)
