"""Keeping tables current from change feeds read as Structured Streaming sources.

Structured Streaming does not retract input rows, so state lives in tables
updated by ``foreachBatch``. Every update is an idempotent upsert: a row
replaces the stored row of its key only when its (version, update time) is not
lower, so a replayed micro-batch after a restart changes nothing, and a late
lower version never overwrites a higher one. Only the partitions a batch
touches are rewritten. New files are staged and take their place when the write
commits, so an update may read what it replaces.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ..session import shared_folder

#: Rows that a part of a keyed table holds on average before the table splits.
PART_ROWS = 1_000_000
FIRST_PARTS = 8
PLACEHOLDER = "is_placeholder"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream run under the shared checkpoint folder."""
    return os.path.join(shared_folder(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def latest_rows(df: DataFrame, key: str, order: Sequence[str] = ("version", "update_time")) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_state(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, folder: str, partition_col: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(folder)


def upsert_latest(batch: DataFrame, folder: str, key: str, partition_col: str, order: Sequence[str] = ("version", "update_time")) -> None:
    """Merge rows into the state table: per key the highest (version, update time) wins."""
    spark = batch.sparkSession
    fresh = latest_rows(batch, key, order)
    stored = read_state(spark, folder)
    merged = fresh
    if stored is not None:
        parts = fresh.select(partition_col).distinct()
        merged = stored.join(F.broadcast(parts), partition_col, "left_semi").select(*fresh.columns).unionByName(fresh)
        merged = latest_rows(merged, key, order)
    _overwrite_partitions(merged, folder, partition_col)


class KeyedTable:
    """A stored table whose rows are found and replaced by one key.

    Rows lie in parts by the hash of their key, and a change rewrites only the
    parts its keys fall in. When parts grow beyond ``part_rows`` on average, the
    table is written once more with twice as many, so that a small batch
    rewrites an ever smaller share of a large table. The new copy counts once it
    is complete. Replaced parts get a placeholder row each, which readers leave
    out, so that a part whose last row is gone is replaced as well.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: StructType | str, part_rows: int = PART_ROWS):
        self.spark, self.folder, self.key, self.part_rows = spark, folder.rstrip("/"), key, part_rows
        self.schema = spark.createDataFrame([], schema).schema
        path = spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        complete = lambda parts: files.exists(path(f"{self._at(parts)}/_SUCCESS"))
        self.parts = FIRST_PARTS
        while complete(2 * self.parts):
            self.parts *= 2
        self.exists = complete(self.parts)

    def _at(self, parts: int) -> str:
        return f"{self.folder}/in-{parts}-parts"

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.parts)).cast("int")

    def _stored(self) -> DataFrame:
        if not self.exists:
            return self.spark.createDataFrame([], self.schema).withColumn("part", F.lit(0))
        kept = self.spark.read.schema(StructType([*self.schema, StructField(PLACEHOLDER, BooleanType()), StructField("part", IntegerType())])).parquet(self._at(self.parts))
        return kept.filter(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)

    def read(self) -> DataFrame:
        return self._stored().drop("part")

    def near(self, keys: DataFrame) -> DataFrame:
        """All rows in the parts that ``keys`` (a column named like the key) fall in, and maybe others of the same parts."""
        return self._stored().join(F.broadcast(self._parts_of(keys)), "part", "left_semi").drop("part")

    def of(self, keys: DataFrame) -> DataFrame:
        """The rows of these keys."""
        return self.near(keys).join(keys.select(self.key).distinct(), self.key, "left_semi")

    def _parts_of(self, keys: DataFrame) -> DataFrame:
        return keys.select(self._part().alias("part")).distinct()

    def change(self, keys: DataFrame, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows in the parts of ``keys`` by what ``changed`` makes of them."""
        names = self.schema.names
        rows = changed(self.near(keys)).select(*names).withColumns({"part": self._part(), PLACEHOLDER: F.lit(False)})
        marks = self._parts_of(keys).withColumn(PLACEHOLDER, F.lit(True))
        self._write(rows.unionByName(marks, allowMissingColumns=True), "dynamic" if self.exists else "static")
        if self.near(keys).count() > self.part_rows * self._parts_of(keys).count():
            rows = self.read()
            self.parts *= 2
            self._write(rows.withColumns({"part": self._part(), PLACEHOLDER: F.lit(False)}), "static")

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("part").parquet(self._at(self.parts))
        self.exists = True

    def upsert(self, rows: DataFrame) -> None:
        """Add versions of rows: of each key the highest (version, update time) stays."""
        rows = rows.select(*self.schema.names)
        self.change(rows, lambda stored: latest_rows(stored.unionByName(rows), self.key))

    def replace(self, keys: DataFrame, fresh: DataFrame) -> None:
        """Replace the rows of the given keys by ``fresh``, which may lack some: those are removed."""
        gone = keys.select(self.key).distinct()
        self.change(keys, lambda stored: stored.join(gone, self.key, "left_anti").unionByName(fresh.select(*self.schema.names)))


class MovingRows:
    """Current rows of a change feed, kept by the customer they belong to.

    A new version may name another customer. So the last known customer of
    every row is kept beside, and a batch tells all customers it concerns,
    those that a row left included. Call ``apply`` first, then update what
    depends on the customers, then ``settle``: a batch that is replayed after a
    stop anywhere in between finds the same customers again.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str], schema: StructType, owner: str = "account_id", part_rows: int = PART_ROWS):
        names = list(dict.fromkeys(["id", owner, *columns, "delete_time", "version", "update_time"]))
        self.rows = KeyedTable(spark, f"{folder}/rows", owner, StructType([schema[c] for c in names]), part_rows)
        self.places = KeyedTable(spark, f"{folder}/places", "id", StructType([schema[c] for c in ("id", owner, "version", "update_time")]), part_rows)
        self.owner = owner

    def apply(self, batch: DataFrame) -> DataFrame:
        """Take in a batch of versions and return the customers it concerns."""
        latest = latest_rows(batch.select(*self.rows.schema.names), "id")
        known = self.places.of(latest).select("id", F.col(self.owner).alias("left"), F.struct("version", "update_time").alias("known"))
        newer = latest.join(known, "id", "left").filter(F.col("known").isNull() | (F.struct("version", "update_time") >= F.col("known")))
        self.newer = newer.checkpoint()
        both = F.when(F.col("known").isNull(), F.array(self.owner)).otherwise(F.array(self.owner, "left"))
        owners = self.newer.select(F.explode(both).alias(self.owner)).distinct()
        moved = self.newer.select("id")
        self.rows.change(owners, lambda stored: stored.join(moved, "id", "left_anti").unionByName(self.newer.select(*self.rows.schema.names)))
        return owners

    def settle(self) -> None:
        """Remember where the rows of the last batch are now."""
        self.places.upsert(self.newer)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the source holds now, in micro-batches, with checkpointed progress.

    Restarting with the same checkpoint resumes after the last committed batch.
    """
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream; a single-file table is read through a filter on its folder."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        folder, name = os.path.split(path)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)
