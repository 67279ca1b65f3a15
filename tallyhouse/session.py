"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes, coalesces small
shuffle partitions and splits skewed ones (one customer may own a large share
of all card activity). Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``; callers set one only where it is unset, as tests do.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tallyhouse", extra: dict | None = None, driver_memory: str = "8g"
) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", driver_memory)
    for k, v in {**SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors share.

    Where none is configured, a session on a single machine gets a temporary
    folder, as its driver is its only executor. A cluster must name one.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return checkpoint_dir(spark)
