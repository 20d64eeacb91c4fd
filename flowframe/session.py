"""Session settings and a shared scratch area for jobs that write files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every time in the tables is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor and the driver must see it (HDFS, an object store, a shared
    mount), so no folder is invented where none is configured.  Set it when the
    session is built, or with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), "flowframe", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` from a new Parquet folder under the shared root.

    Cuts the lineage: later steps read files that outlive a lost executor and
    see the same rows each time, however often they are read.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
