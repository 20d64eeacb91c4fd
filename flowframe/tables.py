"""Loading the named Parquet tables of a tables folder, as batch or as stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowframe.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a batch DataFrame (column pruning and filters reach the scan)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source.

    A file stream watches a folder: a table stored as a folder of part files
    is watched directly, a single-file table through its parent folder with
    a glob filter.  The schema is taken from the batch reader.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
