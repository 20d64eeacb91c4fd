"""Tables from literal rows, pandas frames and declared connectors, and
inserting into named tables."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def values(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str | None = None) -> DataFrame:
    """Literal rows as a table, under a declared schema or an inferred one
    (Python ints become bigint).  For small side inputs such as lookups."""
    return spark.createDataFrame(list(rows), schema)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """A pandas frame as a table (Arrow transfer); for small side inputs."""
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return spark.createDataFrame(pdf, schema)


def declare_table(spark: SparkSession, name: str, fmt: str, path: str, schema: str | None = None,
                  options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Bind a name to a connector, schema and format, then read it by name.

    Batch tables become ``CREATE TEMPORARY VIEW ... USING fmt OPTIONS (...)``;
    streams are loaded with the same settings and registered as a view.
    """
    opts = dict(options or {})
    if streaming:
        reader = spark.readStream.format(fmt).options(**opts)
        if schema:
            reader = reader.schema(schema)
        reader.load(path).createOrReplaceTempView(name)
        return spark.table(name)
    opts["path"] = path
    rendered = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    cols = f"({schema})" if schema else ""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} {cols} USING {fmt} OPTIONS ({rendered})")
    return spark.table(name)


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert rows into an existing table, matching columns by position."""
    df.write.insertInto(table, overwrite=overwrite)


def generated_rows(spark: SparkSession, n: int, columns: dict[str, tuple[int, int]], seed: int = 0) -> DataFrame:
    """A bounded table of ``n`` rows: ``id`` plus, per named column, an
    integer in ``[low, high]`` hashed from ``(id, column, seed)`` - the same
    values however the range is partitioned or retried."""
    from pyspark.sql import functions as F
    cols = [(F.lit(lo) + F.pmod(F.xxhash64(F.col("id"), F.lit(name), F.lit(seed)), F.lit(hi - lo + 1)))
            .cast("int").alias(name) for name, (lo, hi) in columns.items()]
    return spark.range(n).select("id", *cols)
