"""Tables that change: logs of rows that come and go, and aggregates over them.

A log has a row for each change, with ``change`` 1 for a row that comes and -1 for
one that goes.  Adding up equal rows gives the table as it stands, with ``copies``
for how often it has a row.  That is all an aggregate needs to take values back: a sum
could subtract, but a maximum must know what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signed(log: DataFrame) -> DataFrame:
    """A changelog with ``op`` (``+I``, ``-U``, ``+U``, ``-D``) as a log with ``change``."""
    return log.withColumn("change", F.when(F.col("op").startswith("-"), -1).otherwise(1).cast("long")).drop("op")


def contents(log: DataFrame, columns: list[str] | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """The rows that stand after all changes, with ``copies``; ``earlier`` contents go on from there.

    Without ``columns``, all but ``change`` count.  The order of changes doesn't matter."""
    columns = columns or [c for c in log.columns if c != "change"]
    changes = log.select(*columns, F.col("change").cast("long").alias("copies"))
    if earlier is not None:
        changes = changes.unionByName(earlier)
    return changes.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def aggregate_contents(rows: DataFrame, keys: list[str], count: str | None = None, sums: dict[str, str] | None = None,
                       others: dict[str, Column] | None = None) -> DataFrame:
    """Aggregates per key over :func:`contents`: a count, ``sums`` of columns by result name,
    and ``others`` that don't depend on copies, such as ``F.max``."""
    aggregates = [F.sum("copies").alias(count)] if count else []
    aggregates += [F.sum(F.col(c) * F.col("copies")).alias(name) for name, c in (sums or {}).items()]
    return rows.groupBy(*keys).agg(*aggregates, *[value.alias(name) for name, value in (others or {}).items()])


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """The log that turns one table into the other; rows that stay are not in it."""
    rows = (before.withColumn("change", F.lit(-1).cast("long")).unionByName(after.withColumn("change", F.lit(1).cast("long"))))
    return rows.groupBy(*after.columns).agg(F.sum("change").alias("change")).where("change <> 0")
