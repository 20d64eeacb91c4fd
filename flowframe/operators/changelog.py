"""Update changelogs for running aggregates.

A running aggregate over a stream is published as a changelog: the first
value of a key is an insert (``+I``); every later change is a pair, the old
value as ``-U`` followed by the new value as ``+U``.  Spark's update mode keeps
no before-image, so ``op`` and a per-key sequence number ``seq`` are ordinary
columns computed from each key's occurrence index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changelog(df: DataFrame, keys: Sequence[str], occurrence: str,
              new_values: dict[str, Column], old_values: dict[str, Column]) -> DataFrame:
    """Rows ``keys..., values..., op, seq`` from per-row running values.

    ``occurrence`` is the 1-based index of the row within its key.  Row k
    emits ``+I`` (seq 1) when k = 1, else ``-U`` (seq 2k-2) with the old
    values and ``+U`` (seq 2k-1) with the new ones.  Total rows:
    2 x rows - keys.
    """
    k = F.col(occurrence)
    names = list(new_values)
    new = F.struct(*[new_values[c].alias(c) for c in names], F.when(k == 1, "+I").otherwise("+U").alias("op"),
                   F.when(k == 1, F.lit(1)).otherwise(2 * k - 1).cast("bigint").alias("seq"))
    old = F.struct(*[old_values[c].alias(c) for c in names], F.lit("-U").alias("op"),
                   (2 * k - 2).cast("bigint").alias("seq"))
    events = F.when(k == 1, F.array(new)).otherwise(F.array(old, new))
    return (df.select(*keys, F.explode(events).alias("__e"))
              .select(*keys, *[F.col(f"__e.{c}").alias(c) for c in names + ["op", "seq"]]))


def canal_json(log: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """One Canal-JSON text per changelog row: ``+I``/``+U`` become INSERT and
    ``-U`` becomes DELETE, with the row under ``data``."""
    kind = F.when(F.col("op") == "-U", "DELETE").otherwise("INSERT")
    return log.select(F.to_json(F.struct(
        F.array(F.struct(*[F.col(c) for c in data_cols])).alias("data"),
        kind.alias("type"))).alias("value"))


def replay(log: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Final state of each key after applying a changelog (the last ``+I``/``+U``)."""
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("seq"))
    return (log.filter(F.col("op") != "-U").groupBy(*keys).agg(last.alias("__v"))
               .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols]))
