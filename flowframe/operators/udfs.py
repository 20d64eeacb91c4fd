"""User-defined functions on Spark's public extension points.

* scalar and row functions run on Arrow batches (``pandas_udf``);
* table functions (one row in, many rows out) are Python UDTFs, usable from
  the DataFrame API through a lateral join and from SQL after registration;
* group functions that emit several rows per group run in two phases, like
  :mod:`flowframe.operators.accumulate`, so a large group never meets in one
  task as raw rows;
* window functions get a key, the window bounds and all of the window's rows.

Built-in expressions stay preferable wherever they can say the same thing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import DataType


def vectorised(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str):
    """A scalar function over Arrow batches: ``fn`` maps a pandas Series of
    inputs to a Series of results."""
    return F.pandas_udf(fn, return_type)


def row_function(fn: Callable[[pd.DataFrame], pd.DataFrame], return_type: DataType):
    """A whole-row function: applied to ``F.struct(...)`` it receives the rows
    of a batch as a pandas DataFrame and returns a DataFrame of new rows
    (``return_type`` is a struct); expand the result with ``.*``."""
    return F.pandas_udf(fn, return_type)


@udtf(returnType="pos int, piece string")
class SplitPieces:
    """Table function: the pieces of a text split on a literal separator,
    empty pieces kept, with their 0-based positions; null text gives none."""

    def eval(self, text: str | None, sep: str):
        if text is None:
            return
        for i, piece in enumerate(text.split(sep)):
            yield i, piece


def register(spark: SparkSession) -> None:
    """Make the table functions of this module callable from SQL."""
    spark.udtf.register("split_pieces", SplitPieces)


def top_n_rows(df: DataFrame, keys: Sequence[str], value: str, n: int = 2,
               order_cols: Sequence[str] = ()) -> DataFrame:
    """Table aggregate: the ``n`` largest values per group as rows
    ``keys..., rank, value`` (duplicates kept, nulls skipped).

    Phase one keeps each batch's best ``n`` rows per group (vectorised),
    phase two merges those after a shuffle by key, so a group ships at most
    ``n`` rows per input batch."""
    keys = list(keys)
    cols = keys + [value] + [c for c in order_cols if c not in keys + [value]]
    types = dict(df.dtypes)
    ddl = ", ".join(f"`{c}` {types[c]}" for c in cols)
    sort_cols = [value] + list(order_cols)
    ascending = [False] + [True] * len(order_cols)

    def best(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[frame[value].notna()].sort_values(sort_cols, ascending=ascending, kind="stable")
        return frame.groupby(keys, dropna=False, sort=False).head(n)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield best(pdf[cols])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if not b.empty]
        if frames:
            top = best(pd.concat(frames, ignore_index=True))
            top = top.assign(rank=top.groupby(keys, dropna=False, sort=False).cumcount() + 1)
            yield top[keys + ["rank", value]]

    out_ddl = ", ".join([f"`{k}` {types[k]}" for k in keys] + ["`rank` int", f"`{value}` {types[value]}"])
    return df.select(*cols).mapInPandas(partial, ddl).repartition(*keys).mapInPandas(final, out_ddl)


def apply_per_window(df: DataFrame, keys: Sequence[str], window: Column,
                     fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of every key and window (a ``struct<start,
    end>`` column from ``F.window``), adding ``window_start``/``window_end``.

    ``fn`` receives a pandas frame holding one or more *complete* windows
    (all rows of each) and returns one result frame for them, so it can work
    on many windows at once (e.g. with ``groupby``); :func:`each_window`
    adapts a function of a single window.  Rows are shuffled by key and
    window and sorted within each partition; a window that continues into the
    next Arrow batch is carried over, so memory holds one batch plus one
    window and there is no per-window round trip between the JVM and Python.
    """
    group_cols = list(keys) + ["window_start", "window_end"]
    keyed = (df.withColumn("window_start", window["start"]).withColumn("window_end", window["end"])
               .repartition(*group_cols).sortWithinPartitions(*group_cols))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[group_cols].iloc[-1]
            is_last = (pdf[group_cols] == last).all(axis=1)
            carry, done = pdf[is_last], pdf[~is_last]
            if not done.empty:
                yield fn(done)
        if carry is not None and not carry.empty:
            yield fn(carry)

    return keyed.mapInPandas(run, schema)


def each_window(fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], group_cols: Sequence[str]):
    """Adapt ``fn(key + (start, end), rows)`` of one window to the frame
    function :func:`apply_per_window` expects (one Python call per window)."""
    cols = list(group_cols)

    def frame_fn(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [fn(k if isinstance(k, tuple) else (k,), g)
                 for k, g in frame.groupby(cols, sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True)

    return frame_fn
