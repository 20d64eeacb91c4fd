"""User-defined aggregates in accumulator style, vectorised with pandas.

An :class:`Accumulator` says how to build partial states from a batch of
rows, how to merge partial states, and how to read final values - each step
working on whole pandas frames grouped by key, so one Python call serves
thousands of groups; ``merge`` keeps the order in which keys first appear.  :func:`aggregate` runs it in two phases like Spark's
built-in aggregates: partial states per Arrow batch, a shuffle of those small
states by key, then a merge of the sorted states, a batch at a time.
A hot key therefore ships one small state per input batch, never its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


class Accumulator:
    """Subclass and define the schemas and the three vectorised steps."""

    state_schema: str = ""   # DDL of the state columns
    result_schema: str = ""  # DDL of the result columns

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """Keys plus state columns, one row per key present in ``rows``."""
        raise NotImplementedError

    def retract(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """The states that, merged with others, take back the rows they came from.

        Only for states that add up; for others see ``operators.retract.contents``."""
        raise NotImplementedError(f"{type(self).__name__} can't take rows back")

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """Keys plus merged state columns, one row per key."""
        raise NotImplementedError

    def result(self, merged: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """Keys plus result columns."""
        raise NotImplementedError


def _negative(states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return states.assign(**{c: -states[c] for c in states.columns if c not in keys})


def _group(df: pd.DataFrame, keys: list[str]):
    return df.groupby(keys, dropna=False, sort=False)


class CountSum(Accumulator):
    """Row count and sum of an integer column (null when all values are null)."""

    def __init__(self, column: str, count_name: str = "cnt", sum_name: str = "total"):
        self.column, self.count_name, self.sum_name = column, count_name, sum_name
        self.state_schema = "n bigint, s bigint, has bigint"
        self.result_schema = f"{count_name} bigint, {sum_name} bigint"

    def partial(self, rows, keys):
        v = rows[self.column].astype("Int64")
        frame = rows[keys].assign(__v=v, __has=v.notna().astype("int64"))
        g = _group(frame, keys)
        return g.agg(n=("__v", "size"), s=("__v", "sum"), has=("__has", "sum")).reset_index()

    def retract(self, states, keys):
        return _negative(states, keys)

    def merge(self, states, keys):
        return _group(states, keys)[["n", "s", "has"]].sum().reset_index()

    def result(self, merged, keys):
        out = merged[keys].copy()
        out[self.count_name] = merged["n"]
        out[self.sum_name] = merged["s"].astype("Int64").where(merged["has"] > 0, pd.NA)
        return out


class Mean(Accumulator):
    """Mean of the non-null values of a column."""

    def __init__(self, column: str, name: str = "mean"):
        self.column, self.name = column, name
        self.state_schema = "s double, n bigint"
        self.result_schema = f"{name} double"

    def partial(self, rows, keys):
        frame = rows[keys].assign(__v=rows[self.column].astype("float64"))
        frame = frame[frame["__v"].notna()]
        return _group(frame, keys).agg(s=("__v", "sum"), n=("__v", "size")).reset_index()

    def retract(self, states, keys):
        return _negative(states, keys)

    def merge(self, states, keys):
        return _group(states, keys)[["s", "n"]].sum().reset_index()

    def result(self, merged, keys):
        out = merged[keys].copy()
        out[self.name] = (merged["s"] / merged["n"]).where(merged["n"] > 0)
        return out


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"`{k}` {types[k]}" for k in keys)


# Integers stay integers beside nulls, where pandas would turn them into floats.
_INTEGERS = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}


def _frame(batch: pa.RecordBatch) -> pd.DataFrame:
    return pa.Table.from_batches([batch]).to_pandas(types_mapper=_INTEGERS.get)


def _batch(frame: pd.DataFrame, columns: list[str], like: pa.Schema) -> pa.RecordBatch:
    """The columns as Arrow; those that ``like`` has keep its types."""
    return pa.record_batch([pa.array(frame[c], like.field(c).type if c in like.names else None, from_pandas=True)
                            for c in columns], columns)


def aggregate(df: DataFrame, keys: Sequence[str], acc: Accumulator, change: str | None = None) -> DataFrame:
    """Apply ``acc`` per key in two phases; returns ``keys + result columns``.

    In a table that changes, the column ``change`` is negative for rows that are taken
    back; a key whose rows all went keeps a row of an empty aggregate."""
    keys = list(keys)
    key_ddl = _key_schema(df, keys)
    state_cols = [c.strip().split()[0] for c in acc.state_schema.split(",")]
    result_cols = [c.strip().split()[0] for c in acc.result_schema.split(",")]

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _frame(batch)
            gone = rows[change] < 0 if change else pd.Series(False, rows.index)
            for part, taken_back in ((rows[~gone], False), (rows[gone], True)):
                if len(part):
                    states = acc.partial(part, keys)
                    yield _batch(acc.retract(states, keys) if taken_back else states, keys + state_cols, batch.select(keys).schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # States come sorted by key; only the last key of a batch can go on in the next.
        waiting, like = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            like = batch.select(keys).schema
            states = _frame(batch)
            merged = acc.merge(states if waiting is None else pd.concat([waiting, states], ignore_index=True), keys)
            waiting = merged.iloc[-1:]
            if len(merged) > 1:
                yield _batch(acc.result(merged.iloc[:-1], keys), keys + result_cols, like)
        if waiting is not None:
            yield _batch(acc.result(waiting, keys), keys + result_cols, like)

    cols = keys + [c for c in df.columns if c not in keys]
    states = df.select(*cols).mapInArrow(partials, f"{key_ddl}, {acc.state_schema}")
    return (states.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(final, f"{key_ddl}, {acc.result_schema}"))
