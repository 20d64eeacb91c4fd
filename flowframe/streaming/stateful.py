"""Keyed stateful processors for streams (``transformWithStateInPandas``).

Each processor gathers the rows a micro-batch brings for one key, orders them,
and works on them with vectorised pandas operations; what must survive
between batches sits in keyed state, checkpointed with the query.  A hot key's
rows of one micro-batch meet in one task, so batch sizes should be bounded
with the source's ``maxFilesPerTrigger`` / ``maxBytesPerTrigger``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


class OrderedProcessor(StatefulProcessor):
    """Base for keyed processors that need a key's rows in order: the rows a
    micro-batch brings for a key are gathered, sorted by ``order_col`` and
    passed to :meth:`process` as one pandas frame."""

    order_col: str = ""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order_col, kind="stable")
        yield from self.process(key, pdf, timerValues)

    def process(self, key, rows: pd.DataFrame, timerValues) -> Iterator[pd.DataFrame]:
        raise NotImplementedError


class RunningTotal(OrderedProcessor):
    """Running total of ``value_col`` per key, emitted after every row in
    ``order_col`` order, continuing across micro-batches.

    With ``ttl_ms`` the total is kept only that long after its last update,
    measured in processing time: a key idle for longer starts again from
    nothing.  The total stays null until the key's first non-null value.
    """

    def __init__(self, key_col: str, order_col: str, value_col: str, out_col: str = "running_total",
                 ttl_ms: int | None = None):
        self.key_col, self.order_col, self.value_col = key_col, order_col, value_col
        self.out_col, self.ttl_ms = out_col, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("total", DoubleType()), StructField("rows", LongType())])
        self.state = handle.getValueState("running", schema, self.ttl_ms)

    def process(self, key, pdf: pd.DataFrame, timerValues) -> Iterator[pd.DataFrame]:
        prev = self.state.get() if self.state.exists() else None
        start = prev[0] if prev is not None else None
        v = pdf[self.value_col].astype("float64")
        seen = v.notna().cumsum() + (0 if start is None else 1)
        running = v.fillna(0.0).cumsum() + (0.0 if start is None else start)
        running = running.where(seen > 0)
        last = running.iloc[-1]
        self.state.update((None if pd.isna(last) else float(last), (prev[1] if prev else 0) + len(pdf)))
        yield pd.DataFrame({self.order_col: pdf[self.order_col].values,
                            self.key_col: [key[0]] * len(pdf),
                            self.out_col: running.values})

    def close(self) -> None:
        pass
