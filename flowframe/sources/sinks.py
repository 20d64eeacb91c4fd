"""Console output, several sinks fed by one job, and handing results to a client."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row

from flowframe.streaming.runner import run_available


def console(df: DataFrame, rows: int = 20, truncate: bool = False, checkpoint: str | None = None) -> None:
    """Print a table, or each micro-batch of a stream (``rows`` per batch)."""
    if not df.isStreaming:
        df.show(rows, truncate=truncate)
        return
    writer = (df.writeStream.format("console").option("numRows", rows).option("truncate", truncate)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    writer.start().awaitTermination()


def write_routes(df: DataFrame, routes: dict[str, Column], folder: str, fmt: str = "parquet",
                 checkpoint: str | None = None) -> None:
    """Feed several sinks from one job, each with its own filter (a row may
    reach several).  The input is cached once per batch and every route is
    written to ``folder/<route>``; for streams each micro-batch is written
    under its batch id, so a replayed batch overwrites rather than
    duplicates.  Writes to different sinks are not atomic together."""

    def write_batch(batch: DataFrame, batch_id: int | None) -> None:
        batch.persist()
        try:
            for name, cond in routes.items():
                target = os.path.join(folder, name) if batch_id is None else \
                    os.path.join(folder, name, f"batch={batch_id}")
                batch.filter(cond).write.mode("overwrite").format(fmt).save(target)
        finally:
            batch.unpersist()

    if df.isStreaming:
        run_available(df, checkpoint, batch_sink=write_batch)
    else:
        write_batch(df, None)


def fetch(df: DataFrame, as_pandas: bool = False):
    """Hand a (small, already aggregated) result to the client: a pandas
    frame, or an iterator that pulls one partition at a time."""
    return df.toPandas() if as_pandas else df.toLocalIterator()


def for_each_row(df: DataFrame, fn: Callable[[Row], None]) -> None:
    """Run a side effect for every row on the executors."""
    df.foreach(fn)
