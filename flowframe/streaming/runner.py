"""Running Structured Streaming queries over the data that is available.

Jobs in this package are written once for DataFrames that may be streams.
``run_available`` starts a stream with the ``availableNow`` trigger, so it
consumes everything present (in as many micro-batches as the source limits
allow), commits offsets and state to its checkpoint, and stops.  Starting it
again with the same checkpoint resumes after the last committed batch: no
record is processed twice by an idempotent sink and none is lost.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame


class StreamTimeout(RuntimeError):
    pass


def run_available(stream: DataFrame, checkpoint: str, *, path: str | None = None,
                  fmt: str = "parquet", output_mode: str = "append",
                  batch_sink: Callable[[DataFrame, int], None] | None = None,
                  query_name: str | None = None, timeout_s: float | None = None,
                  options: dict[str, str] | None = None) -> list[dict]:
    """Process all available input, then stop; returns the progress reports.

    Output goes to a file sink at ``path`` (exactly once through the sink's
    own commit log) or to ``batch_sink(batch_df, batch_id)`` for several or
    custom sinks (at least once; the sink should be idempotent per batch id).
    The run takes as long as its input needs, unless ``timeout_s`` is given.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if options:
        writer = writer.options(**options)
    if batch_sink is not None:
        writer = writer.foreachBatch(batch_sink)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise StreamTimeout(f"stream did not finish within {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return [json.loads(p.json) if hasattr(p, "json") else dict(p) for p in query.recentProgress]


def rows_dropped_by_watermark(progress: list[dict]) -> int:
    """Input rows that stateful operators dropped as too late."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def run_until_idle(stream: DataFrame, checkpoint: str, *, path: str | None = None, fmt: str = "parquet",
                   output_mode: str = "append",
                   batch_sink: Callable[[DataFrame, int], None] | None = None,
                   timeout_s: float | None = None) -> list[dict]:
    """Process everything available, then stop, for stateful queries whose
    state has a time-to-live.

    Such queries normally keep scheduling batches without data to expire
    state, so they never end under ``availableNow``.  Batches without data are
    switched off for this query only (the setting is recorded in the query's
    checkpoint when it starts); expired state is still never returned, it is
    only removed later.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark = stream.sparkSession
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return run_available(stream, checkpoint, path=path, fmt=fmt, output_mode=output_mode,
                             batch_sink=batch_sink, timeout_s=timeout_s)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def use_rocksdb_state(spark) -> None:
    """Keyed state of the stateful processors lives in RocksDB (required by
    state time-to-live and timers); set only when no provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    rocks = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, rocks)
