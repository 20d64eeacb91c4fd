"""Keyed tick records (table ``ticks``): time windows, sessions and count
windows on epoch-millisecond times.

Key ``hi`` holds a large share of the rows; ordered work per key goes
through the segmented scan, with segments of tick time or tick ids sized from
the data.
"""

from __future__ import annotations

import logging
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, adaptive_segment, keyed_running, number_segment
from flowframe.operators.windows import (drop_late, dynamic_sessions, gap_sessions, materialise_flags,
                                         sliding_starts_ms, tumbling_start_ms)
from flowframe.session import scratch_dir
from flowframe.tables import read_table

ID_BLOCK = 65_536
log = logging.getLogger(__name__)


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks")


def tick_tumbling_count(spark: SparkSession, tables_dir: str, size_ms: int = 5) -> DataFrame:
    """Tick counts per key in 5 ms windows under a no-disorder watermark: a
    row is dropped when its window ended at or before the largest time of the
    rows that arrived (tick id order) before it.  The number of dropped rows
    is reported in the log."""
    t = _ticks(spark, tables_dir)
    start = tumbling_start_ms(F.col("t"), size_ms)
    rows = t.select("tick_id", "key", "t", start.alias("window_start_ms"))
    flagged = drop_late(rows, "tick_id", F.col("t"), F.col("window_start_ms") + size_ms, 0,
                        number_segment(F.col("tick_id"), ID_BLOCK))
    flagged, dropped = materialise_flags(spark, flagged,
                                         os.path.join(scratch_dir(spark, "tick-late"), "flagged"))
    log.warning("tick_tumbling_count dropped %d late rows", dropped)
    return (flagged.filter(~F.col("late")).groupBy("key", "window_start_ms")
                   .agg(F.count("*").alias("ticks"))
                   .select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                           "ticks"))


TICK_TUMBLING_COUNT_SQL = """
WITH a AS (SELECT key, t - (t % 5) AS ws, max(t) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING) AS seen FROM ticks)
SELECT key, ws AS window_start_ms, ws + 5 AS window_end_ms, count(*)::BIGINT AS ticks FROM a
WHERE seen IS NULL OR ws + 5 > seen GROUP BY ALL
"""


def tick_sliding_count(spark: SparkSession, tables_dir: str, size_ms: int = 5000,
                       slide_ms: int = 2000) -> DataFrame:
    """Tick counts per key in 5 s windows sliding every 2 s."""
    t = _ticks(spark, tables_dir)
    return (t.select("key", F.explode(sliding_starts_ms(F.col("t"), size_ms, slide_ms)).alias("window_start_ms"))
             .groupBy("key", "window_start_ms").agg(F.count("*").alias("ticks"))
             .select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "ticks"))


TICK_SLIDING_COUNT_SQL = """
WITH s AS (SELECT key, t, unnest(generate_series(t - (t % 2000) - 4000, t - (t % 2000), 2000)) AS st FROM ticks)
SELECT key, st AS window_start_ms, st + 5000 AS window_end_ms, count(*)::BIGINT AS ticks
FROM s WHERE t < st + 5000 GROUP BY ALL
"""


def tick_session_count(spark: SparkSession, tables_dir: str, gap_ms: int = 5) -> DataFrame:
    """Tick counts per key in sessions closed by a 5 ms gap."""
    t = _ticks(spark, tables_dir)
    lab = gap_sessions(t, ["key"], "t", "tick_id", gap_ms, adaptive_segment(t, ["key"], F.col("t")))
    return (lab.groupBy("key", F.col("session_start").alias("session_start_ms"))
               .agg((F.max("t") + gap_ms).alias("session_end_ms"), F.count("*").alias("ticks")))


TICK_SESSION_COUNT_SQL = """
WITH o AS (SELECT *, lag(t) OVER (PARTITION BY key ORDER BY t, tick_id) AS prev FROM ticks),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 5 THEN 1 ELSE 0 END)
        OVER (PARTITION BY key ORDER BY t, tick_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT key, min(t) AS session_start_ms, max(t) + 5 AS session_end_ms, count(*)::BIGINT AS ticks
FROM f GROUP BY key, sid
"""


def tick_dynamic_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per key where every tick covers ``[t, t + gap_ms)``."""
    t = _ticks(spark, tables_dir)
    lab = dynamic_sessions(t, ["key"], "t", "tick_id", F.col("gap_ms").cast("bigint"),
                           adaptive_segment(t, ["key"], F.col("t")))
    return (lab.groupBy("key", F.col("session_start").alias("session_start_ms"))
               .agg(F.max(F.col("t") + F.col("gap_ms")).alias("session_end_ms"), F.count("*").alias("ticks"),
                    F.sum("v").alias("v_sum")))


TICK_DYNAMIC_SESSION_SQL = """
WITH o AS (SELECT *, max(t + gap_ms) OVER (PARTITION BY key ORDER BY t, tick_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM ticks),
f AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR t > prev_end THEN 1 ELSE 0 END)
        OVER (PARTITION BY key ORDER BY t, tick_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT key, min(t) AS session_start_ms, max(t + gap_ms) AS session_end_ms, count(*)::BIGINT AS ticks,
       sum(v)::BIGINT AS v_sum
FROM f GROUP BY key, sid
"""


def count_windows(ticks: DataFrame, n: int = 2) -> DataFrame:
    """Sum of ``v`` over every ``n`` consecutive ticks of a key (tick id
    order); an unfilled last window is not emitted."""
    ranked = keyed_running(ticks, ["key"], ["tick_id"], adaptive_segment(ticks, ["key"], F.col("tick_id")),
                           k=Running("count", F.lit(1)))
    return (ranked.groupBy("key", F.floor((F.col("k") - 1) / n).cast("bigint").alias("window_no"))
                  .agg(F.count("*").alias("rows"), F.min("tick_id").alias("first_tick_id"),
                       F.sum("v").alias("v_sum"))
                  .filter(F.col("rows") == n).drop("rows"))


def tick_count_window(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Sum of v over every two consecutive ticks of a key."""
    return count_windows(_ticks(spark, tables_dir), n)


TICK_COUNT_WINDOW_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY tick_id) AS k FROM ticks)
SELECT key, ((k - 1) // 2)::BIGINT AS window_no, min(tick_id) AS first_tick_id, sum(v)::BIGINT AS v_sum
FROM r GROUP BY ALL HAVING count(*) = 2
"""


def _window_stats(rows: pd.DataFrame) -> pd.DataFrame:
    """Tick count, sum of v (null when all null) and first tick id of every
    window in ``rows``, computed for all of them at once."""
    g = rows.groupby(["key", "window_start", "window_end"], sort=False, dropna=False)
    out = g.agg(ticks=("tick_id", "size"), v_sum=("v", lambda v: v.sum(min_count=1)),
                first_tick_id=("tick_id", "min")).reset_index()
    out["v_sum"] = out["v_sum"].astype("Int64")
    return out[["key", "window_start", "window_end", "ticks", "v_sum", "first_tick_id"]]


def tick_window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function over each key's 5-second event-time windows and all their
    rows: tick count, sum of v and first tick id per window."""
    t = _ticks(spark, tables_dir).withColumn("ts", F.timestamp_millis("t"))
    from flowframe.operators import udfs
    return udfs.apply_per_window(t.select("key", "ts", "v", "tick_id"), ["key"], F.window("ts", "5 seconds"),
                                 _window_stats, "key string, window_start timestamp, window_end timestamp, "
                                                "ticks bigint, v_sum bigint, first_tick_id bigint")


TICK_WINDOW_APPLY_SQL = """
SELECT key, make_timestamp((t - t % 5000) * 1000) AS window_start, make_timestamp((t - t % 5000 + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS ticks, sum(v)::BIGINT AS v_sum, min(tick_id) AS first_tick_id
FROM ticks GROUP BY ALL
"""
