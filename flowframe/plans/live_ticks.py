"""Windows over the live tick stream (table ``ticks``), read in the order of ``tick_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.retract import contents, corrections
from flowframe.operators.scan import Running, adaptive_segment, keyed_running
from flowframe.operators.windows import dynamic_sessions
from flowframe.plans.ticks import TICK_COUNT_WINDOW_SQL, TICK_DYNAMIC_SESSION_SQL
from flowframe.session import scratch_dir, written
from flowframe.streaming.batches import run_steps
from flowframe.tables import read_table_stream

TICK = "tick_id long, key string, t long, v int, gap_ms int"
WINDOW = "key string, window_no long, first_tick_id long, v_sum long"
SESSION = "key string, session_start_ms long, session_end_ms long, ticks long, v_sum long"


def fill_windows(n: int = 2):
    """A step for :func:`run_steps`: every ``n`` ticks of a key make a window, which comes out when it is full.

    At most ``n - 1`` ticks of a key wait, with the number of windows that it has had."""
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        ticks = rows.select("tick_id", "key", "v").unionByName(state["waiting"])
        ranked = written(keyed_running(ticks, ["key"], ["tick_id"], adaptive_segment(ticks, ["key"], F.col("tick_id")), k=Running("count", F.lit(1))), "ranked")
        window = F.floor((F.col("k") - 1) / n).cast("long")
        full = (ranked.groupBy("key", window.alias("window_no")).agg(F.count("*").alias("ticks"), F.min("tick_id").alias("first_tick_id"), F.sum("v").alias("v_sum"))
                .where(F.col("ticks") == n))
        had = state["had"].withColumnRenamed("key", "had_key")
        out = full.join(had, F.col("key").eqNullSafe(F.col("had_key")), "left").withColumn("window_no", F.col("window_no") + F.coalesce("windows", F.lit(0)))
        filled = ranked.groupBy(F.col("key").alias("full_key")).agg(F.floor(F.count("*") / n).cast("long").alias("filled"))
        waiting = ranked.join(filled, F.col("key").eqNullSafe(F.col("full_key")) & (window == F.col("filled")), "left_semi")
        counts = filled.toDF("key", "windows").unionByName(state["had"]).groupBy("key").agg(F.sum("windows").alias("windows"))
        return out.select("key", "window_no", "first_tick_id", "v_sum"), {"waiting": waiting, "had": counts}
    return step


def live_count_windows(ticks: DataFrame, folder: str, n: int = 2) -> DataFrame:
    """The full count windows of a stream of ticks."""
    return run_steps(ticks, fill_windows(n), folder, WINDOW, {"waiting": "tick_id long, key string, v int", "had": "key string, windows long"})


def merge_sessions(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """A step for :func:`run_steps`: each tick keeps its key's session open for its own gap.

    The output is a log of corrections, since a late tick can extend a session or join two."""
    new = rows.select("key", F.col("t").alias("session_start_ms"), (F.col("t") + F.col("gap_ms")).alias("session_end_ms"),
                      F.lit(1).cast("long").alias("ticks"), F.col("v").cast("long").alias("v_sum"))
    sessions = new.unionByName(state["sessions"])
    joined = dynamic_sessions(sessions, ["key"], "session_start_ms", "session_end_ms", F.col("session_end_ms") - F.col("session_start_ms"),
                              adaptive_segment(sessions, ["key"], F.col("session_start_ms")), "first")
    after = written(joined.groupBy("key", F.col("first").alias("session_start_ms"))
                    .agg(F.max("session_end_ms").alias("session_end_ms"), F.sum("ticks").alias("ticks"), F.sum("v_sum").alias("v_sum")), "sessions")
    return corrections(state["sessions"], after), {"sessions": after}


def live_sessions(ticks: DataFrame, folder: str) -> DataFrame:
    """The sessions of a stream of ticks that stand after all corrections."""
    return contents(run_steps(ticks, merge_sessions, folder, f"{SESSION}, change long", {"sessions": SESSION})).drop("copies")


def tick_count_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of v over every two consecutive ticks of a key, each window once it is full."""
    return live_count_windows(read_table_stream(spark, tables_dir, "ticks"), scratch_dir(spark, "count-windows"))


def tick_dynamic_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of live ticks that each set their own gap, corrected by late ones."""
    return live_sessions(read_table_stream(spark, tables_dir, "ticks"), scratch_dir(spark, "tick-sessions"))


TICK_COUNT_WINDOW_STREAM_SQL = TICK_COUNT_WINDOW_SQL
TICK_DYNAMIC_SESSION_STREAM_SQL = TICK_DYNAMIC_SESSION_SQL
