"""Event-time windows: tumbling, sliding, sessions and late-row dropping.

Tumbling and sliding windows are plain grouped aggregations (partial
aggregation before the shuffle).  Sessions and late-row detection need the
order of rows within a key, which is computed with the segmented
:func:`flowframe.operators.scan.keyed_scan` so that a hot key stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, keyed_scan


def window_bounds(ts: Column, size: str, slide: str | None = None) -> Column:
    """Spark's epoch-aligned ``[start, end)`` window struct for a timestamp."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def tumbling_start_ms(t: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of an epoch-ms value."""
    return t - F.pmod(t, F.lit(size_ms))


def sliding_starts_ms(t: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``t``: starts are
    multiples of ``slide_ms`` with ``start <= t < start + size_ms``."""
    last = t - F.pmod(t, F.lit(slide_ms))
    k = -(-size_ms // slide_ms)  # windows a row can belong to, at most
    cands = F.sequence(last - F.lit((k - 1) * slide_ms), last, F.lit(slide_ms))
    return F.filter(cands, lambda s: t < s + F.lit(size_ms))


def gap_sessions(df: DataFrame, keys: Sequence[str], t: str, tiebreak: str, gap: Column | int,
                 segment: Column, start_col: str = "session_start") -> DataFrame:
    """Label each row with the start of its session.

    Rows of a key sorted by ``t`` (ties by ``tiebreak``) start a new session
    when ``t`` exceeds the previous row's ``t`` by more than ``gap``; rows
    exactly one gap apart stay together.  ``t`` may be a timestamp (gap in
    microseconds) or an integer (gap in its unit).
    """
    gap_c = gap if isinstance(gap, Column) else F.lit(gap)
    return dynamic_sessions(df, keys, t, tiebreak, gap_c, segment, start_col)


def _as_number(c: Column, is_ts: bool) -> Column:
    return F.unix_micros(c) if is_ts else c


def dynamic_sessions(df: DataFrame, keys: Sequence[str], t: str, tiebreak: str, gap: Column,
                     segment: Column, start_col: str = "session_start") -> DataFrame:
    """Sessions where every row covers ``[t, t + gap)`` with its own gap.

    Covers that overlap or touch belong to one session, transitively.  A row
    starts a session when its ``t`` lies beyond the largest cover end of all
    earlier rows of its key, so two ordered running maxima are enough.
    """
    is_ts = dict(df.dtypes)[t].startswith("timestamp")
    tn = _as_number(F.col(t), is_ts)
    end = tn + gap
    marked = keyed_scan(df, keys, [t, tiebreak], segment,
                        running={"__prev_end": Running("max", end, inclusive=False)}, keep_segments=True)
    flagged = marked.withColumn("__new", F.col("__prev_end").isNull() | (tn > F.col("__prev_end")))
    # The second scan reuses the first one's key and segment columns, so the
    # rows are shuffled once for both.
    starts = keyed_scan(flagged, keys, [t, tiebreak], segment,
                        running={"__start": Running("max", F.when(F.col("__new"), tn))})
    start = F.timestamp_micros(F.col("__start")) if is_ts else F.col("__start")
    return starts.withColumn(start_col, start).drop("__prev_end", "__new", "__start")


def drop_late(df: DataFrame, arrival: str, event_time: Column, window_end: Column,
              delay: Column | int, segment: Column, flag_col: str = "late") -> DataFrame:
    """Flag rows whose window had closed when they arrived.

    With rows taken in ``arrival`` order, the watermark seen by a row is the
    largest event time among rows that arrived before it, minus ``delay``; a
    row is late when its window ends at or before that watermark.  The
    running maximum is global, so it is computed in segments of the arrival
    order.
    """
    delay_c = delay if isinstance(delay, Column) else F.lit(delay)
    seen = keyed_scan(df, [], [arrival], segment,
                      running={"__seen": Running("max", event_time, inclusive=False)})
    late = F.coalesce(window_end <= F.col("__seen") - delay_c, F.lit(False))
    return seen.withColumn(flag_col, late).drop("__seen")


def materialise_flags(spark, flagged: DataFrame, folder: str, flag_col: str = "late") -> tuple[DataFrame, int]:
    """Write rows flagged late to ``folder`` (a shared scratch folder) and
    read them back, so the flagged count and the aggregate over kept rows
    share one computation; returns the table and the number flagged."""
    flagged.write.mode("overwrite").parquet(folder)
    table = spark.read.parquet(folder)
    return table, table.filter(F.col(flag_col)).count()
