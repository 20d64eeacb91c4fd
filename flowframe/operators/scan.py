"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a key holding a third of the data becomes a third of the job in a
single task.  ``keyed_scan`` splits each key into *segments* - ranges of the
ordering such as hours or blocks of ids - and computes in two levels:

1. inside each ``(key, segment)`` group, an ordinary window over the rows;
2. per ``(key, segment)``, one summary row (totals, last rows); a window over
   these small summaries gives each segment what came before it;
3. the summaries are joined back on ``(key, segment)`` and combined.

The row-level work is partitioned by ``(key, segment)``, so a hot key spreads
over as many tasks as it has segments; only the summary table, one row per
segment, is ordered per key.  The segment expression must never decrease as
the ordering increases (ascending), e.g. ``floor(ts / 1 hour)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "__seg"
KEY = "__key"


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``kind`` is sum, count, max or min; ``inclusive``
    says whether the current row is part of its own value."""
    kind: str
    value: Column
    inclusive: bool = True


def time_segment(ts: Column, seconds: int) -> Column:
    """Segment of a timestamp: whole ``seconds``-long periods since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def number_segment(value: Column, width: int) -> Column:
    """Segment of an integer ordering value: blocks of ``width``."""
    return F.floor(value / F.lit(width)).cast("bigint")


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]


def _local_agg(kind: str, value: Column, w) -> Column:
    fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind]
    return fn(value).over(w)


def _direct_agg(kind: str, value: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](value)


def _merge_totals(kind: str, col: str) -> Column:
    fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind]
    return fn(col)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if kind == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column,
               lag_cols: Sequence[str] = (), lags: int = 1, lag_prefix: str = "prev",
               running: dict[str, Running] | None = None,
               descending: bool = False, keep_segments: bool = False,
               summed_up: bool = False) -> DataFrame:
    """Add lag columns and running aggregates per key, in ``order``.

    ``order`` must be unique within a key (add an id to break ties).  For
    ``lags == 1`` the lag of column ``c`` is named ``{lag_prefix}_{c}``; for
    more, ``{lag_prefix}{i}_{c}`` for i = 1..lags.  ``running`` maps output
    names to :class:`Running` aggregates.  ``descending`` scans in reverse,
    which turns lags into leads.  Null keys form their own group.
    ``keep_segments`` keeps the key and segment columns so that a following
    scan in the same order reuses the partitioning instead of shuffling again.
    ``summed_up`` says that no segment of a key has more than one row, as after
    grouping by both, and allows running aggregates only.  These rows are few
    enough to be ordered per key themselves, without summaries and a join; then
    they are dealt out by key and segment.
    """
    keys, order, lag_cols = list(keys), list(order), list(lag_cols)
    running = dict(running or {})
    if summed_up:
        if lag_cols or keep_segments:
            raise ValueError("rows that sum up their segments take running aggregates only")
        by_key = Window.partitionBy(*keys).orderBy(*_order(order, descending))
        totals = {name: _local_agg(r.kind, r.value, by_key.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if r.inclusive else -1)) for name, r in running.items()}
        return df.withColumns(totals).repartition(*keys, segment)
    n = lags if lag_cols else 0
    # The key travels as one struct column: struct equality treats null
    # fields as equal, so the join below is null-safe and still a plain
    # equi-join whose partitioning matches the window's.
    if KEY in df.columns and SEG in df.columns:
        # Output of an earlier scan kept with ``keep_segments``: its rows are
        # already partitioned by these very columns, so this scan adds no
        # shuffle of the rows.
        d = df
    else:
        key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
        d = df.withColumns({KEY: key, SEG: segment})
    w = Window.partitionBy(KEY, SEG).orderBy(*_order(order, descending))
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)

    local: dict[str, Column] = {}
    if n:
        payload = F.struct(*[F.col(c) for c in lag_cols])
        local["__pos"] = F.row_number().over(w)
        for i in range(1, n + 1):
            local[f"__lag{i}"] = F.lag(payload, i).over(w)
    for name, r in running.items():
        local[f"__loc_{name}"] = _local_agg(r.kind, r.value, w_incl if r.inclusive else w_excl)
    rows = d.withColumns(local)

    # One summary row per (key, segment), aggregated straight from the input
    # with map-side partial aggregation, so it shuffles only a few rows per
    # task instead of a second copy of the data.
    aggs = [_direct_agg(r.kind, r.value).alias(f"__tot_{name}") for name, r in running.items()]
    tails = None
    if n:
        ordkey = F.struct(*[F.col(c) for c in order])
        payload = F.struct(*[F.col(c) for c in lag_cols])
        if n == 1:
            pick = F.min_by if descending else F.max_by
            aggs.append(F.array(pick(payload, ordkey)).alias("__tailarr"))
        else:
            # The last n rows of each segment; Spark applies the row-number
            # limit per task before the shuffle.
            rdesc = Window.partitionBy(KEY, SEG).orderBy(*_order(order, not descending))
            last = (d.select(KEY, SEG, ordkey.alias("__o"), payload.alias("__p"),
                             F.row_number().over(rdesc).alias("__r"))
                    .filter(F.col("__r") <= n))
            srt = F.sort_array(F.collect_list(F.struct("__o", "__p")), asc=not descending)
            tails = last.groupBy(KEY, SEG).agg(F.transform(srt, lambda x: x["__p"]).alias("__tailarr"))
    summary = d.groupBy(KEY, SEG).agg(*aggs) if aggs else None
    if tails is not None:
        summary = tails if summary is None else summary.join(tails, [KEY, SEG])

    ws = Window.partitionBy(KEY).orderBy(F.col(SEG).desc() if descending else F.col(SEG).asc())
    carry_cols = []
    if n:
        carry_cols.append(F.flatten(F.collect_list("__tailarr").over(ws.rowsBetween(-n, -1)))
                          .alias("__carry"))
    for name, r in running.items():
        carry_cols.append(_merge_totals(r.kind, f"__tot_{name}")
                          .over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__car_{name}"))
    carry = summary.select(F.col(KEY).alias("__kk"), F.col(SEG).alias("__kseg"), *carry_cols)
    joined = rows.join(carry, (F.col(KEY) == F.col("__kk")) & (F.col(SEG) == F.col("__kseg")), "left")

    out: dict[str, Column] = {}
    if n:
        pos = F.col("__pos")
        for i in range(1, n + 1):
            from_carry = F.try_element_at(F.col("__carry"), (pos - F.lit(i) - F.lit(1)).cast("int"))
            val = F.when(pos > F.lit(i), F.col(f"__lag{i}")).otherwise(from_carry)
            for c in lag_cols:
                name = f"{lag_prefix}_{c}" if n == 1 else f"{lag_prefix}{i}_{c}"
                out[name] = val[c]
    for name, r in running.items():
        out[name] = _combine(r.kind, F.col(f"__loc_{name}"), F.col(f"__car_{name}"))
    result = joined.withColumns(out)
    helpers = ([] if keep_segments else [KEY, SEG]) + ["__pos", "__kk", "__kseg", "__carry"]
    helpers += [f"__lag{i}" for i in range(1, n + 1)]
    helpers += [f"__loc_{name}" for name in running] + [f"__car_{name}" for name in running]
    return result.drop(*[c for c in helpers if c in result.columns])


def keyed_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
              segment: Column, n: int = 1, prefix: str = "prev") -> DataFrame:
    """Values of the previous ``n`` rows of the same key."""
    return keyed_scan(df, keys, order, segment, lag_cols=cols, lags=n, lag_prefix=prefix)


def keyed_lead(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
               segment: Column, n: int = 1, prefix: str = "next") -> DataFrame:
    """Values of the next ``n`` rows of the same key."""
    return keyed_scan(df, keys, order, segment, lag_cols=cols, lags=n, lag_prefix=prefix,
                      descending=True)


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column,
                  **aggs: Running) -> DataFrame:
    """Running aggregates per key (see :class:`Running`)."""
    return keyed_scan(df, keys, order, segment, running=aggs)


# Rows of the hottest key per segment that adaptive segments aim for.
TARGET_SEGMENT_ROWS = 1_000_000


def adaptive_segment(df: DataFrame, keys: Sequence[str], order_value: Column,
                     target_rows: int = TARGET_SEGMENT_ROWS, min_width: int = 1) -> Column:
    """A segment column sized from the data.

    One aggregation (partial per task, one row per key, then one row in
    all) finds, among the keys with more than ``target_rows`` rows, the one
    whose rows lie closest together; the width is chosen so that its segments
    hold about ``target_rows`` rows each.  A key's rows are taken as evenly
    spread over its span.  ``order_value`` must be numeric and increase with the
    scan order (e.g. ``unix_micros(ts)`` or an id).
    """
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"), F.min(order_value).alias("lo"),
                                    F.max(order_value).alias("hi"))
    span = (F.col("hi") - F.col("lo")).cast("double")
    found = per_key.agg(F.min(F.when(F.col("n") > target_rows, span * target_rows / F.col("n"))).alias("dense"),
                        F.max(span).alias("all")).first()
    # Without a large key one segment spans every key.
    width = max(min_width, int(found["all"] or 0 if found["dense"] is None else found["dense"]) + 1)
    return F.floor(order_value / F.lit(width)).cast("bigint")
