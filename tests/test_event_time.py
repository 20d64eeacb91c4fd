"""Windows, sessions, timers and running totals on small made-up inputs with
known answers (times are small epoch offsets; shops are A and B)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowframe.plans import purchases, ticks
from tests.helpers import tables

UTC = dt.timezone.utc
# Made-up purchases in arrival order: (epoch second, shop, price).
ARRIVALS = [(2, "A", 5.0), (6, "B", 7.5), (4, "A", 2.5), (11, "A", 4.0), (6, "A", 1.0), (13, "B", 2.0), (7, "B", 4.0)]
SESSION_INPUT = [(2, "A", 5.0), (6, "B", 7.5), (12, "A", 4.0), (4, "A", 2.5), (9, "B", 3.0)]


def purchase_tables(spark, rows):
    data = [(i + 1, dt.datetime.fromtimestamp(s, UTC), n, float(p)) for i, (s, n, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "purchase_id long, ts timestamp, name string, price float")
    return tables(spark, purchases=df)


def by_start(df, start="window_start", value="total"):
    return {(r["name"], int(r[start].replace(tzinfo=UTC).timestamp())): round(r[value], 4) for r in df.collect()}


def test_tumbling_sums(spark):
    got = by_start(purchases.purchase_tumbling_sum(spark, purchase_tables(spark, ARRIVALS)))
    assert got == {("A", 0): 7.5, ("A", 5): 1.0, ("A", 10): 4.0, ("B", 5): 11.5, ("B", 10): 2.0}


def test_sliding_sums(spark):
    got = by_start(purchases.purchase_sliding_sum(spark, purchase_tables(spark, ARRIVALS)))
    assert got == {("A", -2): 5.0, ("A", 0): 7.5, ("A", 2): 8.5, ("A", 4): 3.5, ("A", 6): 1.0, ("A", 8): 4.0,
                   ("A", 10): 4.0, ("B", 2): 7.5, ("B", 4): 11.5, ("B", 6): 11.5, ("B", 10): 2.0, ("B", 12): 2.0}


def test_session_sums_merge_rows_one_gap_apart(spark):
    got = purchases.purchase_session_sum(spark, purchase_tables(spark, SESSION_INPUT)).collect()
    sessions = {(r["name"], int(r.session_start.replace(tzinfo=UTC).timestamp()),
                 int(r.session_end.replace(tzinfo=UTC).timestamp())): round(r.total, 4) for r in got}
    assert sessions == {("A", 2, 9): 7.5, ("A", 12, 17): 4.0, ("B", 6, 14): 10.5}


def test_recent_max_in_event_time_order(spark):
    got = purchases.purchase_recent_max(spark, purchase_tables(spark, ARRIVALS)).orderBy("name", "ts").collect()
    assert [round(r.max_price, 1) for r in got] == [5.0, 5.0, 5.0, 4.0, 7.5, 7.5, 7.5]


def test_vectorised_window_mean(spark):
    got = by_start(purchases.purchase_window_mean(spark, purchase_tables(spark, ARRIVALS)), value="mean_price")
    assert got == {("A", 0): 3.75, ("A", 5): 1.0, ("A", 10): 4.0, ("B", 5): 5.75, ("B", 10): 2.0}


def test_running_total_in_arrival_order(spark):
    got = purchases.purchase_running_total(spark, purchase_tables(spark, ARRIVALS)).orderBy("purchase_id").collect()
    assert [round(r.running_total, 1) for r in got] == [5.0, 7.5, 7.5, 11.5, 12.5, 9.5, 13.5]


def test_timers_emit_final_totals(spark):
    got = purchases.purchase_event_timer(spark, purchase_tables(spark, ARRIVALS)).collect()
    fired = {(r["name"], int(r.fire_time.replace(tzinfo=UTC).timestamp())): round(r.total, 1) for r in got}
    assert fired == {("A", 4): 12.5, ("A", 6): 12.5, ("A", 8): 12.5, ("A", 13): 12.5,
                     ("B", 8): 13.5, ("B", 9): 13.5, ("B", 15): 13.5}


def test_late_rows_are_dropped(spark):
    # Made-up arrivals: the row at second 1 arrives after second 9 was seen;
    # its window [0, 5) ended at or before 9 - 3, so it is late.
    rows = [(2, "A", 1.0), (9, "A", 2.0), (1, "A", 4.0), (7, "A", 8.0)]
    got = by_start(purchases.purchase_late_drop_tumbling(spark, purchase_tables(spark, rows)))
    assert got == {("A", 0): 1.0, ("A", 5): 10.0}


def tick_tables(spark, times, gaps=None, keys=None, values=None):
    rows = [(i + 1, (keys or ["k"] * len(times))[i], t, (values or [1] * len(times))[i],
             (gaps or [5] * len(times))[i]) for i, t in enumerate(times)]
    return tables(spark, ticks=spark.createDataFrame(rows, "tick_id long, key string, t long, v int, gap_ms int"))


def test_tick_windows_and_sessions(spark):
    t1 = tick_tables(spark, [2, 3, 6, 7, 11, 12, 13])
    tum = {r.window_start_ms: r.ticks for r in ticks.tick_tumbling_count(spark, t1).collect()}
    assert tum == {0: 2, 5: 2, 10: 3}
    sl = {r.window_start_ms: r.ticks for r in ticks.tick_sliding_count(spark, t1).collect()}
    assert sl == {-4000: 7, -2000: 7, 0: 7}
    times = [1, 4, 8, 20, 22]
    ses = {(r.session_start_ms, r.session_end_ms): r.ticks
           for r in ticks.tick_session_count(spark, tick_tables(spark, times)).collect()}
    assert ses == {(1, 13): 3, (20, 27): 2}
    dyn = ticks.tick_dynamic_session(spark, tick_tables(spark, times, gaps=[10, 2, 1, 3, 6])).collect()
    assert [(r.session_start_ms, r.session_end_ms, r.ticks) for r in sorted(dyn, key=lambda r: r.session_start_ms)] == [
        (1, 11, 3), (20, 28, 2)]


def test_count_window_drops_unfilled(spark):
    t = tick_tables(spark, [10, 20, 30, 40, 50], keys=["A", "B", "A", "B", "A"], values=[5, 4, 1, 4, 2])
    got = sorted((r.key, r.window_no, r.v_sum) for r in ticks.tick_count_window(spark, t).collect())
    assert got == [("A", 0, 6), ("B", 0, 8)]
