"""The segmented keyed scan equals plain window functions, whatever the
segment width, with null keys, a hot key and null values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, keyed_lead, keyed_scan, number_segment

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-5, 9))),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 9))
def test_scan_equals_windows(spark, rows, width):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k string, id long, v int")
    out = keyed_scan(df, ["k"], ["id"], number_segment(F.col("id"), width), lag_cols=["v"], lags=2,
                     running={"s": Running("sum", F.col("v")), "c": Running("count", F.col("v"), False),
                              "m": Running("max", F.col("v")), "lo": Running("min", F.col("v"))})
    w = Window.partitionBy("k").orderBy("id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("id", F.lag("v", 1).over(w).alias("prev1_v"), F.lag("v", 2).over(w).alias("prev2_v"),
                    F.sum("v").over(upto).alias("s"),
                    F.count("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("c"),
                    F.max("v").over(upto).alias("m"), F.min("v").over(upto).alias("lo"))
    cols = ["id", "prev1_v", "prev2_v", "s", "c", "m", "lo"]
    assert sorted(out.select(cols).collect()) == sorted(ref.select(cols).collect())
    lead = keyed_lead(df, ["k"], ["id"], ["v"], number_segment(F.col("id"), width))
    ref_lead = df.select("id", F.lead("v").over(w).alias("next_v"))
    assert sorted(lead.select("id", "next_v").collect()) == sorted(ref_lead.collect())


def test_scan_of_summed_up_segments_equals_windows(spark):
    rows = [(k, i, None if i == 4 else i * i) for k in ("a", "b", None) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, block long, n long")
    running = {"upto": Running("sum", F.col("n")), "before": Running("sum", F.col("n"), False),
               "top": Running("max", F.col("n")), "c": Running("count", F.col("n"), False)}
    for descending in (False, True):
        plain = keyed_scan(df, ["k"], ["block"], F.col("block"), running=running, descending=descending)
        out = keyed_scan(df, ["k"], ["block"], F.col("block"), running=running, descending=descending, summed_up=True)
        assert out.columns == ["k", "block", "n", *running]
        assert out.exceptAll(plain.select(out.columns)).isEmpty() and out.count() == len(rows)
        assert "Join" not in out._jdf.queryExecution().executedPlan().toString()


def test_global_scan_without_keys(spark):
    df = spark.createDataFrame([(i, (i * 7) % 11) for i in range(50)], "id long, v long")
    out = keyed_scan(df, [], ["id"], number_segment(F.col("id"), 6),
                     running={"seen": Running("max", F.col("v"), inclusive=False)})
    got = {r.id: r.seen for r in out.collect()}
    vals = [(i * 7) % 11 for i in range(50)]
    assert got == {i: (max(vals[:i]) if i else None) for i in range(50)}


def test_adaptive_segments_split_the_hot_key(spark):
    from flowframe.operators.scan import adaptive_segment
    rows = [("hot" if i % 4 else f"k{i % 3}", i, i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, id long, v long")
    seg = adaptive_segment(df, ["k"], F.col("id"), target_rows=20)
    segments = df.filter(F.col("k") == "hot").select(seg.alias("s")).distinct().count()
    assert segments >= 10
    out = keyed_scan(df, ["k"], ["id"], seg, running={"s": Running("sum", F.col("v"))})
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("id", F.sum("v").over(w).alias("s"))
    assert sorted(out.select("id", "s").collect()) == sorted(ref.collect())


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 60), st.integers(0, 9)),
                     min_size=1, max_size=40),
       width=st.integers(1, 15))
def test_dynamic_sessions_equal_python(spark, rows, width):
    from flowframe.operators.windows import dynamic_sessions
    df = spark.createDataFrame([(k, i, t, g) for i, (k, t, g) in enumerate(rows)],
                               "k string, id long, t long, gap long")
    got = {r.id: r.session_start for r in dynamic_sessions(df, ["k"], "t", "id", F.col("gap"),
                                                           F.floor(F.col("t") / width)).collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        ordered = sorted((t, i, g) for i, (k, t, g) in enumerate(rows) if k == key)
        end, start = None, None
        for t, i, g in ordered:
            if end is None or t > end:
                start = t
            end = t + g if end is None else max(end, t + g)
            expected[i] = start
    assert got == expected
