"""Watchlist alerts and product pairs on small made-up rows."""

from __future__ import annotations

import datetime as dt

from flowframe.plans import feeds


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{text}+00:00")


def test_watchlist_of_the_callers_own(spark, tmp_path):
    # Made-up messages: a replay, a card not on the list, times before, at and after the entry's, and a broken line.
    line = lambda card, time: f"{card},N,1,5,in,2026-03-02 {time}"
    sent = [(0, line("a", "10:00:00")), (1, line("a", "10:00:01")), (1, line("a", "10:00:01")), (2, line("b", "12:00:00")),
            (3, line("a", "09:00:00")), (4, "a,N"), (5, line("a ", "12:00:00")), (6, line("a", "11:00:00"))]
    messages = spark.createDataFrame([("transactions", 0, offset, _time("2026-03-02 13:00:00"), None, bytearray(value.encode()))
                                      for offset, value in sent],
                                     "topic string, partition int, offset bigint, ts timestamp, key binary, value binary")
    messages.repartition(3).write.parquet(str(tmp_path / "feed_messages.parquet"))
    own = spark.createDataFrame([("a", _time("2026-03-02 10:00:00"), 2), ("a", _time("2026-03-02 10:30:00"), 1),
                                 (None, _time("2026-03-02 10:00:00"), 1)], "card string, since timestamp, pairs bigint")
    got = feeds.watchlist_alerts(spark, str(tmp_path), own, max_files_per_trigger=1).collect()
    assert sorted((r.offset, r.card, r.pairs) for r in got) == [(1, "a", 2), (6, "a", 2)]
