"""Event-time jobs over shop purchases (table ``purchases``).

Tumbling, sliding and session sums per shop, a recent maximum over the last
three purchases, a vectorised mean, late-row dropping under a watermark,
per-purchase timers, and running totals.  Shops are keys compared exactly;
null prices are ignored by sums and means; windows are epoch-aligned
``[start, end)``.  One shop holds a large share of the rows, so ordered
per-shop work uses the segmented scan, with segments of event time or arrival
ids sized from the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators import accumulate
from flowframe.operators.scan import Running, adaptive_segment, keyed_lag, keyed_running, number_segment
from flowframe.operators.windows import drop_late, gap_sessions
from flowframe.sources.files import EXACT_CSV, READ_CSV
from flowframe.tables import read_table

log = logging.getLogger(__name__)

ARRIVAL_BLOCK = 65_536
MICROS = 1_000_000


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def _price() -> F.Column:
    return F.col("price").cast("double")


def window_sums(purchases: DataFrame, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Sum of prices per shop and event-time window (tumbling, or sliding when
    ``slide`` is given); a grouped aggregate with partial sums per task."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (purchases.groupBy("name", w.alias("w")).agg(F.sum(_price()).alias("total"))
                     .select("name", F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "total"))


def purchase_tumbling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of prices per shop in fixed 5-second windows."""
    return window_sums(_purchases(spark, tables_dir))


PURCHASE_TUMBLING_SUM_SQL = """
SELECT name, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end, sum(price::DOUBLE) AS total
FROM purchases GROUP BY ALL
"""


def purchase_sliding_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of prices per shop in windows of 5 seconds every 2 seconds."""
    return window_sums(_purchases(spark, tables_dir), "5 seconds", "2 seconds")


PURCHASE_SLIDING_SUM_SQL = """
WITH s AS (SELECT name, price, ts, unnest(generate_series(
             (floor(epoch_us(ts) / 2000000) * 2000000 - 4000000)::BIGINT,
             (floor(epoch_us(ts) / 2000000) * 2000000)::BIGINT, 2000000)) AS st FROM purchases)
SELECT name, make_timestamp(st) AS window_start, make_timestamp(st + 5000000) AS window_end,
       sum(price::DOUBLE) AS total
FROM s WHERE epoch_us(ts) < st + 5000000 GROUP BY ALL
"""


def session_sums(purchases: DataFrame, gap_s: int = 5) -> DataFrame:
    """Sum and count per shop session; a session closes after an idle gap of
    more than ``gap_s`` seconds (exactly one gap apart still merges)."""
    labelled = gap_sessions(purchases, ["name"], "ts", "purchase_id", gap_s * MICROS,
                            adaptive_segment(purchases, ["name"], F.unix_micros("ts")))
    return (labelled.groupBy("name", "session_start")
                    .agg((F.max("ts") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
                         F.sum(_price()).alias("total"), F.count("*").alias("purchases")))


def purchase_session_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of prices per shop in sessions closed by a 5-second idle gap."""
    return session_sums(_purchases(spark, tables_dir))


PURCHASE_SESSION_SUM_SQL = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY name ORDER BY ts, purchase_id) AS prev FROM purchases),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 5000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY name ORDER BY ts, purchase_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT name, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end,
       sum(price::DOUBLE) AS total, count(*)::BIGINT AS purchases
FROM f GROUP BY name, sid
"""


def recent_max(purchases: DataFrame) -> DataFrame:
    """Largest price among each purchase and its shop's two preceding ones in
    event-time order (ties by purchase id)."""
    lagged = keyed_lag(purchases, ["name"], ["ts", "purchase_id"], ["price"],
                       adaptive_segment(purchases, ["name"], F.unix_micros("ts")), n=2)
    return lagged.select("purchase_id", "name", "ts",
                         F.greatest("price", "prev1_price", "prev2_price").alias("max_price"))


def purchase_recent_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest price over each purchase and the shop's two preceding purchases."""
    return recent_max(_purchases(spark, tables_dir))


PURCHASE_RECENT_MAX_SQL = """
SELECT purchase_id, name, ts,
       max(price) OVER (PARTITION BY name ORDER BY ts, purchase_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS max_price
FROM purchases
"""


def purchase_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per shop in 5-second windows by a vectorised (pandas)
    aggregate with partial states per task."""
    p = _purchases(spark, tables_dir).filter(F.col("price").isNotNull())
    w = F.window("ts", "5 seconds")
    rows = p.select("name", w.start.alias("window_start"), w.end.alias("window_end"),
                    _price().alias("price"))
    return accumulate.aggregate(rows, ["name", "window_start", "window_end"],
                                accumulate.Mean("price", "mean_price"))


PURCHASE_WINDOW_MEAN_SQL = """
SELECT name, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end, avg(price::DOUBLE) AS mean_price
FROM purchases WHERE price IS NOT NULL GROUP BY ALL
"""


def late_drop_sums(purchases: DataFrame, size_s: int = 5, delay_s: int = 3) -> DataFrame:
    """Rows flagged ``late`` when their tumbling window had closed on arrival
    (window end <= max event time of earlier arrivals - delay)."""
    w = F.window("ts", f"{size_s} seconds")
    rows = purchases.select("purchase_id", "name", "price", "ts", w.start.alias("window_start"),
                            w.end.alias("window_end"))
    return drop_late(rows, "purchase_id", F.unix_micros(F.col("ts")), F.unix_micros(F.col("window_end")),
                     delay_s * MICROS, number_segment(F.col("purchase_id"), ARRIVAL_BLOCK))


def purchase_late_drop_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 5-second sums under a 3-second watermark delay, late rows
    dropped; the number of dropped rows is reported in the log."""
    import os
    from flowframe.operators.windows import materialise_flags
    from flowframe.session import scratch_dir
    flagged, dropped = materialise_flags(spark, late_drop_sums(_purchases(spark, tables_dir)),
                                         os.path.join(scratch_dir(spark, "late-drop"), "flagged"))
    log.warning("purchase_late_drop_tumbling dropped %d late rows", dropped)
    return (flagged.filter(~F.col("late")).groupBy("name", "window_start", "window_end")
                   .agg(F.sum(_price()).alias("total")))


PURCHASE_LATE_DROP_TUMBLING_SQL = """
WITH a AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
             to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
             max(ts) OVER (ORDER BY purchase_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM purchases)
SELECT name, window_start, window_end, sum(price::DOUBLE) AS total FROM a
WHERE seen IS NULL OR window_end > seen - INTERVAL 3 SECOND GROUP BY ALL
"""


def timer_totals(purchases: DataFrame, delay_s: int = 2) -> DataFrame:
    """Batch form of per-purchase timers: every purchase sets a timer
    ``delay_s`` after its time, and with the whole input in one batch each
    timer emits its shop's total over all rows.  Totals are one row per shop,
    joined to the distinct timers (adaptive execution broadcasts them when
    their measured size allows)."""
    totals = purchases.groupBy("name").agg(F.sum(_price()).alias("total"))
    timers = purchases.select("name", (F.col("ts") + F.make_dt_interval(secs=F.lit(delay_s)))
                              .alias("fire_time")).distinct()
    return timers.join(totals, "name").select("name", "fire_time", "total")


def purchase_event_timer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, each purchase's timer (2 s after it) with the shop's total."""
    return timer_totals(_purchases(spark, tables_dir))


PURCHASE_EVENT_TIMER_SQL = """
WITH t AS (SELECT name, sum(price::DOUBLE) AS total FROM purchases GROUP BY name)
SELECT DISTINCT p.name, p.ts + INTERVAL 2 SECOND AS fire_time, t.total FROM purchases p JOIN t USING (name)
"""


def running_totals(purchases: DataFrame) -> DataFrame:
    """Running total of prices per shop in arrival (purchase id) order."""
    return keyed_running(purchases, ["name"], ["purchase_id"],
                         adaptive_segment(purchases, ["name"], F.col("purchase_id")),
                         running_total=Running("sum", _price()))


def purchase_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per shop, after every purchase in arrival order."""
    return running_totals(_purchases(spark, tables_dir)).select("purchase_id", "name", "running_total")


PURCHASE_RUNNING_TOTAL_SQL = """
SELECT purchase_id, name, sum(price::DOUBLE) OVER (PARTITION BY name ORDER BY purchase_id) AS running_total
FROM purchases
"""


# ---------------------------------------------------------------- messages and SQL

PURCHASE_DDL = "purchase_id bigint, ts timestamp, name string, price float"
PURCHASE_COLUMNS = ["purchase_id", "ts", "name", "price"]
# Text formats carry times with microseconds and an explicit UTC offset.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "ignoreNullFields": "false"}


def _publish_and_read(spark: SparkSession, messages: DataFrame, purpose: str) -> DataFrame:
    """Send ``value`` messages keyed by purchase id to a topic sink and read
    the topic back."""
    from flowframe.session import scratch_dir
    from flowframe.sources import topic
    import os
    folder = os.path.join(scratch_dir(spark, purpose), "topic")
    topic.publish(messages, "purchases", key=F.col("purchase_id").cast("string").cast("binary"),
                  value=F.col("value"), folder=folder)
    return topic.read_topic(spark, "purchases", folder=folder)


def purchase_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish purchases as JSON messages and parse them back with the
    declared schema (null price as JSON null)."""
    p = _purchases(spark, tables_dir)
    msgs = p.select(F.to_json(F.struct(*PURCHASE_COLUMNS), JSON_OPTIONS).cast("binary").alias("value"),
                    "purchase_id")
    back = _publish_and_read(spark, msgs, "purchase-json")
    return (back.select(F.from_json(F.col("value").cast("string"), PURCHASE_DDL, JSON_OPTIONS).alias("r"))
                .select("r.*"))


def purchase_csv_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish purchases as one CSV line per message and parse them back
    with the declared schema (null as an empty field)."""
    p = _purchases(spark, tables_dir)
    msgs = p.select(F.to_csv(F.struct(*PURCHASE_COLUMNS), EXACT_CSV).cast("binary").alias("value"),
                    "purchase_id")
    back = _publish_and_read(spark, msgs, "purchase-csv")
    return (back.select(F.from_csv(F.col("value").cast("string"), PURCHASE_DDL, READ_CSV).alias("r"))
                .select("r.*"))


def purchase_avro_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish purchases as Avro records of a flat schema and decode them."""
    from flowframe.sources import avro
    p = _purchases(spark, tables_dir).select(*PURCHASE_COLUMNS)
    schema = avro.avro_schema(p, "Purchase", nullable={"price"})
    msgs = avro.encode(p, schema, keep=["purchase_id"])
    back = _publish_and_read(spark, msgs, "purchase-avro")
    return avro.decode(back, schema, ddl=PURCHASE_DDL)


_ROUND_TRIP_SQL = "SELECT purchase_id, ts, name, price FROM purchases"
PURCHASE_JSON_MESSAGES_SQL = _ROUND_TRIP_SQL
PURCHASE_CSV_MESSAGES_SQL = _ROUND_TRIP_SQL
PURCHASE_AVRO_MESSAGES_SQL = _ROUND_TRIP_SQL


SHOP_TOTALS_QUERY = """
SELECT name, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total, max(price) AS max_price
FROM {purchases} GROUP BY name
"""


def shop_totals_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, total and largest price per shop through a SQL query over
    the registered table; the (small) result is what a client fetches."""
    return spark.sql(SHOP_TOTALS_QUERY, purchases=_purchases(spark, tables_dir))


def fetch(df: DataFrame):
    """Hand a result to the client row by row, one partition at a time."""
    return df.toLocalIterator()


SHOP_TOTALS_SQL_SQL = SHOP_TOTALS_QUERY.format(purchases="purchases").replace(
    "count(*) AS purchases", "count(*)::BIGINT AS purchases")


def purchase_ttl_running_total(spark: SparkSession, tables_dir: str, ttl_ms: int = 60_000) -> DataFrame:
    """Running total per shop in arrival order, computed by a stateful stream
    whose per-shop state expires after ``ttl_ms`` of processing time without
    updates (an idle shop then starts again).  The table is consumed as a
    stream; rows are emitted as they are processed."""
    import os
    from flowframe.session import scratch_dir
    from flowframe.streaming.runner import run_until_idle, use_rocksdb_state
    from flowframe.streaming.stateful import RunningTotal
    from flowframe.tables import read_table_stream
    use_rocksdb_state(spark)
    base = scratch_dir(spark, "ttl-running-total")
    stream = (read_table_stream(spark, tables_dir, "purchases").select("purchase_id", "name", "price")
              .groupBy("name")
              .transformWithStateInPandas(RunningTotal("name", "purchase_id", "price", ttl_ms=ttl_ms),
                                          "purchase_id bigint, name string, running_total double",
                                          "Append", "ProcessingTime"))
    out = os.path.join(base, "totals")
    run_until_idle(stream, os.path.join(base, "checkpoint"), path=out)
    return spark.read.schema("purchase_id bigint, name string, running_total double").parquet(out)


PURCHASE_TTL_RUNNING_TOTAL_SQL = PURCHASE_RUNNING_TOTAL_SQL
