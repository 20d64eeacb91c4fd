"""Jobs that join the live sensor feeds (table ``feed_messages``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, adaptive_segment, keyed_running
from flowframe.plans.feeds import SETTLEMENT_READINGS_SQL, SNOW_LOAD_READINGS_SQL, feed, parse_readings, valid
from flowframe.session import scratch_dir, written
from flowframe.streaming.batches import run_steps
from flowframe.streaming.offsets import RANGES, unseen, with_offsets

log = logging.getLogger(__name__)

READING = "partition int, offset long, reading_time timestamp, value double"
ALERT_LOAD = "partition int, offset long, reading_time timestamp, settlement double, load_time timestamp, snow_load double"
STATE = {"seen": RANGES, "alerts": READING, "loads": READING, "progress": "clock timestamp, late long"}


def _seconds(n: int) -> F.Column:
    return F.make_dt_interval(secs=F.lit(n))


def _with_load(alerts: DataFrame, loads: DataFrame, max_age_s: int) -> DataFrame:
    """Each alert with the last load at or before it, if that isn't too old; of equal times the largest load."""
    events = (alerts.withColumn("kind", F.lit(1))
              .unionByName(loads.select("reading_time", F.lit(0).alias("kind"), F.struct(F.col("reading_time").alias("time"), "value").alias("load")),
                           allowMissingColumns=True))
    found = keyed_running(events, [], ["reading_time", "kind"], adaptive_segment(events, [], F.unix_micros("reading_time")),
                          last=Running("max", F.col("load")))
    load = F.when(F.col("last.time") >= F.col("reading_time") - _seconds(max_age_s), F.col("last"))
    return found.where("kind = 1").select("partition", "offset", "reading_time", F.col("value").alias("settlement"),
                                          load["time"].alias("load_time"), load["value"].alias("snow_load"))


def match_loads(limit: float = 0.5, max_delay_s: int = 7200, max_age_s: int = 3600):
    """A step for :func:`run_steps` over both feeds, in the order of their messages' ``ts``.

    Readings that come more than ``max_delay_s`` after their time are late and ignored,
    so an alert waits only until no earlier load can come any more, and loads are
    forgotten that no alert to come can match.  Records that come again change nothing.
    """
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        new = written(unseen(rows, state["seen"]), "unseen")
        readings = written(valid(parse_readings(new), ["topic", "partition", "offset", "ts", "reading_time", "value"])
                           .withColumn("late", F.col("ts") > F.col("reading_time") + _seconds(max_delay_s)), "readings")
        progress = (new.select(F.col("ts").alias("clock"), F.lit(0).cast("long").alias("late"))
                    .unionByName(readings.where("late").select(F.lit(None).cast("timestamp").alias("clock"), F.lit(1).cast("long").alias("late")))
                    .unionByName(state["progress"]).agg(F.max("clock").alias("clock"), F.sum("late").alias("late")))
        clock = F.lit(progress.first().clock)
        in_time = readings.where("NOT late")
        alerts = in_time.where((F.col("topic") == "settlement") & (F.abs("value") >= limit)).drop("topic", "ts", "late").unionByName(state["alerts"])
        loads = in_time.where(F.col("topic") == "snow_load").drop("topic", "ts", "late").unionByName(state["loads"])
        open_from = clock - _seconds(max_delay_s)
        is_open = F.coalesce(F.col("reading_time") >= open_from, F.lit(True))
        return (_with_load(alerts.where(~is_open), loads, max_age_s),
                {"seen": with_offsets(state["seen"], new), "alerts": alerts.where(is_open), "progress": progress,
                 "loads": loads.where(F.coalesce(F.col("reading_time") >= open_from - _seconds(max_age_s), F.lit(True)))})
    return step


def alerts_with_load(records: DataFrame, folder: str, limit: float = 0.5, max_delay_s: int = 7200, max_age_s: int = 3600) -> DataFrame:
    """Every settlement alert of a stream once, with the snow load that lay on the structure; late readings are counted in the log."""
    def at_end(state: dict[str, DataFrame]) -> DataFrame:
        row = state["progress"].first()
        log.warning("ignored %d late readings", row.late if row else 0)
        return _with_load(state["alerts"], state["loads"], max_age_s)

    return run_steps(records.where(F.col("topic").isin("settlement", "snow_load")), match_loads(limit, max_delay_s, max_age_s), folder,
                     ALERT_LOAD, STATE, at_end)


def settlement_alert_snow_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live settlement alerts with the snow load at that time, from the two sensor feeds."""
    return alerts_with_load(feed(spark, tables_dir, streaming=True), scratch_dir(spark, "alert-loads"))


def _in_time_sql(readings: str, topic: str) -> str:
    return f"""SELECT r.* FROM ({readings}) r
  JOIN (SELECT DISTINCT partition, "offset", ts FROM feed_messages WHERE topic = '{topic}') m USING (partition, "offset")
  WHERE ts <= reading_time + INTERVAL 2 HOUR"""


SETTLEMENT_ALERT_SNOW_LOAD_SQL = f"""
WITH a AS ({_in_time_sql(SETTLEMENT_READINGS_SQL, 'settlement')} AND abs(value) >= 0.5),
     l AS ({_in_time_sql(SNOW_LOAD_READINGS_SQL, 'snow_load')}),
     m AS (SELECT a.partition, a."offset", a.reading_time, a.value AS settlement,
                  max(CASE WHEN l.value IS NOT NULL THEN struct_pack(t := l.reading_time, v := l.value) END) AS load
           FROM a LEFT JOIN l ON l.reading_time BETWEEN a.reading_time - INTERVAL 1 HOUR AND a.reading_time GROUP BY ALL)
SELECT partition, "offset", reading_time, settlement, load.t AS load_time, load.v AS snow_load FROM m
"""
