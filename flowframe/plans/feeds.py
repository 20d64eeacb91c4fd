"""Jobs over recorded topic feeds (table ``feed_messages``).

Each topic carries one CSV line per message, usually wrapped as the text of
a Python bytes list.  The jobs decode and split the lines with column
expressions, route malformed messages to reject tables with a reason, and run
as Structured Streaming queries where the feed is consumed as a stream, with
checkpoints so a restarted query resumes without loss or repeats.

Consumer replays repeat whole records (same topic, partition and offset, so
also the same append time); every job keeps one row per record.  Streams
remember every record they have seen, in RocksDB state, so no record is lost for
coming late.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.functions import messages as M
from flowframe.functions import text as T
from flowframe.functions.geo import haversine_km
from flowframe.operators.scan import Running, adaptive_segment, keyed_running
from flowframe.plans import ledger
from flowframe.session import scratch_dir, written
from flowframe.sources.topic import RECORD_DDL
from flowframe.streaming.batches import run_steps
from flowframe.streaming.offsets import RANGES, unseen, with_offsets
from flowframe.streaming.runner import run_available, use_rocksdb_state
from flowframe.tables import read_table, read_table_stream

RECORD_KEY = ["topic", "partition", "offset"]


def feed(spark: SparkSession, tables_dir: str, topic: str | None = None,
         streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the feed (optionally one topic), as batch or stream; a
    stream can bound its micro-batches to a number of files."""
    df = (read_table_stream(spark, tables_dir, "feed_messages", max_files_per_trigger) if streaming
          else read_table(spark, tables_dir, "feed_messages"))
    return df.filter(F.col("topic") == topic) if topic else df


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``, however late it comes."""
    if records.isStreaming:
        use_rocksdb_state(records.sparkSession)
    return records.dropDuplicates(RECORD_KEY)


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``line`` (decoded, unwrapped text) and ``f`` (its CSV fields)."""
    line = M.message_line(F.col("value"))
    return records.withColumn("line", line).withColumn("f", M.csv_fields(F.col("line")))


def _f(i: int) -> Column:
    return F.get(F.col("f"), i)


# ---------------------------------------------------------------- transactions

TRANSACTION_COLUMNS = ["partition", "offset", "card", "name", "id_number", "amount", "direction",
                       "event_time"]


def parse_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions plus ``reason`` (null for valid messages).

    Valid: exactly 6 fields, amount a whole number within BIGINT, timestamp
    ``yyyy-MM-dd HH:mm:ss`` (UTC).  Text fields are kept exactly as sent.
    """
    df = with_fields(records)
    amount = M.whole_number(_f(3))
    event_time = F.try_to_timestamp(_f(5), F.lit("yyyy-MM-dd HH:mm:ss"))
    n = F.size("f")
    reason = (F.when(F.trim(F.col("line")) == "", "empty")
               .when(n != 6, "field_count")
               .when((_f(0) == "card") & (_f(3) == "amount"), "header")
               .when(amount.isNull(), "bad_amount")
               .when(event_time.isNull(), "bad_time"))
    return df.select("topic", "partition", "offset", "ts", "line",
                     _f(0).alias("card"), _f(1).alias("name"), _f(2).alias("id_number"),
                     amount.alias("amount"), _f(4).alias("direction"), event_time.alias("event_time"),
                     reason.alias("reason"))


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined messages: ``topic, partition, offset, raw, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("line").alias("raw"), "reason")


def transaction_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction messages to a typed table (written as Parquet) plus a reject
    table with the reason; returns the typed table as written."""
    parsed = parse_transactions(distinct_records(feed(spark, tables_dir, "transactions")))
    base = scratch_dir(spark, "transaction-ingest")
    valid(parsed, TRANSACTION_COLUMNS).write.mode("overwrite").parquet(os.path.join(base, "transactions"))
    rejects(parsed).write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return spark.read.parquet(os.path.join(base, "transactions"))


def _feed_sql(topic: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT topic, partition, "offset", ts, key, value FROM feed_messages WHERE topic = '{topic}'),
l AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(decode(value), '^\\[b''', ''),
                  '\\\\r\\\\n''\\]$', ''), '[\\r\\n]+$', '') AS line FROM r),
s AS (SELECT *, list_transform(regexp_extract_all(',' || line, '{M.CSV_FIELD_PATTERN_SQL}', 1),
                  lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f FROM l)
"""


TRANSACTION_INGEST_SQL = _feed_sql("transactions") + f"""
, t AS (SELECT partition, "offset", f[1] AS card, f[2] AS name, f[3] AS id_number,
        CASE WHEN regexp_matches(f[4], '{M.WHOLE_NUMBER}') THEN TRY_CAST(f[4] AS BIGINT) END AS amount,
        f[5] AS direction, try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS event_time, len(f) AS n FROM s)
SELECT partition, "offset", card, name, id_number, amount, direction, event_time FROM t
WHERE n = 6 AND amount IS NOT NULL AND event_time IS NOT NULL
"""


def stream_alerts(spark: SparkSession, tables_dir: str, pick: Callable[[DataFrame], DataFrame], base: str,
                  max_files_per_trigger: int | None = None) -> str:
    """Stream the transactions topic from its earliest record, write what
    ``pick`` makes of the valid transactions, and quarantine rejects.

    Alerts and rejects are written per micro-batch by one ``foreachBatch``
    sink, keyed by batch id, so a restart after a failure rewrites the same
    batch instead of duplicating it.  Returns the folder of the alerts.
    """
    alerts_dir, rejects_dir = os.path.join(base, "alerts"), os.path.join(base, "rejects")
    stream = parse_transactions(distinct_records(feed(spark, tables_dir, "transactions", streaming=True,
                                                      max_files_per_trigger=max_files_per_trigger)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (pick(valid(batch, TRANSACTION_COLUMNS))
                .write.mode("overwrite").parquet(os.path.join(alerts_dir, f"batch={batch_id}")))
            rejects(batch).write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    run_available(stream, os.path.join(base, "checkpoint"), batch_sink=sink)
    return alerts_dir


def transaction_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5000,
                       sink_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on transactions with amounts >= ``threshold`` (either direction)."""
    alerts_dir = stream_alerts(spark, tables_dir, lambda rows: rows.filter(F.col("amount") >= threshold),
                               sink_dir or scratch_dir(spark, "transaction-alerts"), max_files_per_trigger)
    return spark.read.schema(ALERT_DDL).parquet(alerts_dir).select(*TRANSACTION_COLUMNS)


ALERT_DDL = ("partition int, offset bigint, card string, name string, id_number string, amount bigint, "
             "direction string, event_time timestamp")


def transaction_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on transactions of at least 5,000, consumed as a stream."""
    return transaction_alerts(spark, tables_dir)


TRANSACTION_ALERT_STREAM_SQL = TRANSACTION_INGEST_SQL.rstrip() + " AND amount >= 5000\n"

WATCHLIST_ALERT_DDL = ("partition int, offset bigint, card string, amount bigint, direction string, "
                       "event_time timestamp, since timestamp, pairs bigint")


def suspicious_cards(pairs: DataFrame) -> DataFrame:
    """``card, since, pairs``: cards with a small transaction followed by a
    large one, the time of the first such large one, and how many there are."""
    return (pairs.filter(F.col("txn_id") != F.col("pair_start_txn")).groupBy("card")
                 .agg(F.min("ts").alias("since"), F.count("*").alias("pairs")))


def watchlist_alerts(spark: SparkSession, tables_dir: str, watchlist: DataFrame, sink_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on live transactions of cards on a watchlist ``card, since, pairs``,
    later than ``since``.  Of several entries for a card the earliest counts."""
    entries = written(watchlist.groupBy("card").agg(F.min(F.struct("since", "pairs")).alias("entry"))
                      .select("card", "entry.since", "entry.pairs"), "watchlist")
    alerts_dir = stream_alerts(
        spark, tables_dir, lambda rows: rows.join(entries, "card").filter(F.col("event_time") > F.col("since")),
        sink_dir or scratch_dir(spark, "watchlist-alerts"), max_files_per_trigger)
    rows = spark.read.schema(WATCHLIST_ALERT_DDL).parquet(alerts_dir)
    return rows.select("partition", "offset", "card", "amount", "direction", "event_time", "since", "pairs")


def fraud_watchlist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live transactions of cards that the ledger already shows to be suspicious."""
    return watchlist_alerts(spark, tables_dir, suspicious_cards(ledger.small_then_large_pairs(spark, tables_dir)))


FRAUD_WATCHLIST_ALERTS_SQL = f"""
WITH watchlist AS (SELECT card, min(ts) AS since, count(*)::BIGINT AS pairs
                   FROM ({ledger.SMALL_THEN_LARGE_PAIRS_SQL}) WHERE txn_id <> pair_start_txn GROUP BY card)
SELECT partition, "offset", card, amount, direction, event_time, since, pairs
FROM ({TRANSACTION_INGEST_SQL}) JOIN watchlist USING (card) WHERE event_time > since
"""


# ---------------------------------------------------------------- sensors

READING_COLUMNS = ["partition", "offset", "epoch_seconds", "reading_time", "value"]


def parse_readings(records: DataFrame) -> DataFrame:
    """``time,value`` sensor lines to readings plus ``reason``.

    Valid: exactly 2 fields, time ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC) and a
    finite decimal number.
    """
    df = with_fields(records)
    t = F.try_to_timestamp(_f(0), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    v = M.finite_number(_f(1))
    reason = (F.when(F.size("f") != 2, "field_count").when(t.isNull(), "bad_time")
               .when(v.isNull(), "bad_value"))
    return df.select("topic", "partition", "offset", "ts", "line",
                     F.unix_seconds(t).alias("epoch_seconds"), t.alias("reading_time"),
                     v.alias("value"), reason.alias("reason"))


def readings(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return valid(parse_readings(distinct_records(feed(spark, tables_dir, topic))), READING_COLUMNS)


def settlement_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement sensor feed as ``(epoch seconds, value)`` readings."""
    return readings(spark, tables_dir, "settlement")


def snow_load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snow-load sensor feed as ``(epoch seconds, value)`` readings."""
    return readings(spark, tables_dir, "snow_load")


def _readings_sql(topic: str) -> str:
    return _feed_sql(topic) + f"""
, t AS (SELECT partition, "offset", try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%f') AS reading_time,
        CASE WHEN regexp_matches(f[2], '{M.DECIMAL_NUMBER}') THEN TRY_CAST(f[2] AS DOUBLE) END AS v,
        len(f) AS n FROM s)
SELECT partition, "offset", floor(epoch(reading_time))::BIGINT AS epoch_seconds, reading_time, v AS value
FROM t WHERE n = 2 AND reading_time IS NOT NULL AND v IS NOT NULL AND isfinite(v)
"""


SETTLEMENT_READINGS_SQL = _readings_sql("settlement")
SNOW_LOAD_READINGS_SQL = _readings_sql("snow_load")

ALERT_READING_COLUMNS = ["partition", "offset", "reading_time", "value"]


def settlement_alerts(spark: SparkSession, tables_dir: str, limit: float = 0.5,
                      sink_dir: str | None = None) -> DataFrame:
    """Stream settlement readings and alert on ``abs(value) >= limit``;
    rejects are quarantined beside the alerts."""
    base = sink_dir or scratch_dir(spark, "settlement-alerts")
    alerts_dir, rejects_dir = os.path.join(base, "alerts"), os.path.join(base, "rejects")
    stream = parse_readings(distinct_records(feed(spark, tables_dir, "settlement", streaming=True)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (valid(batch, ALERT_READING_COLUMNS).filter(F.abs(F.col("value")) >= limit)
                .write.mode("overwrite").parquet(os.path.join(alerts_dir, f"batch={batch_id}")))
            rejects(batch).write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    run_available(stream, os.path.join(base, "checkpoint"), batch_sink=sink)
    return (spark.read.schema("partition int, offset bigint, reading_time timestamp, value double")
                 .parquet(alerts_dir).select(*ALERT_READING_COLUMNS))


def settlement_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement readings with ``abs(value) >= 0.5``, consumed as a stream."""
    return settlement_alerts(spark, tables_dir)


SETTLEMENT_ALERT_STREAM_SQL = (
    "SELECT partition, \"offset\", reading_time, value FROM ("
    + SETTLEMENT_READINGS_SQL + ") WHERE abs(value) >= 0.5\n")


# ---------------------------------------------------------------- trips

def trip_distances(records: DataFrame) -> DataFrame:
    """Great-circle distance per trip line; header and short lines skipped,
    distance null on missing, non-numeric or out-of-range coordinates."""
    df = with_fields(records)
    lat1, lon1, lat2, lon2 = (M.finite_number(_f(i)) for i in (7, 8, 9, 10))
    keep = (F.size("f") >= 11) & (_f(0) != "ride_id")
    return df.filter(keep).select("partition", "offset", _f(0).alias("ride_id"),
                                  haversine_km(lat1, lon1, lat2, lon2).alias("distance_km"))


def trip_distance_stream(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Bike-trip distances computed on the trips topic consumed as a stream,
    written to a Parquet sink with a checkpoint; returns the sink's rows."""
    base = sink_dir or scratch_dir(spark, "trip-distance")
    stream = trip_distances(distinct_records(feed(spark, tables_dir, "bike_trips", streaming=True)))
    out = os.path.join(base, "trips")
    run_available(stream, os.path.join(base, "checkpoint"), path=out)
    return spark.read.schema("partition int, offset bigint, ride_id string, distance_km double").parquet(out)


TRIP_DISTANCE_STREAM_SQL = _feed_sql("bike_trips") + f"""
, c AS (SELECT partition, "offset", f[1] AS ride_id, len(f) AS n,
        CASE WHEN regexp_matches(f[8], '{M.DECIMAL_NUMBER}') THEN TRY_CAST(f[8] AS DOUBLE) END AS lat1,
        CASE WHEN regexp_matches(f[9], '{M.DECIMAL_NUMBER}') THEN TRY_CAST(f[9] AS DOUBLE) END AS lon1,
        CASE WHEN regexp_matches(f[10], '{M.DECIMAL_NUMBER}') THEN TRY_CAST(f[10] AS DOUBLE) END AS lat2,
        CASE WHEN regexp_matches(f[11], '{M.DECIMAL_NUMBER}') THEN TRY_CAST(f[11] AS DOUBLE) END AS lon2
        FROM s)
SELECT partition, "offset", ride_id,
  CASE WHEN lat1 BETWEEN -90 AND 90 AND lat2 BETWEEN -90 AND 90 AND lon1 BETWEEN -180 AND 180
            AND lon2 BETWEEN -180 AND 180 THEN
    round_even(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))), 3) END AS distance_km
FROM c WHERE n >= 11 AND ride_id <> 'ride_id'
"""


# ---------------------------------------------------------------- catalog years

def first_year(text: Column, begin: int, end: int) -> Column:
    """First maximal ASCII digit run whose integer value lies in
    ``[begin, end]``, as written; runs too long for BIGINT never count."""
    runs = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    hits = F.filter(runs, lambda r: r.try_cast("bigint").between(begin, end))
    return F.get(hits, 0)


def catalog_years(records: DataFrame, begin: int, end: int) -> DataFrame:
    text = M.decode_utf8(F.col("value"))
    return (records.select("partition", "offset", first_year(text, begin, end).alias("year"))
                   .filter(F.col("year").isNotNull()))


def catalog_year_extract(spark: SparkSession, tables_dir: str, year_begin: int = 1999,
                         year_end: int = 2023, sink_dir: str | None = None) -> DataFrame:
    """First year-like number of each catalog message, consumed as a stream;
    messages without one are dropped."""
    base = sink_dir or scratch_dir(spark, "catalog-years")
    stream = catalog_years(distinct_records(feed(spark, tables_dir, "catalog_lines", streaming=True)),
                           year_begin, year_end)
    out = os.path.join(base, "years")
    run_available(stream, os.path.join(base, "checkpoint"), path=out)
    return spark.read.schema("partition int, offset bigint, year string").parquet(out)


def _years_sql(begin: int, end: int) -> str:
    return f"""
WITH r AS (SELECT DISTINCT partition, "offset", value FROM feed_messages WHERE topic = 'catalog_lines'),
y AS (SELECT partition, "offset",
      list_filter(regexp_extract_all(decode(value), '[0-9]+'),
                  lambda x: TRY_CAST(x AS BIGINT) BETWEEN {begin} AND {end})[1] AS year FROM r)
SELECT partition, "offset", year FROM y WHERE year IS NOT NULL
"""


CATALOG_YEAR_EXTRACT_SQL = _years_sql(1999, 2023)


def catalog_year_table(spark: SparkSession, tables_dir: str, view: str = "catalog_years",
                       year_begin: int = 1900, year_end: int = 2023) -> DataFrame:
    """Years found in catalog messages (1900-2023) registered as a temporary
    view that SQL and clients can query; returns the view."""
    years = catalog_years(distinct_records(feed(spark, tables_dir, "catalog_lines")), year_begin, year_end)
    years.createOrReplaceTempView(view)
    return spark.table(view)


CATALOG_YEAR_TABLE_SQL = _years_sql(1900, 2023)


# ---------------------------------------------------------------- text messages

def text_messages(spark: SparkSession, tables_dir: str, topic: str = "play_text") -> DataFrame:
    """Messages of a text topic decoded as UTF-8 (invalid bytes as U+FFFD)."""
    return (distinct_records(feed(spark, tables_dir, topic))
            .select("partition", "offset", "ts", M.decode_utf8(F.col("value")).alias("text")))


def play_text_show(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The text topic's messages as strings with their position; the first
    ``rows`` are also printed by a console sink."""
    msgs = text_messages(spark, tables_dir)
    msgs.show(rows, truncate=False)
    return msgs


def term_frequencies(msgs: DataFrame) -> DataFrame:
    """``partition, offset, word, count`` per message after removing
    punctuation.  Tokens are exploded and counted with a grouped aggregate;
    map-side partial aggregation reduces each task's tokens to distinct
    (message, word) pairs before the shuffle."""
    toks = T.tokens(T.strip_punctuation(F.col("text")))
    return (msgs.select("partition", "offset", F.explode(toks).alias("word"))
                .groupBy("partition", "offset", "word").agg(F.count("*").alias("count")))


def message_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-to-count per text message after removing punctuation."""
    return term_frequencies(text_messages(spark, tables_dir))


def text_summary(msgs: DataFrame) -> DataFrame:
    """Per message: bytes after cleaning, words, the most frequent word (ties
    to the earliest) and its count; empty text gives 0 words and a null word."""
    clean = msgs.select("partition", "offset", T.strip_punctuation(F.col("text")).alias("clean"))
    toks = clean.withColumn("toks", T.tokens(F.col("clean")))
    top = T.with_top_term(toks, "toks", "most_frequent_word", "top_count")
    return top.select("partition", "offset",
                      T.byte_length(F.col("clean")).cast("int").alias("total_bytes"),
                      F.size("toks").cast("int").alias("total_words"),
                      "most_frequent_word",
                      F.coalesce(F.col("top_count"), F.lit(0)).cast("int").alias("most_frequent_word_count"))


def message_text_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text message: byte size, word count, most frequent word and its count."""
    return text_summary(text_messages(spark, tables_dir))


# ---------------------------------------------------------------- replays and relay

def first_sights(records: DataFrame, sink_dir: str) -> DataFrame:
    """Every record of a stream once, however late it comes again.

    What has been seen is kept as ranges of offsets, so the state grows with the gaps
    in the offsets and not with the records."""
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        new = written(unseen(rows, state["seen"]), "unseen")
        return new, {"seen": with_offsets(state["seen"], new)}

    return run_steps(records, step, sink_dir, RECORD_DDL, {"seen": RANGES})


def replay_dedup(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Stream the whole feed and keep the first sight of every record in a
    Parquet sink; rerunning with the same folder resumes from the checkpoint."""
    return first_sights(feed(spark, tables_dir, streaming=True), sink_dir or scratch_dir(spark, "feed-dedup"))


def feed_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record once, streaming each on first sight."""
    return replay_dedup(spark, tables_dir)


FEED_REPLAY_DEDUP_SQL = 'SELECT DISTINCT topic, partition, "offset", ts, key, value FROM feed_messages'


def relay(records: DataFrame, target_topic: str, partitions: int = 4) -> DataFrame:
    """Records re-addressed to a target topic, spread round-robin over its
    partitions by source position (consecutive offsets of a source partition
    go to consecutive target partitions)."""
    target = F.pmod(F.col("partition") + F.col("offset"), F.lit(partitions)).cast("int")
    return records.select(F.lit(target_topic).alias("target_topic"), target.alias("target_partition"),
                          "key", "value", F.col("topic").alias("source_topic"),
                          F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"), "ts")


def message_relay(spark: SparkSession, tables_dir: str, target_topic: str = "relayed",
                  partitions: int = 4) -> DataFrame:
    """Relay the whole feed to another topic as a checkpointed stream (at
    least once; replays are removed first); returns what the sink holds."""
    base = scratch_dir(spark, "relay")
    stream = relay(distinct_records(feed(spark, tables_dir, streaming=True)), target_topic, partitions)
    out = os.path.join(base, "topic")
    run_available(stream, os.path.join(base, "checkpoint"), path=out)
    return spark.read.parquet(out)


def consume_records(spark: SparkSession, records_folder: str, sink_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume a folder of topic records as a stream into a Parquet sink,
    keeping each record once.  The query's checkpoint lives beside the sink,
    so calling this again after a stop resumes from the committed offsets:
    files already consumed are not read again and new ones are picked up."""
    reader = spark.readStream.schema(RECORD_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return first_sights(reader.parquet(records_folder), sink_dir)


# ---------------------------------------------------------------- feed health and joint monitoring

def sensor_hourly_monitor(spark: SparkSession, tables_dir: str, limit: float = 0.5) -> DataFrame:
    """Settlement readings and alerts of each hour beside the snow load on the
    structure.  Readings that a producer sent again count once."""
    none = F.lit(None).cast("double")
    settled = settlement_readings(spark, tables_dir).select("reading_time", F.col("value").alias("settled"),
                                                            none.alias("snow"))
    snow = snow_load_readings(spark, tables_dir).select("reading_time", none.alias("settled"),
                                                        F.col("value").alias("snow"))
    size = F.abs(F.col("settled"))
    return (settled.union(snow).distinct().groupBy(F.date_trunc("hour", "reading_time").alias("hour"))
            .agg(F.count("settled").alias("settlement_count"), F.avg("settled").alias("settlement_mean"),
                 F.max(size).alias("settlement_peak"), F.count_if(size >= limit).alias("alerts"),
                 F.count("snow").alias("snow_count"), F.avg("snow").alias("snow_mean"), F.max("snow").alias("snow_max")))


SENSOR_HOURLY_MONITOR_SQL = f"""
WITH a AS (SELECT DISTINCT reading_time, value AS v, NULL::DOUBLE AS w FROM ({SETTLEMENT_READINGS_SQL})
           UNION ALL SELECT DISTINCT reading_time, NULL, value FROM ({SNOW_LOAD_READINGS_SQL}))
SELECT date_trunc('hour', reading_time) AS hour, count(v)::BIGINT AS settlement_count, avg(v) AS settlement_mean,
       max(abs(v)) AS settlement_peak, (count(*) FILTER (abs(v) >= 0.5))::BIGINT AS alerts,
       count(w)::BIGINT AS snow_count, avg(w) AS snow_mean, max(w) AS snow_max
FROM a GROUP BY 1
"""


def partition_audit(records: DataFrame) -> DataFrame:
    """For each topic partition its lost and replayed records, and how far a
    record's time lies behind that of earlier offsets (the lateness that a
    consumer must allow)."""
    unique = records.groupBy(*RECORD_KEY).agg(F.min(F.unix_micros("ts")).alias("t"), F.count("*").alias("copies"))
    scanned = keyed_running(unique, ["topic", "partition"], ["offset"],
                            adaptive_segment(records, ["topic", "partition"], F.col("offset")),
                            latest=Running("max", F.col("t"), inclusive=False))
    first, last, n = F.min("offset"), F.max("offset"), F.count("*")
    return scanned.groupBy("topic", "partition").agg(
        n.alias("records"), (F.sum("copies") - n).alias("replayed_rows"), first.alias("first_offset"),
        last.alias("last_offset"), (last - first + 1 - n).alias("missing_offsets"),
        F.max(F.greatest(F.col("latest") - F.col("t"), F.lit(0))).alias("max_disorder_us"))


def feed_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, replayed and out-of-order records of every topic partition."""
    return partition_audit(feed(spark, tables_dir))


FEED_PARTITION_AUDIT_SQL = """
WITH r AS (SELECT topic, partition, "offset", min(epoch_us(ts)) AS t, count(*) AS copies FROM feed_messages GROUP BY ALL),
s AS (SELECT *, max(t) OVER (PARTITION BY topic, partition ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r)
SELECT topic, partition, count(*)::BIGINT AS records, (sum(copies) - count(*))::BIGINT AS replayed_rows,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       max(greatest(coalesce(latest - t, 0), 0))::BIGINT AS max_disorder_us
FROM s GROUP BY ALL
"""


def station_balance(records: DataFrame) -> DataFrame:
    """Trips out of and into each station, the bikes left there, and the distance
    ridden from it.  Trips with the same fields are one trip sent again."""
    trips = with_fields(records).filter((F.size("f") >= 11) & (_f(0) != "ride_id")).select("f").distinct()
    km = haversine_km(*[M.finite_number(_f(i)) for i in (7, 8, 9, 10)], decimals=None)
    out = F.struct(_f(4).alias("station"), F.lit(1).alias("left"), F.lit(0).alias("came"), km.alias("km"))
    back = F.struct(_f(5).alias("station"), F.lit(0).alias("left"), F.lit(1).alias("came"),
                    F.lit(None).cast("double").alias("km"))
    return (trips.select(F.inline(F.array(out, back))).filter(F.col("station").rlike(r"\P{IsWhite_Space}"))
            .groupBy("station").agg(F.sum("left").alias("departures"), F.sum("came").alias("arrivals"),
                                    F.sum(F.col("came") - F.col("left")).alias("surplus"),
                                    F.sum("km").alias("departed_km")))


def bike_station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and surplus of bikes at every station."""
    return station_balance(feed(spark, tables_dir, "bike_trips"))


_STATION_TRIPS_SQL = (TRIP_DISTANCE_STREAM_SQL
                      .replace('SELECT partition, "offset", f[1] AS ride_id', 'SELECT DISTINCT f, f[1] AS ride_id')
                      .replace('SELECT partition, "offset", ride_id', 'SELECT f[5] AS a, f[6] AS b')
                      .replace("round_even(", "(").replace(", 3) END", ") END"))
BIKE_STATION_BALANCE_SQL = f"""
WITH t AS ({_STATION_TRIPS_SQL}),
e AS (SELECT a AS station, 1 AS l, 0 AS c, distance_km AS km FROM t UNION ALL SELECT b, 0, 1, NULL FROM t)
SELECT station, sum(l)::BIGINT AS departures, sum(c)::BIGINT AS arrivals, sum(c - l)::BIGINT AS surplus,
       sum(km) AS departed_km FROM e WHERE trim(station) <> '' GROUP BY station
"""
