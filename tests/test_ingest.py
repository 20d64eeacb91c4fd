"""Topic message ingest on odd made-up messages, and the card thresholds at
their exact boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowframe.plans import feeds, ledger
from tests.helpers import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def feed_tables(spark, topic, values):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), None, v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, key binary, value binary")
    return tables(spark, feed_messages=df.unionByName(df.limit(1)))  # one consumer replay


def wrap(line):
    return "[b'" + line + "\\r\\n']"


def test_transaction_ingest_and_rejects(spark):
    msgs = [wrap("card,name,id_number,amount,direction,timestamp"),
            wrap('0012,"Doe, Jane",000123,5000,IN,2026-03-02 00:00:01'),
            "0013,Al,0009X,4999, out,2026-03-02 00:00:02\r\n",
            wrap("0014,Bo,1,n/a,in,2026-03-02 00:00:03"),
            wrap("0015,Cy,1,123456789012345678901234567890,in,2026-03-02 00:00:04"),
            wrap("0016,Di,1,5,in"), "", wrap("0017,Ed,1,7,in,2026-03-02 25:00:00")]
    folder = feed_tables(spark, "transactions", msgs)
    parsed = feeds.parse_transactions(feeds.distinct_records(feeds.feed(spark, folder, "transactions")))
    ok = {r.offset: (r.card, r.name, r.id_number, r.amount, r.direction) for r in
          feeds.valid(parsed, feeds.TRANSACTION_COLUMNS).collect()}
    assert ok == {1: ("0012", "Doe, Jane", "000123", 5000, "IN"), 2: ("0013", "Al", "0009X", 4999, " out")}
    reasons = {r.offset: r.reason for r in feeds.rejects(parsed).collect()}
    assert reasons == {0: "header", 3: "bad_amount", 4: "bad_amount", 5: "field_count", 6: "empty", 7: "bad_time"}
    alerts = feeds.transaction_alerts(spark, folder)
    assert [r.offset for r in alerts.collect()] == [1]


def test_sensor_readings_and_alert_boundaries(spark):
    msgs = [wrap("time,settlement"), wrap("2026-03-02 00:00:00.500000,0.5"),
            wrap("2026-03-02 00:00:01.000000,-0.5"), wrap("2026-03-02 00:00:02.000000,0.4999"),
            wrap("2026-03-02 00:00:03.000000,NaN?"), wrap("2026-03-02 00:00:04.000000,1,2")]
    folder = feed_tables(spark, "settlement", msgs)
    got = {r.offset: (r.epoch_seconds, r.value) for r in feeds.settlement_readings(spark, folder).collect()}
    base = int(T0.timestamp())
    assert got == {1: (base, 0.5), 2: (base + 1, -0.5), 3: (base + 2, 0.4999)}
    assert sorted(r.offset for r in feeds.settlement_alerts(spark, folder).collect()) == [1, 2]


def test_trip_distance_nulls_on_bad_coordinates(spark):
    head = "ride_id,t,s,e,a,b,m"
    good = "r1,t,s,e,a,b,m,0,0,0,1"
    msgs = [wrap(head + ",start_lat,start_lng,end_lat,end_lng"), wrap(good), wrap("r2,t,s,e,a,b,m,,0,0,1"),
            wrap("r3,t,s,e,a,b,m,91,0,0,1"), wrap("r4,t,s,e,a,b,m,NA,0,0,1"), wrap("r5,short")]
    folder = feed_tables(spark, "bike_trips", msgs)
    got = {r.ride_id: r.distance_km for r in feeds.trip_distance_stream(spark, folder).collect()}
    assert got == {"r1": 111.195, "r2": None, "r3": None, "r4": None}


def test_catalog_year_first_run_in_range(spark):
    msgs = [wrap("Title 2005,Au,120,1998,978000000000000000000,9.99"), wrap("No,Year,12,,97,1.0"),
            wrap("Old,Au,300,1850,1,2.0")]
    folder = feed_tables(spark, "catalog_lines", msgs)
    assert {r.offset: r.year for r in feeds.catalog_year_extract(spark, folder).collect()} == {0: "2005"}
    wide = {r.offset: r.year for r in feeds.catalog_year_table(spark, folder, year_begin=1800).collect()}
    assert wide == {0: "2005", 2: "1850"}


def ledger_tables(spark, rows):
    data = [(i + 1, card, "n", "0001", amt, "in", T0 + dt.timedelta(seconds=s))
            for i, (card, s, amt) in enumerate(rows)]
    df = spark.createDataFrame(data, "txn_id long, card string, holder_name string, id_number string, "
                                     "amount int, direction string, ts timestamp")
    return tables(spark, card_ledger=df.unionByName(df.limit(2)))  # repeated deliveries


def test_rapid_boundaries_and_pairs(spark):
    rows = [("A", 0, 50), ("A", 600, 1500), ("A", 1201, 99), ("A", 1801, 1001),
            ("B", 0, 10), ("B", 100, 2000),
            ("C", 0, 5), ("C", 601, 5), ("C", 1202, 5)]
    folder = ledger_tables(spark, rows)
    rapid = sorted(r.txn_id for r in ledger.rapid_transactions(spark, folder).collect())
    assert rapid == [2, 4]
    assert ledger.small_then_large_pairs(spark, folder).count() == 0
    rows2 = [("A", 0, 1), ("A", 10, 50), ("A", 20, 1001), ("A", 30, 100), ("A", 40, 5000)]
    got = sorted((r.txn_id, r.pair_start_txn) for r in ledger.small_then_large_pairs(spark, ledger_tables(spark, rows2)).collect())
    assert got == [(2, 2), (3, 2)]
    big = sorted(r.amount for r in ledger.large_transactions(spark, ledger_tables(spark, rows2)).collect())
    assert big == [5000]


def test_alert_stream_equals_batch_over_many_batches(spark, tmp_path):
    import os
    msgs = [wrap(f"{i:04d},N{i},{i:06d},{4990 + i},in,2026-03-02 00:00:{i:02d}") for i in range(20)]
    rows = [("transactions", i % 2, i, T0 + dt.timedelta(seconds=i), None, v.encode()) for i, v in enumerate(msgs)]
    schema = "topic string, partition int, offset long, ts timestamp, key binary, value binary"
    folder = tmp_path / "tables"
    table = folder / "feed_messages.parquet"
    df = spark.createDataFrame(rows, schema)
    for part in range(4):  # four files, one micro-batch each
        df.filter(F.col("offset") % 4 == part).coalesce(1).write.mode("append").parquet(str(table))
    batch = sorted(r.offset for r in feeds.valid(
        feeds.parse_transactions(feeds.feed(spark, str(folder), "transactions")), ["offset", "amount"])
        .filter("amount >= 5000").collect())
    stream = sorted(r.offset for r in feeds.transaction_alerts(spark, str(folder), max_files_per_trigger=1).collect())
    assert batch == stream == list(range(10, 20))
    assert os.path.isdir(table)
