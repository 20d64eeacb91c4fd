"""Sources, sinks and streams: exact round trips and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from flowframe.plans import feeds, ledger, purchases
from flowframe.sources import avro, files
from tests.helpers import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def test_avro_round_trip_with_nulls(spark):
    rows = [(1, T0, "shop, \"one\"", 1.5), (2, T0 + dt.timedelta(microseconds=7), "ünï", None), (3, T0, "", -0.25)]
    df = spark.createDataFrame(rows, "purchase_id long, ts timestamp, name string, price float")
    schema = avro.avro_schema(df, "Purchase", nullable={"price"})
    enc = avro.encode(df, schema, keep=["purchase_id"])
    back = avro.decode(enc, schema, ddl="purchase_id bigint, ts timestamp, name string, price float")
    assert sorted(back.collect()) == sorted(df.collect())


def test_message_round_trips_keep_rows(spark):
    rows = [(1, T0, 'a,"b"', 1.5), (2, T0 + dt.timedelta(milliseconds=3), " lead", None)]
    folder = tables(spark, purchases=spark.createDataFrame(
        rows, "purchase_id long, ts timestamp, name string, price float"))
    expected = sorted(spark.read.parquet(os.path.join(folder, "purchases.parquet")).collect())
    for job in (purchases.purchase_json_messages, purchases.purchase_csv_messages,
                purchases.purchase_avro_messages):
        assert sorted(job(spark, folder).collect()) == expected, job.__name__


def test_ledger_csv_keeps_text_exactly(spark):
    rows = [(1, "0001", "Doe, \"J\"", "00012X", None, " out", T0), (1, "0001", "Doe, \"J\"", "00012X", None, " out", T0)]
    df = spark.createDataFrame(rows, ledger.LEDGER_DDL)
    back = ledger.ledger_csv_export(spark, tables(spark, card_ledger=df))
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_files_with_names(spark):
    folder = tempfile.mkdtemp()
    src = os.path.join(folder, "src")
    spark.createDataFrame([("a b",), ("b",)], "value string").write.text(src)
    out = os.path.join(folder, "out")
    from flowframe.plans.text import count_words_in_text_files
    got = {r.word: r["count"] for r in count_words_in_text_files(spark, src, out, "wc", ".txt").collect()}
    assert got == {"a": 1, "b": 2}
    assert all(n.startswith("wc-") and n.endswith(".txt") for n in os.listdir(out) if not n.startswith((".", "_")))


def record_rows(spark, start, n):
    rows = [("t", 0, i, T0 + dt.timedelta(seconds=i), None, f"v{i}".encode()) for i in range(start, start + n)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, key binary, value binary")


def test_stream_restart_no_loss_no_repeat(spark):
    base = tempfile.mkdtemp()
    landing, sink = os.path.join(base, "landing"), os.path.join(base, "sink")
    first = record_rows(spark, 0, 5)
    first.unionByName(first.limit(2)).write.mode("append").parquet(landing)
    assert feeds.consume_records(spark, landing, sink).count() == 5
    record_rows(spark, 5, 4).unionByName(record_rows(spark, 4, 1)).write.mode("append").parquet(landing)
    out = feeds.consume_records(spark, landing, sink)
    offsets = sorted(r.offset for r in out.collect())
    assert offsets == list(range(9))


def test_json_round_trip_infers_bigint(spark):
    folder = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "x", None), (2, None, 2.5)], "a int, b string, c double")
    files.write_json_lines(df, os.path.join(folder, "j"))
    back = files.read_json_lines(spark, os.path.join(folder, "j"))
    assert dict(back.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    assert sorted(back.select("a", "b", "c").collect()) == sorted(df.collect())
