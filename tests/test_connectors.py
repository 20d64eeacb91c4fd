"""Declared tables, literal and pandas inputs, routed sinks and connector options."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowframe.sources import declared, pulsar, sinks, topic


def test_values_pandas_and_declared_csv(spark):
    lookup = declared.values(spark, [(1, "x"), (2, "y")])
    assert dict(lookup.dtypes) == {"_1": "bigint", "_2": "string"}
    pdf = pd.DataFrame({"a": [0.5, 1.5], "b": [2.0, None]})
    assert declared.from_pandas(spark, pdf, "a double, b double").toPandas().equals(pdf)
    folder = tempfile.mkdtemp()
    spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string").write.csv(os.path.join(folder, "t"))
    t = declared.declare_table(spark, "declared_t", "csv", os.path.join(folder, "t"), "k INT, v STRING")
    assert sorted(tuple(r) for r in t.collect()) == [(1, "a"), (2, "b")]


def test_routes_for_batch_and_stream(spark):
    folder = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "ab")], "id long, s string")
    routes = {"small": F.col("id") <= 2, "has_a": F.col("s").contains("a")}
    sinks.write_routes(df, routes, os.path.join(folder, "batch"))
    got = {n: sorted(r.id for r in spark.read.parquet(os.path.join(folder, "batch", n)).collect()) for n in routes}
    assert got == {"small": [1, 2], "has_a": [1, 3]}
    src = os.path.join(folder, "src")
    df.write.parquet(src)
    stream = spark.readStream.schema("id long, s string").parquet(src)
    sinks.write_routes(stream, routes, os.path.join(folder, "stream"), checkpoint=os.path.join(folder, "cp"))
    got = {n: sorted(r.id for r in spark.read.parquet(os.path.join(folder, "stream", n)).collect()) for n in routes}
    assert got == {"small": [1, 2], "has_a": [1, 3]}


def test_pulsar_option_mapping():
    opts = pulsar.read_options("pulsar://h:6650", "http://h:8080", "t")
    assert opts == {"service.url": "pulsar://h:6650", "admin.url": "http://h:8080", "topic": "t",
                    "startingOffsets": "latest"}
    assert "startingOffsets" not in pulsar.write_options("pulsar://h:6650", "http://h:8080", "t")


def test_generated_rows_and_stream_text_parts(spark):
    from flowframe.sources import files
    gen = declared.generated_rows(spark, 50, {"word_id": (0, 17)}, seed=3)
    again = declared.generated_rows(spark, 50, {"word_id": (0, 17)}, seed=3).repartition(7)
    assert sorted(gen.collect()) == sorted(again.collect())
    assert all(0 <= r.word_id <= 17 for r in gen.collect())
    folder = tempfile.mkdtemp()
    src = os.path.join(folder, "src")
    spark.createDataFrame([("a",), ("b",)], "value string").write.parquet(src)
    stream = spark.readStream.schema("value string").parquet(src)
    out = os.path.join(folder, "out")
    files.stream_text_parts(stream, out, os.path.join(folder, "cp"), "words", ".txt")
    names = [n for d in os.listdir(out) for n in os.listdir(os.path.join(out, d)) if n.startswith("words-")]
    assert names and all(n.endswith(".txt") for n in names)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]


def test_fetched_results(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(20)], "a long, b string").repartition(3)
    assert sorted(map(tuple, sinks.fetch(df))) == sorted((i, str(i)) for i in range(20))
    assert sorted(sinks.fetch(df, as_pandas=True)["a"]) == list(range(20))


def test_folder_of_records_begins_at_its_earliest(spark, tmp_path):
    spark.createDataFrame([("t", 0, 1, None, None, b"x"), ("u", 0, 1, None, None, b"y")], topic.RECORD_DDL).write.parquet(str(tmp_path / "t"))
    assert [bytes(r.value) for r in topic.read_topic(spark, "t", folder=str(tmp_path / "t")).collect()] == [b"x"]
    with pytest.raises(ValueError, match="latest"):
        topic.read_topic(spark, "t", folder=str(tmp_path / "t"), starting="latest")
