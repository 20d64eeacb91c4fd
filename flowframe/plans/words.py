"""Generated word-id streams (table ``word_ids``): dictionary lookup, running
word counts as a stream, and a bounded random-integer generator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.session import scratch_dir
from flowframe.streaming.runner import run_available
from flowframe.tables import read_table, read_table_stream

# The default dictionary, in id order (id 0 first); every job takes another one.
WORDS = ["apple", "bridge", "candle", "desert", "engine", "forest", "garden", "harbour", "island",
         "jacket", "kettle", "lantern", "meadow", "needle", "orchard", "pepper", "quarry", "river"]


def lookup(word_id: F.Column, words: list[str] = WORDS) -> F.Column:
    """Dictionary entry at a zero-based id; null when the id is null,
    negative or beyond the dictionary (a literal array, no join)."""
    return F.get(F.array(*[F.lit(w) for w in words]), word_id)


def word_id_lookup(spark: SparkSession, tables_dir: str, words: list[str] = WORDS) -> DataFrame:
    """Each generated word id with its dictionary word."""
    ids = read_table(spark, tables_dir, "word_ids")
    return ids.select("seq", "word_id", lookup(F.col("word_id"), words).alias("word"))


WORD_ID_LOOKUP_SQL = "SELECT seq, word_id, CASE WHEN word_id BETWEEN 0 AND 17 THEN " + \
    "(ARRAY[" + ", ".join(f"'{w}'" for w in WORDS) + "])[word_id + 1] END AS word FROM word_ids"


def word_counts_stream(ids: DataFrame) -> DataFrame:
    """Running count per word over ids in 0..17 (an updating aggregate)."""
    return (ids.filter(F.col("word_id").between(0, len(WORDS) - 1))
               .select(lookup(F.col("word_id")).alias("word"))
               .groupBy("word").agg(F.count("*").alias("count")))


def generated_word_count_stream(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Running word counts over the word-id stream, emitted after every row.

    A keyed stateful processor keeps each word's count between micro-batches
    and emits ``seq, word, count`` for every input row (the update stream);
    the final count of a word is its largest.
    """
    from flowframe.streaming.runner import use_rocksdb_state
    from flowframe.streaming.stateful import RunningTotal
    use_rocksdb_state(spark)
    base = sink_dir or scratch_dir(spark, "word-count-stream")
    ids = read_table_stream(spark, tables_dir, "word_ids")
    words = (ids.filter(F.col("word_id").between(0, len(WORDS) - 1))
                .select("seq", lookup(F.col("word_id")).alias("word"), F.lit(1).alias("one")))
    updates = (words.groupBy("word")
               .transformWithStateInPandas(RunningTotal("word", "seq", "one", "count"),
                                           "seq bigint, word string, count double", "Append", "None"))
    out = os.path.join(base, "updates")
    run_available(updates, os.path.join(base, "checkpoint"), path=out)
    log = spark.read.schema("seq bigint, word string, count double").parquet(out)
    return log.groupBy("word").agg(F.max("count").cast("bigint").alias("count"))


GENERATED_WORD_COUNT_STREAM_SQL = WORD_ID_LOOKUP_SQL.replace(
    "SELECT seq, word_id, ", "SELECT word, count(*)::BIGINT AS count FROM (SELECT ") + \
    " WHERE word_id BETWEEN 0 AND 17) GROUP BY word"


def bounded_values(key: F.Column, low: int, high: int, seed: int) -> F.Column:
    """A pseudo-random integer in ``[low, high]`` fixed by ``(key, seed)``, so
    the value does not depend on partitioning or retries."""
    return (F.lit(low) + F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(high - low + 1))).cast("int")


def generated_stream(spark: SparkSession, tables_dir: str, rows_per_second: int = 5, low: int = 0,
                     high: int = 17, seed: int = 7) -> DataFrame:
    """Random integers in ``[low, high]`` at a fixed rate, one per word-id
    record: ``seq``, ``emit_time`` (start + seq / rate) and ``value``."""
    ids = read_table(spark, tables_dir, "word_ids")
    return ids.select(
        "seq", (F.timestamp_seconds(F.col("seq") / F.lit(rows_per_second))).alias("emit_time"),
        bounded_values(F.col("seq"), low, high, seed).alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int = 5, low: int = 0, high: int = 17,
                seed: int = 7) -> DataFrame:
    """Unbounded stream of integers in ``[low, high]`` at ``rows_per_second``
    from Spark's rate source."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
                 .select(F.col("value").alias("seq"), F.col("timestamp").alias("emit_time"),
                         bounded_values(F.col("value"), low, high, seed).alias("value")))


def word_id_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update stream of the word counts as a table: after every word-id
    row (seq order) with an id in the dictionary, that word's count so far.
    A segmented running count, so a frequent word is counted in parallel."""
    from flowframe.operators.scan import Running, adaptive_segment, keyed_running
    ids = read_table(spark, tables_dir, "word_ids")
    words = (ids.filter(F.col("word_id").between(0, len(WORDS) - 1))
                .select("seq", lookup(F.col("word_id")).alias("word")))
    counted = keyed_running(words, ["word"], ["seq"], adaptive_segment(words, ["word"], F.col("seq")),
                            count=Running("count", F.lit(1)))
    return counted.select("seq", "word", F.col("count").cast("bigint"))


WORD_ID_RUNNING_COUNT_SQL = """
SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM (""" + WORD_ID_LOOKUP_SQL + """) WHERE word IS NOT NULL
"""
