"""Topic records (Kafka's row layout) as a source and a sink.

A topic record is ``topic, partition, offset, ts, key, value``.  When the Kafka
connector is on the classpath the functions use it; otherwise a folder of
Parquet files with the same layout stands in for the topic, which is also how
recorded feeds are replayed.  Decoding and encoding of payloads are ordinary
column expressions, kept apart from the transport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_DDL = ("topic string, partition int, offset bigint, ts timestamp, "
              "key binary, value binary")


def kafka_available(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def read_topic(spark: SparkSession, topics: str | list[str], *, folder: str | None = None,
               kafka: dict[str, str] | None = None, streaming: bool = False,
               starting: str = "earliest") -> DataFrame:
    """Records of one or more topics, as batch or stream.

    ``kafka`` holds connector options (``kafka.bootstrap.servers`` ...); reading
    starts at ``starting`` (earliest, latest or a JSON offset map) and a stream
    resumes from its checkpoint.  Without ``kafka`` the records come from
    ``folder``, which can only be read from its earliest record.
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    if kafka:
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka").options(**kafka).option("subscribe", ",".join(names))
              .option("startingOffsets", starting).load())
        return df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                         "key", "value")
    if starting != "earliest":
        raise ValueError(f"a folder of records can't be read from {starting!r}, only from 'earliest'")
    if streaming:
        df = spark.readStream.schema(RECORD_DDL).parquet(folder)
    else:
        df = spark.read.schema(RECORD_DDL).parquet(folder)
    return df.filter(F.col("topic").isin(names))


def records(df: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic from a DataFrame of records."""
    return df.filter(F.col("topic") == F.lit(topic))


def publish(df: DataFrame, topic: str, *, key: Column | None, value: Column,
            folder: str | None = None, kafka: dict[str, str] | None = None,
            partitions: int = 3, order_by: list[str] | None = None,
            extra: list[str] | None = None) -> None:
    """Send one message per row.

    Messages with a key go to partition ``hash(key) mod partitions``, so every
    key keeps its order; keyless messages are spread by the row's position.
    ``order_by`` gives the send order within a key.  With ``kafka`` the rows go
    to the broker (at least once); otherwise they are appended to ``folder``
    together with the ``extra`` columns.
    """
    part = (F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int") if key is not None
            else F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int"))
    carried = list(dict.fromkeys((extra or []) + (order_by or [])))
    out = df.select(F.lit(topic).alias("topic"), part.alias("partition"),
                    (key if key is not None else F.lit(None).cast("binary")).alias("key"),
                    value.alias("value"), *carried)
    if order_by:
        # Order matters per key only: every key's messages are sent by one
        # task in order, while keys spread over all tasks (not just one task
        # per topic partition).
        by = [F.col("key")] if key is not None else [F.col("partition")]
        out = out.repartition(*by).sortWithinPartitions(*by, *order_by)
    if kafka:
        out.select("topic", "key", "value").write.format("kafka").options(**kafka).save()
        return
    out.drop(*[c for c in (order_by or []) if c not in (extra or [])]).write.mode("append").parquet(folder)
