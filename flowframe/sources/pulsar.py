"""Pulsar topics through the Pulsar connector for Spark, when installed.

Only the option mapping lives here; the transport is the connector's
(``format("pulsar")``).  Reading starts at the latest message unless told
otherwise and is unbounded; writing relays rows round-robin (no key) with at
least once delivery through the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(service_url: str, admin_url: str, topic: str, start: str = "latest") -> dict[str, str]:
    return {"service.url": service_url, "admin.url": admin_url, "topic": topic, "startingOffsets": start}


def write_options(service_url: str, admin_url: str, topic: str) -> dict[str, str]:
    return {"service.url": service_url, "admin.url": admin_url, "topic": topic}


def read(spark: SparkSession, service_url: str, admin_url: str, topic: str, start: str = "latest") -> DataFrame:
    """Messages of a Pulsar topic as a stream with ``value`` as text."""
    df = spark.readStream.format("pulsar").options(**read_options(service_url, admin_url, topic, start)).load()
    return df.selectExpr("CAST(value AS STRING) AS value", "__publishTime AS ts")


def write(df: DataFrame, service_url: str, admin_url: str, topic: str, checkpoint: str):
    """Relay a stream's ``value`` column to a Pulsar topic; returns the query."""
    return (df.select("value").writeStream.format("pulsar")
              .options(**write_options(service_url, admin_url, topic))
              .option("checkpointLocation", checkpoint).start())
