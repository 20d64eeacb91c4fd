"""Which records of a topic have been seen, as ranges of offsets.

A consumer that remembers every record needs more and more state.  Offsets of a topic
partition come almost without gaps, so ranges say the same in a few rows: one for
each stretch without a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, adaptive_segment, keyed_running
from flowframe.operators.windows import dynamic_sessions

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long"


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offsets lie in none of the ranges, each once."""
    ranges = seen.select(*PARTITION, F.col("first").alias("offset"), F.lit(0).alias("__kind"), F.col("last").alias("__last"))
    both = (records.dropDuplicates([*PARTITION, "offset"]).withColumn("__kind", F.lit(1))
            .unionByName(ranges, allowMissingColumns=True))
    found = keyed_running(both, PARTITION, ["offset", "__kind"], adaptive_segment(both, PARTITION, F.col("offset")),
                          __until=Running("max", F.col("__last")))
    return found.where((F.col("__kind") == 1) & (F.col("__until").isNull() | (F.col("offset") > F.col("__until")))).select(records.columns)


def with_offsets(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges with the offsets of the records added; ranges that meet become one."""
    new = records.select(*PARTITION, F.col("offset").alias("first"), F.col("offset").alias("last"))
    ranges = seen.unionByName(new)
    # Each range covers the offsets up to the one after its last, so neighbours touch.
    joined = dynamic_sessions(ranges, PARTITION, "first", "last", F.col("last") + 1 - F.col("first"),
                              adaptive_segment(ranges, PARTITION, F.col("first")), "start")
    return joined.groupBy(*PARTITION, "start").agg(F.max("last").alias("last")).select(*PARTITION, F.col("start").alias("first"), "last")
