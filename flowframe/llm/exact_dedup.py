"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition makes one run of (digest, smallest id, copies).  Runs are
merged ``fan_in`` at a time, round after round, until one is left.  The runs
that meet in a round are spread over all tasks by digest, and every round leaves
one row for a digest in each merged run, so a text with any number of copies
never brings more than ``fan_in`` rows together after the first round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.session import written
from flowframe.tables import read_table

#: White space that the normal form changes: anything but a single plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_TEXT = ["text_sha256", "n_bytes"]


def even_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal neighbours of sorted runs: the smallest id stays, copies add up.

    The last text of a batch waits for the next batch, which may go on with it.
    """
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
        merged = rows.group_by(["run", *_TEXT], use_threads=False).aggregate(
            [("keep_id", "min"), ("group_size", "sum")])
        merged = merged.rename_columns(["run", *_TEXT, "keep_id", "group_size"]).cast(batch.schema)
        waiting = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if waiting is not None:
        yield from waiting.to_batches()


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: every ``fan_in`` neighbouring runs become one sorted run.

    Entries are equal only if both the digest and the length of the text agree.
    """
    order = ["run", *_TEXT, "keep_id"]
    return (runs.withColumn("run", F.expr(f"run div {fan_in}"))
            .repartition("run", "text_sha256").sortWithinPartitions(*order)
            .mapInArrow(_merge_sorted, runs.schema))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after :func:`even_spaces`.  Of equal
    texts the row with the smallest id is kept.  Null and empty texts are equal.
    Repeated rows with that id are all kept; a row without an id is kept only if
    no equal text has one.  Other columns are ignored; no rows give no rows.
    """
    text = even_spaces(F.col(text_col))
    digests = written(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                  F.spark_partition_id().cast("long").alias("run"),
                                  F.unhex(F.sha2(text, 256)).alias("text_sha256"),
                                  F.octet_length(text).cast("long").alias("n_bytes")), "digests")
    runs = digests.select("run", *_TEXT, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    runs = runs.sortWithinPartitions("run", *_TEXT, "keep_id").mapInArrow(_merge_sorted, runs.schema)
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = merge_runs(runs, fan_in)
        left = -(-left // fan_in)
        if left == 1:
            break
    groups = written(runs.where("group_size > 1").drop("run"), "copy-groups")
    return (digests.drop("run").join(groups, _TEXT, "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.when(F.col("group_size").isNull(), True)
                    .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("text_sha256")).alias("text_sha256")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stands for each document's text, over the whole documents table."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


#: What document_copies returns.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents),
g AS (SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM t JOIN g USING (text_sha256)
"""
