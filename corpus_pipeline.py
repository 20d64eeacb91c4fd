"""From raw documents to token ids: language, duplicates, mixture, segmentation.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables, and returns what it keeps.  Between stages the documents are
written, so a stage starts from files and a lost executor costs no earlier work.
Every stage takes an empty table, missing and repeated ids, null texts and further
columns, which all but the last pass on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.llm.exact_dedup import exact_copies
from flowframe.llm.language import held_out, identify, learn
from flowframe.llm.mixture import mix_sources, repetition_rates
from flowframe.llm.near_dedup import near_copies
from flowframe.llm.sentencepieces import with_pieces
from flowframe.session import written
from flowframe.tables import read_table


def _as_one(docs: DataFrame) -> Column:
    """The whole row in one column, so that no column of its own clashes with those of a stage."""
    return F.struct(*[F.col(c) for c in docs.columns]).alias("doc")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    Without labelled documents no language is known, and none stays.
    """
    model = learn(docs.where(~held_out("doc_id")))
    return docs.select(_as_one(docs), identify(model)("text").alias("found")).where("NOT found.rejected").select("doc.*")


def _one_of_each(docs: DataFrame, copies: Callable[..., DataFrame], group: str) -> DataFrame:
    """The row with the smallest id of each ``group`` that ``copies`` finds, whether ids are missing or repeated.

    While groups are looked for, every row has a number of its own for an id.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), _as_one(docs)), "numbered")
    groups = copies(rows, id_col="row", text_col="doc.text").select(F.col("doc_id").alias("row"), group)
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    kept = (groups.join(ids, "row").groupBy(group)
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; null and empty texts are one text."""
    return _one_of_each(docs, exact_copies, "keep_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles; texts without words all stay."""
    return _one_of_each(docs, near_copies, "component_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources come closer to equal shares, and shuffle them."""
    return mix_sources(docs.select(_as_one(docs)), repetition_rates(docs), id_col="doc.doc_id", source_col="doc.source",
                       text_col="doc.text").select("doc.*")


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_pieces(docs, model, into="_pieces").select(
        "doc_id", "lang", "source", F.col("_pieces.ids").alias("ids"), F.col("_pieces.decoded").alias("decoded"))


STAGES = [
    ("known language", known_language),
    ("without copies", without_copies),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("segmented", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
