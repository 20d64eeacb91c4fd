"""Mixing sources to target weights by Poisson replication.

Each document is repeated a number of times that is Poisson distributed around
its source's repetition rate, so whole sources meet their weights without any
count being passed between documents.  The number is found by inverting the
distribution at a uniform value that a hash of the document and a seed gives:
another run, or another try of a lost task, repeats the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.session import written
from flowframe.tables import read_table

#: A larger rate is the sum of several draws with smaller ones, as sums of Poisson numbers are Poisson.
_MOST_PER_DRAW = 8.0
#: Beyond this count the rest of the distribution is below what a hash can tell apart.
_MOST_COUNT = 50


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                     flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often a document of each source is to appear on average.

    The mixture has about ``size`` times as many documents as ``docs``.  A
    source's share is its weight's, or without weights proportional to its number
    of documents to the power ``flatten``, which moves all sources towards equal
    shares.  A source without a weight has rate 0.  Null is a source like any
    other, with the weight of the key ``None``.
    """
    counts = written(docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n")),
                     "source-counts")
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
        weighted = counts.withColumn("weight", weight)
    total = weighted.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))  # one row
    rate = F.try_divide(F.lit(float(size)) * F.col("all_n") * F.col("weight"), F.col("all_weight") * F.col("n"))
    return written(weighted.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate")),
                   "repetition-rates")


def poisson_limits(rate: Column) -> Column:
    """The distribution function of a Poisson number at 0, 1, 2 and so on: the count is how many limits a uniform value has passed."""
    first = F.exp(-rate)
    begin = F.struct(first.alias("p"), F.array(first).alias("limits"))
    step = lambda state, k: F.struct(
        (state["p"] * rate / k).alias("p"),
        F.concat(state["limits"], F.array(F.element_at(state["limits"], -1) + state["p"] * rate / k)).alias("limits"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_COUNT)), begin, step, lambda state: state["limits"])


def mix_sources(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 1) -> DataFrame:
    """Each document as often as its draw says, in a random order over the whole result.

    rates: ``(source, rate)``.  The columns are those of ``docs`` and ``copy_no``,
    from 1; a column of that name is replaced.  Rows that repeat both id and text are
    drawn alike; others, with or without an id, each for themselves.  A source that
    ``rates`` lacks is left out.  No rows give no rows.
    """
    # The whole row in one column: no column of docs can clash with those of the draw.
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "copy_no"]).alias("doc"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
                       F.col(source_col).cast("string").alias("source"))
    draws = F.greatest(F.ceil(F.col("rate") / _MOST_PER_DRAW), F.lit(1)).cast("int")
    by_source = (rates.where("rate > 0").select(F.col("source").alias("of"), "rate", draws.alias("draws"))
                 .withColumn("limits", poisson_limits(F.col("rate") / F.col("draws"))))
    uniform = lambda draw: (F.shiftrightunsigned(F.xxhash64(F.col("row"), F.lit(seed), draw), 11).cast("double")
                            / F.lit(float(2**53)))
    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0),
                        lambda total, draw: total + F.size(F.filter("limits", lambda limit: limit <= uniform(draw))))
    copies = (rows.join(by_source, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("count", count).where("count > 0")
              .select("doc", "row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy_no")))
    place = F.xxhash64(F.lit(seed), F.col("row"), F.col("copy_no"))
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("doc.*", "copy_no"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with its sources moved towards equal shares, shuffled."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(docs))
