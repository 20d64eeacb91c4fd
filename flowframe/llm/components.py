"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowframe.session import written


def _follow(pointers: DataFrame) -> DataFrame:
    """Point every node of ``(node, parent)`` at the end of its chain, doubling the steps each time.

    Parents are smaller than their nodes, so no chain is a circle."""
    while True:
        up = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        pointers = written(pointers.join(up, "parent", "left")
                           .select("node", F.coalesce("grandparent", "parent").alias("parent"),
                                   F.col("grandparent").isNotNull().alias("moved")), "pointers")
        moved = not pointers.where("moved").isEmpty()
        pointers = pointers.drop("moved")
        if not moved:
            return pointers


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that reaches a smaller one; root is the smallest.

    In each round every node joins its smallest neighbour, if that is smaller,
    and the links between what has become one disappear.
    """
    roots = None
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = _follow(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
                          .where("parent < node"))
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            moved = roots.join(parents.select(F.col("node").alias("root"), "parent"), "root", "left")
            new = parents.join(roots, "node", "left_anti")
            roots = written(moved.select("node", F.coalesce("parent", "root").alias("root"))
                            .union(new.select("node", F.col("parent").alias("root"))), "roots")
        for end in ("a", "b"):
            links = (links.join(parents.select(F.col("node").alias(end), "parent"), end, "left")
                     .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
