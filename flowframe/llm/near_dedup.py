"""Near-duplicates by SuperMinHash signatures, banding, exact verification and grouping.

1. A pass over the texts gives each document the size and digest of its set of
   shingles, and one hash for each band of its signature.  Documents with equal
   sets are linked as they are; from here on one document stands for each set.
2. Sets that share the hash of a band lie in the same bucket.  Only those sets
   are made again, in full.
3. The number of shingles that a set shares with no other bounds its similarity
   to all others.  Most sets that are merely related drop out here, before any
   pair is looked at.
4. In each bucket the most typical sets are compared with the rest, and what
   they link is joined.  Sets that are joined need no comparison with each other,
   so a bucket of thousands of copies takes one comparison for each copy.  This
   goes on, with more sets in each round, until every bucket is one group or all
   pairs between its groups have been compared or ruled out by the bound.

All links are confirmed on the full sets.  A pair at the threshold itself escapes
all bands with a probability of at most ``MISS``, and closer pairs more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowframe.llm.components import smallest_reachable
from flowframe.llm.shingles import mix, shingle_sets
from flowframe.llm.superminhash import signatures
from flowframe.session import written
from flowframe.tables import read_table

SLOTS = 128
MISS = 1e-4


def band_rows(percent: int, slots: int = SLOTS, miss: float = MISS) -> int:
    """The most rows a band can have so that pairs at the threshold still meet in a band."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** (slots // (rows + 1)) <= miss:
        rows += 1
    return rows


def _digests(owner: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums for each set that don't depend on its order."""
    ends = np.cumsum(sizes)
    out = []
    for seed in (0x2545F4914F6CDD1D, 0x6A09E667F3BCC909):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(seed)), dtype=np.uint64)))
        out.append((sums[ends] - sums[ends - sizes]).view(np.int64))
    return out


def _sketch(batches: Iterator[pa.RecordBatch], width: int, rows: int) -> Iterator[pa.RecordBatch]:
    bands = SLOTS // rows
    for batch in batches:
        for first, count, owner, shingles in shingle_sets(batch.column(1), width):
            sizes = np.bincount(owner, minlength=count)
            values = signatures(owner, shingles, count, SLOTS)
            hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), (count, bands))
            for i in range(rows):
                hashes = mix(hashes + values[:, i:bands * rows:rows])
            low, high = _digests(owner, shingles, sizes)
            ends = np.arange(0, count * bands + 1, bands, dtype=np.int32)
            yield pa.record_batch([batch.column(0).slice(first, count), batch.column(2).slice(first, count),
                                   pa.array(sizes.astype(np.int64)), pa.array(low), pa.array(high),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64).ravel()))],
                                  ["doc_id", "text_hash", "n_shingles", "set_low", "set_high", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, count, owner, shingles in shingle_sets(batch.column(1), width):
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=count)))).astype(np.int32)
            yield pa.record_batch([batch.column(0).slice(first, count),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))],
                                  ["id", "shingles"])


def _may_link(percent: int, a: str, b: str) -> str:
    """Whether two sets of a bucket can be similar enough, from numbers alone.

    Of a set's n shingles, own are in no other set, and near are in the bucket's
    first pivot.  Two sets have in common at most the smaller near, and of the
    shingles outside the pivot the smaller number that are not a set's own.
    """
    shared = (f"least({a}.n - {a}.own, {b}.n - {b}.own, CASE WHEN {a}.near IS NOT NULL AND {b}.near IS NOT NULL THEN "
              f"least({a}.near, {b}.near) + least({a}.n - {a}.near - {a}.own, {b}.n - {b}.near - {b}.own) END)")
    return f"100 * {shared} >= {percent} * ({a}.n + {b}.n - {shared})"


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with the number of common shingles of their full sets, and whether that links them."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return written(pairs.withColumn("common", common).select("a", "b", "common", F.expr(
        f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)").alias("linked")), "compared")


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` of the sets that link to a smaller one; members: (bucket, id, n, own)."""
    labels, links, compared = None, None, 1
    members = (members.join(members.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id")
               .withColumn("near", F.lit(None).cast("long")))
    columns = ["bucket", "id", "n", "own", "buckets"]
    while True:
        # The most typical member, with the smallest share of shingles of its own, names the bucket's main group.
        state = members.withColumn("group", F.col("id")) if labels is None else (
            members.join(labels.select(F.col("node").alias("id"), "root"), "id", "left")
            .withColumn("group", F.coalesce("root", "id")).drop("root"))
        state = state.withColumn("rarity", F.expr("own / n"))
        open_buckets = (state.groupBy("bucket")
                        .agg(F.min("group").alias("low"), F.max("group").alias("high"),
                             F.min(F.struct("rarity", "id", "group")).alias("typical"))
                        .where("low < high").select("bucket", F.col("typical.group").alias("main")))
        state = written(state.join(open_buckets, "bucket"), "open-buckets")
        if state.isEmpty():
            return labels if labels is not None else smallest_reachable(
                members.select(F.col("id").alias("a"), F.col("id").alias("b")))
        # At first the typical ones; then those outside the main group, which are fewer.
        by = Window.partitionBy("bucket").orderBy(
            *([] if labels is None else [F.col("group") == F.col("main")]), "rarity", "id")
        pivots = written(state.withColumn("turn", F.row_number().over(by)).where(f"turn <= {compared}").drop("turn"),
                         "pivots")
        # A pair that shares several buckets has its turn in one of them.
        once = "TRUE" if labels is None else "array_min(array_intersect(p.buckets, m.buckets)) = p.bucket"
        pairs = (pivots.alias("p").join(state.alias("m"), F.expr(
            f"p.bucket = m.bucket AND p.group <> m.group AND {_may_link(percent, 'p', 'm')} AND {once}"))
            .select(F.least("p.id", "m.id").alias("a"), F.greatest("p.id", "m.id").alias("b")).distinct())
        found = _compared(pairs, sets, percent)
        new = found.where("linked").select("a", "b")
        links = written(new if links is None else links.union(new), "links")
        rest = state.join(pivots.select("bucket", "id"), ["bucket", "id"], "left_anti").select(
            *columns, "near")
        if labels is None:
            rest = (rest.drop("near").join(pivots.select("bucket", F.col("id").alias("pivot")), "bucket")
                    .withColumn("a", F.least("id", "pivot")).withColumn("b", F.greatest("id", "pivot"))
                    .join(found.select("a", "b", F.col("common").alias("near")), ["a", "b"], "left")
                    .select(*columns, "near"))
        members = written(rest, "members")
        labels = smallest_reachable(links)
        compared *= 16


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if 100 * common shingles >= percent * all their
    shingles, for sets of distinct ``width``-word shingles.  component_id is the
    smallest id that links lead to, and that document is kept.  Texts that are
    null or have no word have no shingle, are linked with nothing and kept.  A
    text shorter than a shingle is one shingle.  Rows that repeat an id count as
    documents of their own with that id; a row without an id is linked with
    nothing.  Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(text_col)).alias("text_hash"))
    rows = band_rows(percent)
    sketches = written(texts.mapInArrow(
        partial(_sketch, width=width, rows=rows),
        "doc_id long, text_hash long, n_shingles long, set_low long, set_high long, bands array<long>"), "sketches")
    equal = ["set_low", "set_high", "n_shingles"]
    # Each distinct set has a number of its own, in the order of the ids, as documents may repeat an id.
    sets = written(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*equal)
                   .agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("first"), F.count("*").alias("copies"))
                   .select(*equal, "first.*", "copies").orderBy("doc_id", "text_hash")
                   .withColumn("id", F.monotonically_increasing_id()), "distinct-sets")

    hashes = sets.select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("n"))
    shared = hashes.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = written(hashes.join(shared, "bucket", "left_semi"), "bucket-members")

    candidates = sets.join(members.select("id").distinct(), "id", "left_semi").select("id", "doc_id", "text_hash")
    full = written(texts.join(candidates, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
                   .select("id", "text").mapInArrow(partial(_shingles, width=width), "id long, shingles array<long>"),
                   "candidate-sets")
    alone = (full.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
             .groupBy("id").agg(F.count("*").alias("own")))
    members = (members.join(alone, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
               .where(f"100 * (n - own) >= {percent} * n"))
    roots = _groups(written(members, "members"), full, percent)

    groups = written(sets.join(roots.withColumnRenamed("node", "id"), "id", "left")
                     .where("copies > 1 OR root IS NOT NULL")
                     .select(*equal, F.coalesce("root", "id").alias("id"))
                     .join(sets.select("id", F.col("doc_id").alias("root")), "id").drop("id"), "groups")
    return (sketches.drop("bands", "text_hash").join(groups, equal, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), width=3, percent=85)
