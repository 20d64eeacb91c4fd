"""A trie of conversations: which of them begin with the same turns, and what sharing these would save.

A burst trie.  All conversations begin in one container.  A container with too many
turns bursts: the turns that all its conversations share become nodes of the trie's
head, and the rest is dealt into containers by the next turn's id.  The containers
that remain are sorted, each in one task, and swept into nodes.

Texts are only read once, for their digests.  Of a conversation one row holds all turn
ids, 24 bytes for each turn.  Equal conversations are one row from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowframe.session import written

_NO_TURNS = "CAST(array() AS array<struct<id: binary, words: bigint>>)"
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "sequence binary")
_WORD = "[^ \t\n\x0b\f\r]+"


def turn_sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, sequence, path``: each conversation's turns in order, as ids with word counts, and their digest.

    Turns are equal if role and text are; null counts as empty.  They are taken in the
    order of ``turn``, null first, equal ones in the order of their ids.  ``ids`` names
    conversations (``conv_id``) that are there even if they have no turns.  Turns
    without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32)))
    found = (turns.where("conv_id IS NOT NULL")
             .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_id.alias("id"),
                     F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id", "words"))).alias("path"))
             .withColumn("path", F.transform("path", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words")))))
    if ids is not None:
        named = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = found.join(named, "conv_id", "full").withColumn("path", F.coalesce("path", F.expr(_NO_TURNS)))
    joined = F.array_join(F.transform("path", lambda t: F.hex(t["id"])), "")
    return found.select("conv_id", F.unhex(F.sha2(joined, 256)).alias("sequence"), "path")


def _last(values: str) -> Column:
    return F.get(values, F.size(values) - 1)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one container after another, from its sequences in order.

    A container's first node comes with ``above``, the burst containers that it came from."""
    done: list[list] = [[] for _ in range(9)]
    current, nodes = None, []

    def finish() -> None:
        # Children come after their parents: totals go up from the last node to the first.
        for node in reversed(nodes):
            _, parent, n, first, words, _, n_children, n_leaves, saved = node[:9]
            node[7] = n_leaves = n_leaves or 1
            node[8] = saved = saved + (n - 1) * words
            if parent is not None:
                parent[2] += n
                parent[3] = first if parent[3] is None or first < parent[3] else parent[3]
                parent[6] += 1
                parent[7] += n_leaves
                parent[8] += saved
        for depth, parent, n, first, _, sequence, n_children, n_leaves, saved in nodes:
            for column, value in zip(done, (first, depth, parent and parent[3], n, n_children, n_leaves, saved, sequence,
                                            None if parent else above)):
                column.append(value)

    def rows() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.binary(), pa.list_(pa.binary())]
        names = [c.split()[0] for c in _NODE.split(", ")] + ["above"]
        batch = pa.record_batch([pa.array(column, t) for column, t in zip(done, types)], names)
        for column in done:
            column.clear()
        return batch

    for batch in batches:
        container, above_all, depths, sequences, copies, firsts = (
            batch.column(c).to_pylist() for c in ("container", "above", "depth", "sequence", "n", "first"))
        path = batch.column("path")
        ids, words = (path.flatten().field(k).to_pylist() for k in (0, 1))
        end = 0
        for k, size in enumerate(pc.list_value_length(path).to_pylist()):
            begin, end = end, end + size
            if container[k] != current:
                finish()
                current, above, top = container[k], above_all[k], depths[k]
                nodes = [[top, None, 0, None, words[begin + top - 1] if top else 0, None, 0, 0, 0]]
                open_nodes, before = [nodes[0]], []
            own = ids[begin + top:end]
            same = next((i for i, (x, y) in enumerate(zip(own, before)) if x != y), min(len(own), len(before)))
            del open_nodes[same + 1:]
            for i in range(same, len(own)):
                nodes.append([top + i + 1, open_nodes[-1], 0, None, words[begin + top + i], None, 0, 0, 0])
                open_nodes.append(nodes[-1])
            node, before = open_nodes[-1], own
            node[2], node[3], node[5] = copies[k], firsts[k], sequences[k]
            if len(done[0]) > 20_000:
                yield rows()
    finish()
    yield rows()


def _burst(containers: DataFrame) -> DataFrame:
    """What the sequences of each container share: turns up to the depth ``ends``, and who ends there."""
    same = F.array_position(F.zip_with("low.path", "high", lambda x, y: x["id"].eqNullSafe(y["id"])), False)
    return (containers.groupBy("container", "above", "depth")
            .agg(F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"), F.min(F.struct("path", "sequence")).alias("low"),
                 F.max("path").alias("high"))
            .withColumn("ends", F.when(same == 0, F.size("high")).otherwise(same - 1).cast("long"))
            .select("container", "above", "depth", "ends", "n_convs", "conv_id", (F.size("high") == F.col("ends")).alias("is_leaf"),
                    F.when(F.size("low.path") == F.col("ends"), F.col("low.sequence")).alias("sequence"),
                    F.transform(F.sequence("depth", "ends"), lambda d: F.struct(
                        d.alias("depth"), F.coalesce(F.get("low.path", (d - 1).cast("int"))["words"], F.lit(0)).alias("words"))).alias("chain")))


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst containers, with the totals of all that came from them."""
    own = F.aggregate("chain", F.lit(0).cast("long"), lambda total, d: total + d["words"]) * (F.col("n_convs") - 1)
    parts = (tops.select("above", "n_leaves", "saved_tokens")
             .unionByName(heads.select("above", F.col("is_leaf").cast("long").alias("n_leaves"), own.alias("saved_tokens"))))
    below = (parts.select(F.posexplode("above").alias("place", "container"), F.size("above").alias("n"), "n_leaves", "saved_tokens")
             .groupBy("container").agg(F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below"),
                                       F.sum((F.col("place") == F.col("n") - 1).cast("long")).alias("children")))
    upwards = Window.partitionBy("container").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    at_end, at_top = F.col("depth") == F.col("ends"), F.col("depth") == F.col("top")
    return (heads.join(below, "container", "left").withColumnRenamed("depth", "top")
            .select("*", F.explode("chain").alias("node")).select("*", "node.depth", "node.words")
            .select("conv_id", "depth", F.when(~at_top, F.col("conv_id")).alias("parent_conv_id"), "n_convs",
                    F.when(at_end, F.coalesce("children", F.lit(0))).otherwise(1).alias("n_children"),
                    (F.coalesce("leaves_below", F.lit(0)) + F.col("is_leaf").cast("long")).alias("n_leaves"),
                    (F.coalesce("saved_below", F.lit(0)) + F.sum(F.col("words") * (F.col("n_convs") - 1)).over(upwards)).alias("saved_tokens"),
                    F.when(at_end, F.col("sequence")).alias("sequence"), F.when(at_top, F.col("above")).alias("above")))


def prefix_trie(sequences: DataFrame, most_turns: int = 2_000) -> DataFrame:
    """One row per distinct beginning of the conversations in :func:`turn_sequences`, from the empty one on.

    ``conv_id`` is the smallest of the conversations that begin so (the members) and
    ``depth`` the number of turns; both name the node.  ``parent_conv_id`` names its
    parent (null for the root), ``n_convs`` counts members, ``n_children`` nodes one turn
    deeper.  Over the node and all below it, ``n_leaves`` counts nodes without children
    and ``saved_tokens`` sums the words of their last turns that members after the first
    repeat.  ``sequence`` is the digest of the conversations that end here, null if
    none does.  Containers burst beyond ``most_turns``.  No conversations, no rows.
    """
    containers = (sequences.groupBy("sequence", "path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
                  .select("*", F.lit(b"").alias("container"), F.expr("CAST(array() AS array<binary>)").alias("above"),
                          F.lit(0).cast("long").alias("depth")))
    small, heads = [], []
    while True:
        containers = written(containers, "containers")
        large = written(containers.groupBy("container").agg(F.sum(F.size("path") - F.col("depth") + 1).alias("turns"))
                        .where(F.col("turns") > most_turns).select("container"), "large-containers")
        small.append(containers.join(large, "container", "left_anti"))
        if large.isEmpty():
            break
        bursting = containers.join(large, "container", "left_semi")
        heads.append(written(_burst(bursting), "burst-containers"))
        next_turn = F.get("path", F.col("ends").cast("int"))["id"]
        containers = (bursting.join(heads[-1].select("container", "ends"), "container").where(F.size("path") > F.col("ends"))
                      .select("sequence", "path", "n", "first", F.unhex(F.sha2(F.concat("container", next_turn), 256)).alias("container"),
                              F.array_append("above", F.col("container")).alias("above"), (F.col("ends") + 1).alias("depth")))
    swept = written(reduce(DataFrame.unionByName, small).repartition("container").sortWithinPartitions("container", "path")
                    .mapInArrow(_sweep, f"{_NODE}, above array<binary>"), "swept")
    if not heads:
        return swept.drop("above")
    heads = reduce(DataFrame.unionByName, heads)
    nodes = written(swept.unionByName(_head_nodes(heads, swept.where("above IS NOT NULL"))), "nodes")
    parents = heads.select(F.col("container").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = nodes.where("above IS NOT NULL").drop("parent_conv_id").withColumn("parent", _last("above")).join(parents, "parent", "left")
    return nodes.where("above IS NULL").drop("above").unionByName(tops.drop("above", "parent"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = pa.table([batch.column(0), batch.column(1), batch.column(1).cast(pa.string())], ["sequence", "first", "ids"])
            parts = rows.group_by("sequence", use_threads=False).aggregate([("first", "min"), ("ids", "list")])
            yield pa.record_batch([parts["sequence"].combine_chunks(), parts["first_min"].combine_chunks(),
                                   pc.binary_join(parts["ids_list"].combine_chunks(), ",")], ["sequence", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = lambda: pa.record_batch([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])
    current = None
    for batch in batches:
        for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if sequence == current:
                digest.update(b"," + ids.encode())
            else:
                if current is not None:
                    yield row()
                current, digest = sequence, hashlib.sha256(ids.encode())
    if current is not None:
        yield row()


def with_ends(nodes: DataFrame, sequences: DataFrame) -> DataFrame:
    """The nodes with ``ends_sha256`` for ``sequence``: the digest of the ids of all conversations that end there.

    The ids are in ascending order with commas between them.  All tasks join stretches
    of ids; only these, a row for thousands of ids, meet in order to be hashed.
    """
    stretches = (sequences.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id")
                 .sortWithinPartitions("sequence", "conv_id").mapInArrow(_joined_ids, "sequence binary, first long, ids string"))
    digests = (stretches.repartition("sequence").sortWithinPartitions("sequence", "first")
               .mapInArrow(_digests, "sequence binary, ends_sha256 string"))
    inner = nodes.where("sequence IS NULL").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return nodes.where("sequence IS NOT NULL").join(digests, "sequence").unionByName(inner).drop("sequence")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, most_turns: int = 2_000) -> DataFrame:
    """The nodes of :func:`prefix_trie` for the given turns, with the digest of who ends at each."""
    sequences = written(turn_sequences(turns, ids), "turn-sequences")
    return with_ends(prefix_trie(sequences, most_turns), sequences)
