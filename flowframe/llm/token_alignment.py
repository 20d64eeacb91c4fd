"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers report where in the text each token stands.  These spans give the
coarse ends of tokens.  Where several tokens share a character (bytes of a
multibyte character, byte-fallback tokens) the decoded bytes give the exact ends.
Where a token of each tokenizer ends, the text is cut; the tokens between two
cuts form a group and are linked with each other.

Neither tokenizer joins characters across the single space or line break before a
word, so texts are cut into chunks there, and each distinct chunk is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain as flattened

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.llm.chunk_table import unused_character, whole_texts
from flowframe.llm.sentencepieces import words_stand_alone
from flowframe.llm.token_files import marked_chunks
from flowframe.session import written
from flowframe.tables import read_table

#: An id of the second tokenizer takes the lower bits of a link, one of the first the next ones.
ID_BITS = 21
_LOW = (1 << ID_BITS) - 1
_SPACE_MARK = "▁"
_PLAIN = re.compile(r"[ \n]\S(.*\S)?", re.S)
_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>")


def _byte_values() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


class Tokenizers:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, rules: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(rules), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        values = _byte_values()
        self.a_bytes = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        self.b_is_byte = np.array([self.b.is_byte(i) for i in range(len(self.b))])
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if byte else piece.replace(_SPACE_MARK, " ").encode()
                        for piece, byte in ((self.b.id_to_piece(i), self.b_is_byte[i]) for i in range(len(self.b)))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table], np.int64) for table in (self.a_bytes, self.b_bytes))

    def a_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids, and the byte at which each token ends; None if the tokens have other bytes than the text."""
        found = self.a.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        spans = np.fromiter(flattened.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        coarse = np.append(begins, len(data))[spans[:, 1]]
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return self._exact(ids, coarse, shared, self.a_sizes, self.a_bytes, data)

    def b_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """As :meth:`a_tokens`, for ``data`` that has a space, or a line break, before what the library gets."""
        marked = data[:1] == b" "
        pieces = self.b.encode(text[marked:], return_type="proto").pieces
        ids, ends = (np.fromiter(x, np.int64, len(pieces)) for x in ((p.id for p in pieces), (p.end for p in pieces)))
        if not marked:  # the library's own mark
            ids, ends = ids[1:], ends[1:]
        return self._exact(ids, ends + marked, self.b_is_byte[ids], self.b_sizes, self.b_bytes, data)

    @staticmethod
    def _exact(ids, coarse, shared, sizes, table, data):
        ends = np.cumsum(sizes[ids])
        if b"".join([table[i] for i in ids.tolist()]) != data:
            return None
        return ids, np.where(shared, ends, coarse)


class AlignedChunks:
    """Alignments of distinct chunks, kept for later texts.

    Beyond ``most_bytes`` it begins anew, so its size doesn't depend on the texts."""

    def __init__(self, tokenizers: Tokenizers, most_bytes: int = 48 << 20):
        self.tokenizers, self.most_bytes = tokenizers, most_bytes
        self._clear()

    def _clear(self) -> None:
        self.chunks = self.groups = pa.array([], pa.large_string())
        self.counts = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups, links; -1 for a chunk without tokens
        self.link_ends, self.links, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, chunks: pa.Array) -> np.ndarray:
        """Where the given distinct chunks are, once the new ones have been aligned."""
        if sum(x.nbytes for x in (self.chunks, self.groups, self.counts, self.link_ends, self.links, self.times)) > self.most_bytes:
            self._clear()
        at = pc.index_in(chunks, value_set=self.chunks)
        new, places = chunks.filter(at.is_null()), at.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.chunks) + np.arange(len(new))
        parts = [self._align(new.slice(first, 20_000).to_pylist()) for first in range(0, len(new), 20_000)]
        if parts:
            counts, groups, sizes, links, times = zip(*(x for part in parts for x in part))
            self.chunks, self.groups = pa.concat_arrays([self.chunks, new]), pa.concat_arrays([self.groups, *groups])
            self.counts = np.concatenate([self.counts, *counts])
            self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(np.concatenate(sizes))])
            self.links, self.times = np.concatenate([self.links, *links]), np.concatenate([self.times, *times])
        return places

    def _align(self, chunks: list[str]) -> list[tuple]:
        """Alignments of the chunks in order: plain ones next to each other as one text, each odd one by itself."""
        out, run = [], []
        for chunk in chunks:
            if _PLAIN.fullmatch(chunk) and _SPACE_MARK not in chunk:
                run.append(chunk)
                continue
            if run:
                out += self._aligned(run)
                run = []
            out += self._aligned([chunk])
        return out + (self._aligned(run) if run else [])

    def _aligned(self, chunks: list[str]) -> list[tuple]:
        text = "".join(chunks)
        data = text.encode()
        a, b = self.tokenizers.a_tokens(text, data), self.tokenizers.b_tokens(text, data)
        if a is None or b is None:
            if len(chunks) > 1:
                return [x for chunk in chunks for x in self._aligned([chunk])]
            return [(np.full((1, 4), -1), pa.array([""], pa.large_string()), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        cuts = np.intersect1d(a[1], b[1], assume_unique=True)
        ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        chunk_of = np.searchsorted(ends, cuts)
        groups = [np.searchsorted(cuts, x[1]) for x in (a, b)]
        n_a, n_b = (np.bincount(g, minlength=len(cuts)) for g in groups)
        counts = np.stack([np.bincount(chunk_of, weights=w, minlength=len(chunks)).astype(np.int64)
                           for w in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], axis=1)
        # Each distinct id once in a group, so repeated tokens don't multiply.
        (key_a, of_a), (key_b, of_b) = (np.unique((g << ID_BITS) | x[0], return_counts=True) for g, x in zip(groups, (a, b)))
        kinds_b = np.bincount(key_b >> ID_BITS, minlength=len(cuts))
        first_b = np.cumsum(kinds_b) - kinds_b
        group = key_a >> ID_BITS
        with_b = _ragged(first_b[group], kinds_b[group])
        with_a = np.repeat(np.arange(len(key_a)), kinds_b[group])
        links = ((key_a[with_a] & _LOW) << ID_BITS) | (key_b[with_b] & _LOW)
        times, chunk = of_a[with_a] * of_b[with_b], chunk_of[group[with_a]]
        return [(counts, self._written(a[0], b[0], n_a, n_b, np.bincount(chunk_of, minlength=len(chunks))),
                 np.bincount(chunk, minlength=len(chunks)), links, times)]

    @staticmethod
    def _written(a, b, n_a, n_b, n_groups) -> pa.Array:
        """The groups of each chunk as ``a1,a2|b1;a3|b2``."""
        lists = lambda values, sizes: pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int64)), values)
        sides = [pc.binary_join(lists(pa.array(ids).cast(pa.large_string()), n), _text(",")) for ids, n in ((a, n_a), (b, n_b))]
        return pc.binary_join(lists(pc.binary_join_element_wise(*sides, _text("|")), n_groups), _text(";"))

    def align(self, texts: pa.Array) -> pa.StructArray:
        """The alignment of each whole text; empty texts, and texts that a tokenizer changes, have no tokens."""
        start = unused_character(texts)
        spaced = pc.binary_join_element_wise(_text(""), texts, _text(" "))
        lists = pc.split_pattern(marked_chunks(spaced, start), pattern=start)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        chunks = lists.flatten().dictionary_encode()
        numbers = self.places(chunks.dictionary)[chunks.indices.to_numpy()]
        text_of = np.repeat(np.arange(len(texts)), sizes)
        none = pc.equal(texts, "").to_numpy(zero_copy_only=False) | (np.bincount(
            text_of, weights=self.counts[numbers, 0] < 0, minlength=len(texts)) > 0)
        numbers, text_of = numbers[~none[text_of]], text_of[~none[text_of]]
        sizes[none] = 0
        totals = [pa.array(np.bincount(text_of, weights=self.counts[numbers, k], minlength=len(texts)).astype(np.int64)) for k in range(4)]
        borders = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int64))
        groups = pc.binary_join(pa.LargeListArray.from_arrays(borders, self.groups.take(pa.array(numbers))), _text(";"))
        # Distinct chunks of each text, then its distinct links.
        own, often = np.unique(text_of * len(self.chunks) + numbers, return_counts=True)
        text_of, own = np.divmod(own, max(1, len(self.chunks)))
        n = np.diff(self.link_ends)[own]
        places = _ragged(self.link_ends[own], n)
        text_of, links, times = np.repeat(text_of, n), self.links[places], self.times[places] * np.repeat(often, n)
        order = np.lexsort((links, text_of))
        text_of, links, times = text_of[order], links[order], times[order]
        first = np.flatnonzero(np.append(True, (np.diff(links) != 0) | (np.diff(text_of) != 0))[:len(links)])
        times = np.add.reduceat(times, first) if len(first) else times
        ends = pa.array(np.append(0, np.cumsum(np.bincount(text_of[first], minlength=len(texts)))).astype(np.int32))
        return pa.StructArray.from_arrays(
            [*totals, groups.cast(pa.string()),
             pa.ListArray.from_arrays(ends, pa.array(links[first])), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])


@lru_cache(maxsize=1)
def _chunks(rules: str, model: bytes) -> AlignedChunks:
    """One table of chunks for all tasks of a worker."""
    return AlignedChunks(Tokenizers(rules, model))


def aligned(docs: DataFrame, tokenizer_file: str, model_file: str, text_col: str = "text", into: str = "alignment") -> DataFrame:
    """The documents with a column ``into``, which says how the tokens of both tokenizers meet.

    ``tokenizer_file`` is a byte-level tokenizer, which gets each text with a space
    before it; ``model_file`` a SentencePiece model, which adds that space itself.
    The struct has the numbers of tokens (``n_a``, ``n_b``), of groups and of links,
    the ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of both, in order), and the
    distinct ``links`` with the ``times`` each occurs; a link is the first id times
    2^21 plus the second.  Null and empty texts, and texts of which a tokenizer
    changes a character, have no tokens.  Special tokens inside texts are plain
    text.  A column of the name ``into`` is replaced; no rows give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        rules = f.read()
    with open(model_file, "rb") as f:
        model = f.read()
    if not words_stand_alone(model):
        raise ValueError(f"{model_file} has pieces that go on past white space")

    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = _chunks(rules, model)
        for column in columns:
            parts = [chunks.align(texts) for texts in whole_texts(column, most_bytes=2 << 20)]
            yield pa.concat_arrays(parts) if parts else chunks.align(pa.array([], pa.large_string()))

    found = F.arrow_udf(align, f"struct<{_ALIGNED.replace(' ', ': ').replace(',: ', ', ')}>").asNondeterministic()
    return docs.withColumn(into, found(F.col(text_col)))


def link_support(docs: DataFrame, key_col: str, links_col: str = "links", times_col: str = "times",
                 most_broadcast: int = 500_000) -> DataFrame:
    """How well all documents support each document's links: ``key_col, n_best, count_sum``.

    The count of a link is the number of documents that have it.  ``count_sum`` is
    the sum of these counts over a document's links, ``n_best`` how many of them have
    the highest count of all links of their first id.  Most occurrences are of few
    links: the ``most_broadcast`` most common ones are looked up where the documents
    are, only the others are shuffled.  Documents without links give no row.
    """
    each = docs.select(key_col, F.explode(F.arrays_zip(F.col(links_col).alias("link"), F.col(times_col).alias("times"))).alias("x")) \
        .select(key_col, "x.link", "x.times")
    counts = written(each.groupBy("link").agg(F.count("*").alias("docs")), "link-counts")
    first = F.shiftright("link", ID_BITS).alias("first_id")
    best = counts.groupBy(first).agg(F.max("docs").alias("most"))
    scored = written(counts.withColumn("first_id", first).join(best, "first_id")
                     .select("link", "docs", (F.col("docs") == F.col("most")).alias("best")), "link-scores")
    n_links = scored.count()
    order = [F.desc("docs"), F.col("link")]
    common = scored if n_links <= most_broadcast else written(scored.orderBy(*order).limit(most_broadcast), "common-links")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum")]
    looked_up = each.join(F.broadcast(common), "link", "left")
    found = looked_up.where("docs IS NOT NULL").groupBy(key_col).agg(*sums)
    if n_links > most_broadcast:
        others = looked_up.where("docs IS NULL").select(key_col, "link", "times").join(scored, "link").groupBy(key_col).agg(*sums)
        found = found.unionByName(others).groupBy(key_col).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' ids meet in every document, and how usual these meetings are over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = aligned(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                   os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    docs = written(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "alignment.*")
                   .withColumn("groups", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)))
                   .withColumnRenamed("groups", "groups_sha256"), "alignments")
    return (docs.drop("links", "times").join(link_support(docs, "row"), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
