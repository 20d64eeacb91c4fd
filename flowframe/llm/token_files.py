"""Token ids as Parquet files that can be read in part.

A token set is a folder with two tables:

``tokens``  one row per document in ascending id order: ``doc_id``, ``shard``,
            ``shard_start``, ``n_tokens`` and the list ``tokens``.  The ids are
            dictionary-encoded (two bytes each for a vocabulary of 50,000), the
            other columns as differences.  Row groups and pages are small and have
            a page index, so a reader can take the numbers of all documents
            without their tokens, or the tokens of a range of documents.
``shards``  where each shard's tokens begin in the whole corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowframe.llm.chunk_table import ChunkTable, KnownChunks, text_bytes, whole_texts
from flowframe.session import scratch_dir
from flowframe.tables import read_table

#: Everything that any Unicode version counts as white space.
_SPACE = r"\s\p{Z}\x0B\x1C-\x1F\x{85}"


_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 5000,
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}


def marked_chunks(texts: pa.Array, start: str) -> pa.Array:
    """The texts with ``start`` before each single space or line break that stands between other characters.

    A byte-level tokenizer joins no characters across these places."""
    return pc.replace_substring_regex(texts, f"([^{_SPACE}])([ \\n])([^{_SPACE}])", f"\\1{start}\\2\\3")


#: White space beyond ASCII by its number of bytes in UTF-8, each character as one big-endian number.
_WIDE_SPACES = {n: np.array([int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x10000)) if c.isspace() and len(c.encode()) == n])
                for n in (2, 3)}


def chunk_begins(data: np.ndarray) -> np.ndarray:
    """The places of :func:`marked_chunks`, all of them, as positions in the UTF-8 bytes of texts in a row."""
    space = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
    for n, wide in _WIDE_SPACES.items():
        at = np.flatnonzero(np.isin(data[:len(data) - n + 1], (wide >> 8 * (n - 1)).astype(np.uint8)))
        at = at[np.isin(sum(data[at + k].astype(np.int64) << 8 * (n - 1 - k) for k in range(n)), wide)]
        for k in range(n):
            space[at + k] = True
    gap = (data[1:-1] == 32) | (data[1:-1] == 10)
    return 1 + np.flatnonzero(gap & ~space[:-2] & ~space[2:])


#: A chunk that is one word: only its first token begins with the space or line break.
_WORD = re.compile(r"[ \n]\S+")


class WordEncoder:
    """Encodes distinct chunks: words one after another as one text, which takes less time, all others alone."""

    def __init__(self, rules: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(rules)
        ids = self.library.get_vocab()
        self.begins = np.zeros(max(ids.values()) + 1, bool)
        self.begins[[i for token, i in ids.items() if token[0] in "ĠĊ"]] = True

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [_WORD.fullmatch(chunk) is not None for chunk in chunks]
        is_word = np.array(words)
        together, *others = self.library.encode_batch_fast(
            ["".join(compress(chunks, words)), *compress(chunks, ~is_word)], add_special_tokens=False)
        ids = np.array(together.ids, np.int32)
        begins = np.flatnonzero(self.begins[ids])
        sizes = np.zeros(len(chunks), np.int64)
        sizes[is_word] = np.diff(np.append(begins, len(ids)))
        if others:
            places = np.flatnonzero(~is_word)
            sizes[places] = [len(x.ids) for x in others]
            own = np.repeat(~is_word, sizes)
            all_ids = np.empty(len(own), np.int32)
            all_ids[~own], all_ids[own] = ids, np.concatenate([np.array(x.ids, np.int32) for x in others])
            ids = all_ids
        return sizes, ids


@lru_cache(maxsize=1)
def _tokenizer(rules: str) -> tuple[WordEncoder, KnownChunks]:
    """One tokenizer, and the chunks that it has encoded, for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(rules), KnownChunks()


def write_token_set(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Encode every whole text, an end id after each, into a new token set at ``path``.

    Null and empty texts have the end id only.  Rows with the same id follow each
    other in the order of their texts; rows without an id come first.  No rows
    make a token set without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        rules = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _tokenizer(rules)
        shard, begin = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in whole_texts(batch.column(1)):
                table = ChunkTable.of_borders(texts, chunk_begins(text_bytes(texts)[1]), encoder, known)
                ids, ends = table.ids_with_end(end_id)
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(texts)), pa.array(np.full(len(texts), shard, np.int32)),
                     pa.array(begin + ends[:-1]), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
                begin += int(ends[-1])
                done += len(texts)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>")
     .write.options(**_LAYOUT).parquet(os.path.join(path, "tokens")))
    totals = (docs.sparkSession.read.parquet(os.path.join(path, "tokens"))
              .groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    (totals.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_begin"))
     .write.parquet(os.path.join(path, "shards")))


def read_token_set(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of a token set; only the columns and ids asked for are read."""
    return (spark.read.parquet(os.path.join(path, "tokens"))
            .join(spark.read.parquet(os.path.join(path, "shards")), "shard")
            .select("doc_id", (F.col("shard_begin") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def _checksums(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
    ends = lists.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def checksum(tokens: F.Column) -> F.Column:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def crc(lists: pa.Array) -> pa.Array:
        return _checksums(lists)

    return F.arrow_udf(crc, "long")(tokens)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token set of the whole documents table."""
    path = scratch_dir(spark, "token-set")
    write_token_set(read_table(spark, tables_dir, "documents"), path,
                    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_set(spark, path).select("doc_id", "start", "n_tokens", checksum(F.col("tokens")).alias("ids_crc32"))
