"""SentencePiece encoding and decoding through a table of distinct words.

The model marks white space at the start of a word and has no piece that goes on
past such a mark.  So a marked word is always segmented in the same way, whatever
stands around it: each distinct one is encoded and decoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.llm.chunk_table import ChunkTable, unused_character, whole_texts
from flowframe.tables import read_table

_MARK = "▁"


def marked_words(texts: pa.Array, start: str) -> pa.Array:
    """The texts with ``start`` before each word, that is before white-space marks that follow another character.

    The library itself puts one mark before a text.  So it does before a word,
    which therefore comes without the first of its marks."""
    texts = pc.replace_substring(texts, _MARK, " ")
    texts = pc.replace_substring(texts, " ", start + " ")
    # In a row of marks only the first begins a word; at the start of a text that is the library's own.
    texts = pc.replace_substring(texts, " " + start, " ")
    texts = pc.if_else(pc.starts_with(texts, start), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.replace_substring(texts, start + " ", start)


def words_stand_alone(model: bytes) -> bool:
    """Whether the model changes no characters and has no piece with a mark after another character."""
    pieces = _pieces(model)
    return (pieces.encode("a  b½ ") == pieces.encode("a") + pieces.encode(" b½") + [pieces.piece_to_id(_MARK)]
            and not any(re.search(f"[^{_MARK}]{_MARK}", pieces.id_to_piece(i)) for i in range(len(pieces))))


@lru_cache(maxsize=1)
def _pieces(model: bytes):
    """One model for all tasks of a worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def with_pieces(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """The documents with a column ``into``: struct of ``ids`` (with the end id) and the ``decoded`` text.

    Null and empty texts have the end id only and decode to an empty text.  A
    column of the name ``into`` is replaced.  Texts are encoded whole, whatever
    their length.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    if not words_stand_alone(model):
        raise ValueError(f"{model_file} has pieces that go on past white space")

    segmented_type = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.string()})

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = _pieces(model)

        def segment(words: list[str]) -> list[list[int]]:
            found = library.encode(words, num_threads=1)
            if "" in words:  # a mark without a word
                found[words.index("")] = [library.piece_to_id(_MARK)]
            decoded.extend(library.decode(found, num_threads=1))
            return found

        for column in columns:
            parts = [pa.array([], segmented_type)]
            for texts in whole_texts(column):
                decoded: list[str] = []
                start = unused_character(texts)
                table = ChunkTable(marked_words(texts, start), start, segment)
                ids, ends = table.ids_with_end(library.eos_id())
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     table.joined(decoded, " ").cast(pa.string())], ["ids", "decoded"]).cast(segmented_type))
            yield pa.concat_arrays(parts)

    segmented = F.arrow_udf(encode, "struct<ids: array<int>, decoded: string>").asNondeterministic()
    return docs.withColumn(into, segmented(F.col(text_col)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_pieces(docs, model).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"))
