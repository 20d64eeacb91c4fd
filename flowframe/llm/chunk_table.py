"""Token ids of texts from a table of their distinct chunks.

Where a tokenizer never joins characters across some boundary, a text's ids are
those of its chunks in a row.  Most chunks of a batch repeat, so each distinct
one is encoded once and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_texts(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """The texts in order, null as empty, in slices of at most so many bytes, or one longer text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and the last one ends, and the bytes of all in a row; for large strings, none null."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return ends - ends[0], np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]


def unused_character(texts: pa.Array) -> str:
    """A character that none of the texts has, to mark where chunks begin."""
    return next(c for c in map(chr, range(0x10FFFD, 0, -1)) if not pc.any(pc.match_substring(texts, c)).as_py())


#: Gives the ids of each chunk, as lists or as an array of their numbers and one of all ids in a row.
Encode = Callable[[list[str]], list[list[int]] | tuple[np.ndarray, np.ndarray]]


class KnownChunks:
    """Distinct chunks and their ids, which can serve one batch of texts after another.

    Beyond ``most_bytes`` it forgets those that no later batch had, or else all, so
    its size doesn't depend on the texts."""

    def __init__(self, most_bytes: int = 32 << 20):
        self.most_bytes = most_bytes
        self.chunks, self.ends, self.ids = pa.array([], pa.large_string()), np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.met_again = np.zeros(0, bool)

    def _size(self) -> int:
        return self.chunks.nbytes + self.ends.nbytes + self.ids.nbytes + self.met_again.nbytes

    def _keep(self, kept: np.ndarray) -> None:
        sizes = np.diff(self.ends)
        self.chunks, self.ids = self.chunks.filter(pa.array(kept)), self.ids[np.repeat(kept, sizes)]
        self.ends = np.concatenate(([0], np.cumsum(sizes[kept])))
        self.met_again = np.zeros(len(self.chunks), bool)

    def places(self, chunks: pa.Array, encode: Encode) -> np.ndarray:
        """Where the given distinct chunks are, once those that are new have been encoded."""
        if self._size() > self.most_bytes:
            self._keep(self.met_again)
            if self._size() > self.most_bytes // 2:  # hardly any room for new ones
                self._keep(np.zeros(len(self.chunks), bool))
        at = pc.index_in(chunks, value_set=self.chunks)
        new, places = chunks.filter(at.is_null()), at.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        self.met_again[places[places >= 0]] = True
        self.met_again = np.append(self.met_again, np.zeros(len(new), bool))
        places[places < 0] = len(self.chunks) + np.arange(len(new))
        sizes, ids = [np.zeros(0, np.int64)], [self.ids]
        for first in range(0, len(new), 5_000):  # a tokenizer's results take far more room than the ids
            found = encode(new.slice(first, 5_000).to_numpy(zero_copy_only=False).tolist())
            if not isinstance(found, tuple):
                n = np.fromiter(map(len, found), np.int64, len(found))
                found = n, np.fromiter(chain.from_iterable(found), np.int32, int(n.sum()))
            sizes.append(found[0])
            ids.append(found[1])
        self.chunks, self.ids = pa.concat_arrays([self.chunks, new]), np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))))
        return places


class ChunkTable:
    """The chunks of some texts, given with ``mark`` before each chunk but the first.

    An empty text has no chunk.  Chunks in ``known`` are not encoded again."""

    def __init__(self, marked: pa.Array, mark: str, encode: Encode,
                 known: KnownChunks | None = None):
        lists = pc.split_pattern(marked, pattern=mark)
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        filled = pc.not_equal(marked, "").to_numpy(zero_copy_only=False)
        chunks = lists.flatten().filter(pa.array(np.repeat(filled, counts)))
        self._number(chunks, np.where(filled, counts, 0), encode, known or KnownChunks())

    @classmethod
    def of_borders(cls, texts: pa.Array, begins: np.ndarray, encode: Encode, known: KnownChunks) -> ChunkTable:
        """The chunks that begin with each text and at the given positions in the bytes of all texts in a row."""
        ends, data = text_bytes(texts)
        first = np.zeros(len(data) + 1, bool)
        first[begins] = first[ends] = True
        borders = np.flatnonzero(first)
        chunks = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data))
        table = cls.__new__(cls)
        table._number(chunks, np.diff(np.searchsorted(borders, ends)), encode, known)
        return table

    def _number(self, chunks: pa.Array, counts: np.ndarray, encode: Encode, known: KnownChunks) -> None:
        distinct = chunks.dictionary_encode()
        self.counts = counts
        self.numbers = known.places(distinct.dictionary, encode)[distinct.indices.to_numpy()]
        self.ends, self.ids = known.ends, known.ids

    def ids_with_end(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each text, and where each text's ids begin and end."""
        sizes = np.diff(self.ends)[self.numbers]
        ends = np.cumsum(sizes)
        texts = np.repeat(np.arange(len(self.counts)), self.counts)
        steps = np.arange(int(ends[-1]) if len(ends) else 0)
        out = np.full(len(steps) + len(self.counts), end_id, np.int32)
        out[steps + np.repeat(texts, sizes)] = self.ids[steps + np.repeat(self.ends[self.numbers + 1] - ends, sizes)]
        borders = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(self.counts)))]
        return out, borders + np.arange(len(self.counts) + 1)

    def joined(self, values: list[str], between: str) -> pa.Array:
        """For each text, the values of its chunks (one for each known chunk) as one string."""
        borders = np.concatenate(([0], np.cumsum(self.counts)))
        each = pa.array(values, pa.large_string()).take(pa.array(self.numbers))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), each),
                              pa.scalar(between, pa.large_string()))
