"""Word shingles of texts as sorted arrays of 64-bit hashes, a whole Arrow batch at a time.

Words are the runs of characters other than ASCII white space; ASCII letters
count as lower case.  All texts of a batch lie in one byte buffer, so numpy
hashes every word of the batch in a few passes without a Python loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_SEEDS = np.random.default_rng(20).integers(1, 2**63, 256 + 8, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES = _SEEDS[:256].copy()
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = int(_SEEDS[256])
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse modulo 2**64, for i below n."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word in a buffer of UTF-8 bytes."""
    space = np.concatenate(([True], _IS_SPACE[text], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(text)).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[text] * up[:len(text)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int, chunk_bytes: int = 1 << 20):
    """Yield, for runs of consecutive texts, (first text, texts, text number of each shingle, shingles).

    Within a text the shingles are distinct and sorted.  A text with fewer words
    than ``width`` has its whole word sequence as its only shingle; one without
    words, or null, has none.  A run holds about ``chunk_bytes`` of text, or one
    longer text, whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, last - first, *_sets_of(data, offsets[first:last + 1], width)
        first = last


def _sets_of(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    begin, sizes = offsets[0], np.diff(offsets)
    # One space before each text keeps the last word of one apart from the first of the next.
    lead = offsets[:-1] - begin + np.arange(len(sizes))
    apart = np.full(int(offsets[-1] - begin) + len(sizes), 0x20, np.uint8)
    is_text = np.ones(len(apart), bool)
    is_text[lead] = False
    apart[is_text] = data[begin:offsets[-1]]
    starts, words = word_hashes(apart)
    owner = np.searchsorted(lead, starts, "right") - 1
    counts = np.bincount(owner, minlength=len(sizes))
    ends = np.cumsum(counts)
    left = ends[owner] - np.arange(len(words))  # words of the same text from here on
    hashes = np.zeros(len(words), np.uint64)
    for k in range(width):
        there = left > k
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - k] = words[k:]
        hashes += np.where(there, (shifted + np.uint64(k + 1)) * _SEEDS[257 + k % 7], np.uint64(0))
    hashes = mix(hashes + np.minimum(left, width).astype(np.uint64))
    # A shorter text keeps the shingle that starts at its first word, which holds all its words.
    is_shingle = (left >= width) | ((left == counts[owner]) & (counts[owner] < width))
    owner, hashes = owner[is_shingle], hashes[is_shingle]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]
