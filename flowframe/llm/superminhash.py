"""SuperMinHash signatures (Ertl, 2017) of many sets at once.

Every element visits the signature's slots in an order of its own.  In round j
it offers the value j + u, with u uniform in [0, 1), to the j-th slot of that
order, and each slot keeps its smallest offer.  As the orders are permutations,
an element never offers twice to one slot, so the slots are negatively
correlated and the similarity estimate varies less than plain MinHash.  A slot
filled in round j can't be improved later: a set is finished, and leaves the
computation, as soon as all its slots are filled.
"""

from __future__ import annotations

import numpy as np

from flowframe.llm.shingles import mix


def _visited(keys: np.ndarray, turn: int, slots: int) -> np.ndarray:
    """The slot that each element visits in its turn-th step: for each key a
    permutation of range(slots), where slots is a power of two."""
    mask, half = np.uint64(slots - 1), np.uint64(max(1, (slots.bit_length() - 1) // 2))
    x = (np.uint64(turn) * (keys | np.uint64(1)) + (keys >> np.uint64(9))) & mask
    x ^= x >> half
    x = (x * ((keys >> np.uint64(18)) | np.uint64(1)) + (keys >> np.uint64(27))) & mask
    x ^= x >> half
    return ((x * ((keys >> np.uint64(36)) | np.uint64(1)) + (keys >> np.uint64(45))) & mask).astype(np.int64)


def signatures(owner: np.ndarray, elements: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """A (sets, slots) array of 64-bit values; ``owner`` numbers the set of each
    element, in ascending order.  Equal values at a slot have the probability of
    the sets' similarity.  The rows of empty sets hold the largest value."""
    best = np.full(sets * slots, np.iinfo(np.uint64).max, np.uint64)
    keys = mix(elements ^ np.uint64(0x9E3779B97F4A7C15))
    for turn in range(slots):
        if not len(owner):
            break
        draws = mix(elements + np.uint64(turn * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(8)
        offers = (np.uint64(turn) << np.uint64(56)) | draws
        np.minimum.at(best, owner * slots + _visited(keys, turn, slots), offers)
        open_sets = (best.reshape(sets, slots) == np.iinfo(np.uint64).max).any(axis=1)
        still = open_sets[owner]
        if not still.all():
            owner, elements, keys = owner[still], elements[still], keys[still]
    return best.reshape(sets, slots)
