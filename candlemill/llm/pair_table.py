"""Vectorized lookup of token pairs in a tokenizer's merge table."""

from collections.abc import Mapping

import numpy as np

ID_BITS = 21
MISSING = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << ID_BITS | right


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - bits)).view(
        np.int64
    )


class PairTable:
    """Hash table mapping id pairs to ids, with linear probing and a low load factor."""

    def __init__(self, pairs: Mapping[tuple[int, int], int]):
        self.bits = (8 * len(pairs) + 1).bit_length()
        keys = pack_pair_keys(*np.array(list(pairs), np.int64).reshape(-1, 2).T)
        slots = hash_to_slots(keys, self.bits)
        sort_order = np.argsort(slots)
        ranks = np.arange(len(keys))
        self.entries = np.full((1 << self.bits) + len(keys) + 1, MISSING)
        resolved_slots = np.maximum.accumulate(slots[sort_order] - ranks) + ranks
        self.entries[resolved_slots] = pack_pair_keys(
            keys, np.fromiter(pairs.values(), np.int64)
        )[sort_order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id for each pair, or ``MISSING`` if the pair is not in the table."""
        keys = pack_pair_keys(left, right)
        slots = hash_to_slots(keys, self.bits)
        entries = self.entries[slots]
        collisions = np.flatnonzero((entries >> ID_BITS != keys) & (entries != MISSING))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self.entries[slots[collisions]]
            collisions = collisions[
                (probed >> ID_BITS != keys[collisions]) & (probed != MISSING)
            ]
        return np.where(entries == MISSING, MISSING, entries & ((1 << ID_BITS) - 1))
