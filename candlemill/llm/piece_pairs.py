"""Compatibility checks for adjacent pieces in a SentencePiece BPE model.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost
on a tie. A piece sequence is a valid BPE encoding if and only if every adjacent pair is compatible,
meaning unchanged when re-encoded in isolation: the first merge across any boundary would also
occur in that isolated pair.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from candlemill.llm.pair_table import MISSING, PairTable, pack_pair_keys, hash_to_slots

_MAX_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20


class PiecePairs:
    """Merge history per piece: each merge's rank and the leftmost and rightmost parts before it."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        merges = {
            (ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        ranks = [*np.unique(-scores, return_inverse=True)[1].tolist(), _MAX_RANK]
        max_steps = max(map(len, ids))
        self.joins = PairTable(merges)
        self.ranks = np.array(ranks, np.int32)
        self.next_ranks = np.full((len(scores), max_steps), _MAX_RANK, np.int32)
        self.leftmost = np.repeat(
            np.arange(len(scores), dtype=np.int32)[:, None], max_steps, axis=1
        )
        self.rightmost = self.leftmost.copy()
        self.is_reachable = np.zeros(len(scores), bool)
        for piece, piece_id in ids.items():
            parts = [ids[char] for char in piece]
            for step in range(len(piece) - 1):
                merged_ids = [merges.get(pair, MISSING) for pair in pairwise(parts)]
                best_id = min(merged_ids, key=ranks.__getitem__)
                if best_id == MISSING:
                    break
                self.next_ranks[piece_id, step] = ranks[best_id]
                self.leftmost[piece_id, step], self.rightmost[piece_id, step] = (
                    parts[0],
                    parts[-1],
                )
                merge_index = merged_ids.index(best_id)
                parts[merge_index : merge_index + 2] = [best_id]
            self.is_reachable[piece_id] = len(parts) == 1
        self.memo = None

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible. Recent results are kept in a fixed-size cache."""
        if self.memo is None:
            self.memo = np.full(1 << _CACHE_BITS, MISSING)
        keys = pack_pair_keys(left, right)
        slots = hash_to_slots(keys, _CACHE_BITS)
        entries = self.memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            _, unique_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            is_compatible = self._replay(
                left[misses[unique_indices]], right[misses[unique_indices]]
            )
            self.memo[slots[misses]] = entries[misses] = (
                keys[misses] << 1 | is_compatible[inverse]
            )
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order; return True where no cross-boundary merge occurs."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        max_steps = self.next_ranks.shape[1]
        left = left.astype(np.int64) * max_steps
        right = right.astype(np.int64) * max_steps
        while len(pair_indices):
            left_ranks = self.next_ranks.take(left)
            right_ranks = self.next_ranks.take(right)
            merged_ids = self.joins.get(
                self.rightmost.take(left), self.leftmost.take(right)
            )
            boundary_ranks = self.ranks[merged_ids]
            crosses_boundary = (boundary_ranks < left_ranks) & (
                boundary_ranks <= right_ranks
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.minimum(left_ranks, right_ranks) < _MAX_RANK)
            )
            advance_left = (left_ranks <= right_ranks)[active]
            pair_indices = pair_indices[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_compatible
