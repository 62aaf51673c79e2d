"""Find all occurrences of many short patterns in a sequence using a suffix array."""

import numpy as np

from candlemill.llm.arrays import run_start_mask


class SuffixArray:
    """Suffix array over non-negative ``symbols``, sorted by each suffix's first ``depth`` symbols.

    Symbol 0 is the terminator and may also be used as a separator. Patterns must not contain it.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        self.letters = np.full(alphabet[-1] + 2, len(alphabet))
        self.letters[alphabet] = np.arange(len(alphabet))
        self.bits = len(alphabet).bit_length()

        # Sort suffixes by the longest prefix that packs into one integer (``heads``), then refine
        # the order by prefix doubling.
        self.head_size = prefix_len = min(63 // self.bits, depth)
        self.order, self.heads = _sort_by_ranks(
            self.letters[symbols], self.bits, prefix_len, 1
        )
        keys = self.heads
        ranks = np.empty(len(symbols), np.int64)
        while prefix_len < depth:
            ranks[self.order] = np.cumsum(run_start_mask(keys))
            bits = int(ranks.max(initial=1)).bit_length()
            self.order, keys = _sort_by_ranks(ranks, bits, 63 // bits, prefix_len)
            prefix_len *= 63 // bits

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` whose suffixes start with each zero-padded pattern row."""
        min_keys, max_keys = np.zeros((2, len(patterns)), np.int64)
        for codes in self.letters.take(patterns.T[: self.head_size], mode="clip"):
            min_keys = min_keys << self.bits | codes
            max_keys = max_keys << self.bits | np.where(
                codes > 0, codes, (1 << self.bits) - 1
            )
        low = np.searchsorted(self.heads, min_keys)
        high = np.searchsorted(self.heads, max_keys, "right")
        active = np.arange(len(patterns))
        for depth in range(self.head_size, patterns.shape[1]):
            active = active[
                (patterns[active, depth] > 0) & (low[active] < high[active])
            ]
            targets = patterns[active, depth]
            low[active] = self._first_from(targets, depth, low[active], high[active])
            high[active] = self._first_from(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ):
        """Binary search each range for the first suffix with a symbol >= its target at ``depth``."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            suffixes = self.order.take(middle, mode="clip")
            is_below = is_active & (self.symbols[suffixes + depth] < targets)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def _sort_by_ranks(
    ranks: np.ndarray, bits: int, ranks_per_key: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ranks ``stride`` apart into one key per position; return the sort order and sorted keys."""
    keys = np.zeros(len(ranks), np.int64)
    for i in range(ranks_per_key):
        shifted_ranks = ranks[i * stride :]
        keys <<= bits
        keys[: len(shifted_ranks)] |= shifted_ranks
    order = np.argsort(keys)
    return order.astype(np.int32), keys[order]
