"""Count the BPE tokens in every prefix of a word using dynamic programming.

Removing the last token from a prefix's encoding gives the encoding of a shorter prefix. It is
therefore enough to store the last token at each position: the count there is one more than the
count where that token starts. The last token is found by starting from the last byte and
repeatedly merging to the left.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import to_byte_buffers
from candlemill.llm.pair_table import MISSING, PairTable

_NO_TOKEN = 0
_FIRST_BYTE = 1
_FIRST_CLOSING_BYTE = 257
_FIRST_MERGE = 513

# With fewer words than this remaining, a vectorized step is slower than a Python loop.
_SMALL_BATCH_WORDS = 48


class PrefixBpe:
    """Byte-level BPE model with token ids assigned in merge order."""

    def __init__(self, merges: Sequence[Sequence[str]], end_of_word_suffix: str):
        byte_chars = _bytes_to_unicode()
        base_vocab = [
            "",
            *byte_chars,
            *(char + end_of_word_suffix for char in byte_chars),
        ]
        ids = {
            token: token_id for token_id, token in reversed(list(enumerate(base_vocab)))
        }
        lengths = [1] * _FIRST_MERGE
        right_parts = [_NO_TOKEN] * _FIRST_MERGE
        self.merges = {}
        for left, right in merges:
            if left + right in ids or left not in ids or right not in ids:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            self.merges[ids[left], ids[right]] = ids[left + right] = len(lengths)
            lengths.append(lengths[ids[left]] + lengths[ids[right]])
            right_parts.append(ids[right])
        self.marks_word_end = bool(end_of_word_suffix)
        self.lengths = np.array(lengths)
        self.right_parts = np.array(right_parts)
        self.table = PairTable(self.merges)

    def prefix_counts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of every word prefix as ``(counts, offsets)``.

        The first ``n`` bytes of word ``w`` encode to ``counts[offsets[w] + n]`` tokens.
        """
        data, offsets = to_byte_buffers(words)
        byte_tokens = np.insert(
            data.astype(np.int32) + _FIRST_BYTE, offsets[:-1], _NO_TOKEN
        )
        offsets = offsets + np.arange(len(offsets))
        last_tokens = np.zeros_like(byte_tokens)
        counts = np.zeros_like(byte_tokens)

        ends, limits = offsets[:-1], offsets[1:]
        while len(ends) > _SMALL_BATCH_WORDS:
            has_next_byte = ends + 1 < limits
            ends = ends[has_next_byte] + 1
            limits = limits[has_next_byte]
            last_tokens[ends] = tokens = self._grown(
                byte_tokens[ends], ends, last_tokens
            )
            counts[ends] = counts[ends - self.lengths[tokens]] + 1
        for end, limit in zip(ends.tolist(), limits.tolist()):
            self._finish_word(
                range(end + 1, limit), byte_tokens.data, last_tokens.data, counts.data
            )

        if self.marks_word_end:
            # Truncating mid-word ends the word, so its last byte uses the end-of-word token.
            ends = np.flatnonzero(byte_tokens)
            tokens = self._grown(
                byte_tokens[ends] + (_FIRST_CLOSING_BYTE - _FIRST_BYTE),
                ends,
                last_tokens,
            )
            counts[ends] = counts[ends - self.lengths[tokens]] + 1
        return counts, offsets

    def _grown(
        self, tokens: np.ndarray, ends: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Merge the byte ``tokens`` at ``ends`` leftwards, in place, until no merge applies."""
        active, merged = np.arange(len(tokens)), tokens
        while len(active):
            merged = self._first_merges(
                last_tokens[ends[active] - self.lengths[merged]], merged
            )
            merged_indices = np.flatnonzero(merged != MISSING)
            active = active[merged_indices]
            merged = merged[merged_indices]
            tokens[active] = merged
        return tokens

    def _first_merges(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the earliest merge of each token with its left neighbour, or ``MISSING``.

        Before the left token was formed, the neighbour was its right child in the merge tree, and
        before that, that child's right child. A merge with a child applies only if it precedes the
        merge that forms the child's parent.
        """
        merged = self.table.get(left_tokens, tokens)
        pair_indices = np.arange(len(tokens))
        while len(
            active := np.flatnonzero(left_tokens >= np.maximum(tokens, _FIRST_MERGE))
        ):
            pair_indices = pair_indices[active]
            parents = left_tokens[active]
            tokens = tokens[active]
            left_tokens = self.right_parts[parents]
            candidates = self.table.get(left_tokens, tokens)
            applicable = np.flatnonzero(
                (candidates != MISSING) & (candidates < parents)
            )
            merged[pair_indices[applicable]] = candidates[applicable]
        return merged

    def _finish_word(
        self,
        ends: range,
        byte_tokens: memoryview,
        last_tokens: memoryview,
        counts: memoryview,
    ):
        """Apply the same recurrence in a scalar loop to the remainder of a very long word."""
        lengths = self.lengths.data
        right_parts = self.right_parts.data
        no_merge = len(self.lengths)
        for end in ends:
            merged = byte_tokens[end]
            while merged != no_merge:
                token, merged = merged, no_merge
                parent = no_merge
                left_token = last_tokens[end - lengths[token]]
                while left_token != _NO_TOKEN and parent > token:
                    if (
                        candidate := self.merges.get((left_token, token), no_merge)
                    ) < parent:
                        merged = candidate
                    parent = left_token
                    left_token = right_parts[left_token]
            last_tokens[end], counts[end] = token, counts[end - lengths[token]] + 1


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]
