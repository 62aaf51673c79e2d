"""Vectorized word tokenization for batches of texts, with constant-time hashing of word spans."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import to_byte_buffers, mix64

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15

# Byte translation tables. Bytes that map to a space act as word delimiters.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in LOWERCASE_TABLE
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words starting at ``offsets[i]``. A *run* is a span of consecutive
    words, given as a half-open range of word indices.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, text_offsets = to_byte_buffers(texts)
        delimited = (
            np.insert(data, text_offsets[1:], _SPACE)
            .tobytes()
            .translate(translation_table)
        )
        text_bytes = np.frombuffer(delimited, np.uint8)
        in_word = text_bytes != _SPACE
        prev_in_word = np.roll(in_word, 1)
        word_starts = np.flatnonzero(in_word & ~prev_in_word)
        joined = text_bytes[in_word | prev_in_word]

        self.offsets = np.searchsorted(
            word_starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)
        self.joined = joined.tobytes()
        self.byte_offsets = np.append(0, np.flatnonzero(joined == _SPACE) + 1)

    def __len__(self) -> int:
        return len(self.byte_offsets) - 1

    def rows_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_idx, "right") - 1

    def runs(self, start_idx: np.ndarray, end_idx: np.ndarray) -> list[bytes]:
        """Return the words of each run joined by single spaces. Runs must not be empty."""
        joined = self.joined
        starts = self.byte_offsets[start_idx]
        ends = self.byte_offsets[end_idx] - 1
        return [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def hashes(self, start_idx: np.ndarray, end_idx: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each run. Collisions are possible."""
        return self.byte_hashes(
            self.byte_offsets[start_idx], self.byte_offsets[end_idx]
        )

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges of ``joined``, which holds every word followed by one space."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.joined) + 1
        terms = _powers(_HASH_BASE, size)
        terms[1:] *= np.frombuffer(self.joined, np.uint8)
        return np.cumsum(terms, out=terms), _powers(pow(_HASH_BASE, -1, 1 << 64), size)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
