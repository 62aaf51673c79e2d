"""Segmentation lattice construction and path search over the piece matches in a batch of text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from candlemill.llm.arrays import lengths_to_offsets, concat_ranges
from candlemill.llm.piece_pairs import PiecePairs
from candlemill.llm.suffix_array import SuffixArray


class Lattice:
    """Lattice with one edge per match of ``patterns[candidate_ids]``, sorted by position.

    The lattice splits into independent segments at breakpoints that no edge spans. Positions are
    relative to the segment start, so all segments can be relaxed in the same vectorized pass.
    """

    def __init__(
        self, symbols: np.ndarray, patterns: np.ndarray, candidate_ids: np.ndarray
    ):
        index = SuffixArray(symbols, patterns.shape[1])
        low, high = index.find(patterns[candidate_ids])
        starts = index.order[concat_ranges(low, high - low)]
        pieces = np.repeat(candidate_ids, high - low)
        self.lengths = np.maximum(1, np.count_nonzero(patterns, axis=1)).astype(
            np.int32
        )

        nodes = np.arange(len(symbols) + 1)
        open_counts = np.bincount(starts + 1, minlength=len(nodes))
        close_counts = np.bincount(starts + self.lengths[pieces], minlength=len(nodes))
        self.is_break = np.cumsum(open_counts - close_counts) == 0
        positions = nodes - np.maximum.accumulate(nodes * self.is_break)
        positions = positions.astype(np.min_scalar_type(positions.max()))[starts]
        sort_order = np.argsort(positions, kind="stable")
        self.starts = starts[sort_order]
        self.pieces = pieces[sort_order]
        self.position_offsets = lengths_to_offsets(np.bincount(positions)).tolist()

    def __len__(self) -> int:
        return len(self.is_break)

    def edges_by_position(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edge starts, ends and pieces grouped by position. Ends are unique per group."""
        for low, high in pairwise(self.position_offsets):
            starts = self.starts[low:high]
            pieces = self.pieces[low:high]
            yield starts, starts + self.lengths[pieces], pieces

    def trace_back(self, last_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the path's starts and pieces by backtracking through each node's last piece."""
        is_boundary = self.is_break.copy()
        cursors = np.flatnonzero(self.is_break)[1:]
        while len(cursors):
            cursors = cursors - self.lengths[last_pieces[cursors]]
            cursors = cursors[~self.is_break[cursors]]
            is_boundary[cursors] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], last_pieces[boundaries[1:]]


def relax_by_scores(scores: np.ndarray, lattice: Lattice, unknown: int) -> np.ndarray:
    """Return the last piece of the Viterbi path to each node under a unigram model."""
    last_pieces = np.full(len(lattice), unknown, np.int32)
    best_scores = np.full(len(lattice), -np.inf)
    for starts, ends, pieces in lattice.edges_by_position():
        path_scores = (
            np.where(lattice.is_break[starts], 0, best_scores[starts]) + scores[pieces]
        )
        improved = np.flatnonzero(path_scores > best_scores[ends])
        best_scores[ends[improved]], last_pieces[ends[improved]] = (
            path_scores[improved],
            pieces[improved],
        )
    return last_pieces


def relax_by_merges(pairs: PiecePairs, lattice: Lattice, unknown: int) -> np.ndarray:
    """Return the unique BPE piece ending at each node that is compatible with its predecessor."""
    last_pieces = np.full(len(lattice), unknown, np.int32)
    for starts, ends, pieces in lattice.edges_by_position():
        compatible = np.flatnonzero(pairs.fit(last_pieces[starts], pieces))
        last_pieces[ends[compatible]] = pieces[compatible]
    return last_pieces
