"""Word-level suffix automaton for computing matching statistics against reference passages.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). For ``n``
words, the automaton has fewer than ``2n`` states and ``3n`` edges, so it uses at most 48 bytes per
word, excluding the vocabulary.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from candlemill.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

_SEPARATOR = -1


class SuffixAutomaton:
    def __init__(self, passages: Iterable[Sequence[bytes]]):
        self.vocabulary = vocabulary = {}
        symbols = []
        for words in passages:
            symbols += [vocabulary.setdefault(word, len(vocabulary)) for word in words]
            symbols.append(_SEPARATOR)
        edges, links, lengths = _build_states(symbols)

        degrees = np.fromiter(map(len, edges), np.int64)
        labels = np.fromiter(chain.from_iterable(edges), np.int32)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = np.argsort(
            (lengths_to_segment_ids(degrees) << 32) + labels, kind="stable"
        )
        self.labels = array("i", labels[order].tobytes())
        self.targets = array("i", targets[order].tobytes())
        self.first_edges = array(
            "i", lengths_to_offsets(degrees).astype(np.int32).tobytes()
        )
        self.links = array("i", links)
        self.lengths = array("i", lengths)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match in any reference passage ending at each word."""
        labels = self.labels
        targets = self.targets
        edge_offsets = self.first_edges
        state = length = 0
        match_lengths = []
        for symbol in map(self.vocabulary.get, words):
            if symbol is None:
                state = length = 0
            else:
                # Following suffix links terminates: the initial state has an edge for every known word.
                while True:
                    stop = edge_offsets[state + 1]
                    edge = bisect_left(labels, symbol, edge_offsets[state], stop)
                    if edge < stop and labels[edge] == symbol:
                        break
                    state = self.links[state]
                    length = self.lengths[state]
                state = targets[edge]
                length += 1
            match_lengths.append(length)
        return match_lengths


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return the outgoing edges, suffix link and longest substring length for each state."""
    edges, links, lengths = [{}], [-1], [0]
    last_state = 0
    for length, symbol in enumerate(symbols, 1):
        state, last_state = last_state, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(length)
        while (
            state >= 0
            and (target := edges[state].setdefault(symbol, last_state)) == last_state
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last_state] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last_state] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    return edges, links, lengths
