"""URL allow and block rules, with all globs matched at once by a bit-parallel automaton.

See Baeza-Yates and Gonnet, "A New Approach to Text Searching" (1992). Each position of each glob is
one bit in a state vector of 64-bit words, and one shift and a few masks advance all positions by a
byte. The masks are broadcast, so pages are filtered without a shuffle.

Globs match the whole *canonical URL*: the host followed by the path. In a glob, ``*`` matches any
characters except ``/``, ``**`` matches any characters, and ``?`` matches one character other than
``/``. A backslash escapes the next character.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from candlemill.llm.arrays import to_byte_buffers, to_struct_array
from candlemill.llm.tasks import map_texts, broadcast_with_code

# The two mask tables take 64 bytes per position, so this keeps them within 64 MB.
MAX_POSITIONS = 1 << 20

_STATE_WORDS_PER_BATCH = 1 << 16
_ONE = np.uint64(1)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a ``verdict`` to URLs matching any of its ``globs``."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, glob: str) -> "UrlRule":
        return cls(verdict, glob, (glob,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "UrlRule":
        """Create a rule for paths that start with ``path`` on ``host`` and all its subdomains."""
        if "/" in host or not path.startswith("/"):
            raise ValueError(
                "a site rule needs a bare host and a path that starts with /"
            )
        name = host.encode().lower().decode() + path
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", name)
        return cls(verdict, name, (f"{escaped}**", f"*.{escaped}**"))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` (if any) to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path without the query string or fragment; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The matching rule with the longest name takes precedence, with ties broken by rule order. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated.
    Rows are processed independently, including those with null or duplicate ids. Empty input yields
    empty output. Raises ``ValueError`` if the globs exceed ``MAX_POSITIONS`` bytes in total.
    """
    parsed_df = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    rule_match = _build_verdict_column(
        parsed_df, concat("host", "path"), rules, default
    )
    return parsed_df.select("*", rule_match.alias("ruling")).select(
        *parsed_df.columns, "ruling.*"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Return the rows of ``pages`` whose verdict under :func:`apply_url_rules` is ``allow``."""
    rule_match = _build_verdict_column(
        pages, concat(url_host("url"), url_path("url")), rules, default
    )
    return pages.filter(rule_match["verdict"] == "allow")


def _build_verdict_column(
    pages: DataFrame, canonical_url: Column, rules: Sequence[UrlRule], default: str
) -> Column:
    matcher = broadcast_with_code(pages.sparkSession, _RuleMatcher(rules, default))
    return_type = "rule string, verdict string"
    return map_texts(lambda urls: matcher.value.judge(urls), canonical_url, return_type)


class _RuleMatcher:
    def __init__(self, rules: Sequence[UrlRule], default: str):
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        rule_by_glob = [rule for rule in sorted_rules for _ in rule.globs]
        self.automaton = ShiftAnd(
            [glob for rule in sorted_rules for glob in rule.globs]
        )
        self.names = pa.array(
            [*(rule.name for rule in rule_by_glob), None], pa.string()
        )
        self.verdicts = pa.array([*(rule.verdict for rule in rule_by_glob), default])

    def judge(self, urls: pa.Array) -> pa.Array:
        glob_idx = self.automaton.first_matches(urls)
        return to_struct_array(
            rule=self.names.take(glob_idx), verdict=self.verdicts.take(glob_idx)
        )


class ShiftAnd:
    """A Shift-And automaton that matches multiple globs at once.

    Each glob has a start bit and one bit per byte it consumes. After reading a byte, a bit is set
    if the previous bit was set and ``steps`` allows the byte, or if it was already set and
    ``loops`` allows the byte. These self-loops implement ``*`` and ``**``.
    """

    def __init__(self, globs: Sequence[str]):
        if sum(len(glob.encode()) + 1 for glob in globs) > MAX_POSITIONS:
            raise ValueError(f"globs of over {MAX_POSITIONS} bytes need several passes")
        # Byte classes: one per literal byte, followed by the five used for wildcards.
        all_bytes = np.arange(256)
        is_continuation = all_bytes >> 6 == 2
        in_segment = all_bytes != ord("/")
        wildcard_classes = [
            all_bytes < 0,
            all_bytes >= 0,
            in_segment,
            in_segment & ~is_continuation,
            is_continuation,
        ]
        byte_classes = np.vstack([np.eye(256, dtype=bool), *wildcard_classes])
        no_byte, any_byte, segment_byte, lead_byte, continuation_byte = range(256, 261)

        transitions, loops, starts, ends = [], [], [], []
        for glob in globs:
            starts.append(len(transitions))
            transitions.append(no_byte)
            loops.append(no_byte)
            for token in re.findall(r"(?s)\*+|\\?.", glob):
                if token[0] == "*":
                    loops[-1] = segment_byte if token == "*" else any_byte
                elif token == "?":
                    transitions.append(lead_byte)
                    loops.append(continuation_byte)
                else:
                    transitions.extend(token[-1].encode())
                    loops.extend([no_byte] * (len(transitions) - len(loops)))
            ends.append(len(transitions) - 1)

        padding = [no_byte] * (64 - len(transitions) % 64)
        transitions, loops = np.array(transitions + padding), np.array(loops + padding)
        self.steps = np.stack(
            [_pack_bits(in_class[transitions]) for in_class in byte_classes.T]
        )
        self.loops = np.stack(
            [_pack_bits(in_class[loops]) for in_class in byte_classes.T]
        )
        self.initial = _pack_bits(np.isin(np.arange(len(transitions)), starts))
        self.accepting = _pack_bits(np.isin(np.arange(len(transitions)), ends))
        self.undecided = ~(self.accepting & _pack_bits(loops == any_byte))
        self.ends = np.array(ends, np.int64)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        batch_size = _STATE_WORDS_PER_BATCH // len(self.initial) + 1
        glob_idx = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self.accepting
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - _ONE))
            first_match = np.searchsorted(self.ends, lowest_set_bit)
            glob_idx[start : start + batch_size] = np.where(
                bits != 0, first_match, len(self.ends)
            )
        return glob_idx

    def _final_states(self, texts: pa.Array) -> np.ndarray:
        """Advance all texts in lockstep, each until it ends or its state can no longer change."""
        data, offsets = to_byte_buffers(texts)
        states = np.tile(self.initial, (len(texts), 1))
        final_states = np.empty_like(states)
        rows, cursors, ends = np.arange(len(texts)), offsets[:-1], offsets[1:]
        while len(rows):
            is_active = (cursors < ends) & (states & self.undecided).any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = states[~is_active]
                rows, cursors, ends, states = (
                    x[is_active] for x in (rows, cursors, ends, states)
                )
            shifted = states << _ONE
            shifted[:, 1:] |= states[:, :-1] >> np.uint64(63)
            current_bytes = data[cursors]
            states = (
                shifted & self.steps[current_bytes] | states & self.loops[current_bytes]
            )
            cursors = cursors + 1
        return final_states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view("<u8")
