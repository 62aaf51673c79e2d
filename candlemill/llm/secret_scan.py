"""Detect credentials in text using a keyword prefilter, anchored patterns and checksum validation.

Aho-Corasick automata find the candidate start positions. Each pattern is matched only at those
positions, so no regular expression scans the full text. Tokens with an embedded checksum are
reported only if it is valid, which distinguishes real tokens from placeholders. Scanning requires
no shuffle.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from candlemill.llm.tasks import map_texts

# Encoding alphabets for checksummed tokens, and the Bech32 generator constants (BIP 173).
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Byte translation tables that normalize text for keyword search while preserving offsets.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("h" if chr(b) in "0123456789abcdef" else " ") for b in range(256)
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretKind:
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords``.

    Keywords are matched after the text is normalized with the ``view`` translation table. Leading
    spaces in a keyword represent the context before the match; the start of the text is treated
    as a space.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    view: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _has_valid_base58_checksum(match: re.Match) -> bool:
    data = _decode_base_n(match[0], BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    expanded_prefix = (
        [ord(c) >> 5 for c in prefix] + [0] + [ord(c) & 31 for c in prefix]
    )
    remainder = 1
    for value in expanded_prefix + [BECH32.index(digit) for digit in digits]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


_CRC32_TOKEN_PATTERN = r"(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})"

GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretKind("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretKind("hex", (" " + "h" * 24,), "[0-9a-f]+", view=HEX_MASK_TABLE),
)
CHECKSUMMED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_" + _CRC32_TOKEN_PATTERN,
        _has_valid_crc32,
    ),
    SecretKind("npm", ("npm_",), "npm_" + _CRC32_TOKEN_PATTERN, _has_valid_crc32),
    SecretKind(
        "age",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _has_valid_bech32_checksum,
    ),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        _has_valid_base58_checksum,
    ),
)
KINDS = GENERIC_KINDS + CHECKSUMMED_KINDS


def find_secrets(docs_df: DataFrame, kinds: Sequence[SecretKind] = KINDS) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) for each row.

    For each kind, the leftmost non-overlapping matches are selected, and those that fail validation
    are dropped. Matches of different kinds may overlap. Offsets are zero-based code point indices
    with exclusive ends. The array is sorted by start offset, then by position in ``kinds``.

    Null or empty text yields an empty array, and long text is never truncated. Each row is
    processed independently, even if its ID is null or duplicated. Empty input yields empty output.
    """
    scanner = SecretScanner(kinds)
    secrets = map_texts(
        lambda texts: pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        ),
        "text",
        "array<struct<kind:string,start:long,end:long>>",
    )
    return docs_df.select("doc_id", secrets.alias("secrets"))


def redacted(text: Column | str, kinds: Sequence[SecretKind] = KINDS) -> Column:
    """Replace each secret, or group of overlapping secrets, with ``[kind]``, preserving nulls."""
    scanner = SecretScanner(kinds)
    redacted_text = map_texts(
        lambda texts: pa.array(
            [scanner.redact(text) for text in texts.to_pylist()], pa.string()
        ),
        text,
        "string",
    )
    return when(isnotnull(text), redacted_text)


class SecretScanner:
    """Scan for secrets using one automaton per translation table and one regex per kind."""

    def __init__(self, kinds: Sequence[SecretKind]):
        self.kinds = list(kinds)
        self.patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self.automata = defaultdict(ahocorasick.Automaton)
        for kind_idx, kind in enumerate(kinds):
            automaton = self.automata[kind.view]
            for keyword in kind.keywords:
                entries = [
                    *automaton.get(keyword, []),
                    (kind_idx, len(keyword.lstrip())),
                ]
                automaton.add_word(keyword, entries)
        for automaton in self.automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = []
        last_ends = [0] * len(self.kinds)
        for start, kind_idx in sorted(self._hits(text)):
            if start >= last_ends[kind_idx] and (
                match := self.patterns[kind_idx].match(text, start)
            ):
                last_ends[kind_idx] = match.end()
                if self.kinds[kind_idx].is_valid(match):
                    spans.append((self.kinds[kind_idx].name, start, match.end()))
        return spans

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and kind index of each keyword match."""
        ascii_bytes = b" " + text.encode("ascii", "replace")
        for table, automaton in self.automata.items():
            for end, entries in automaton.iter(
                ascii_bytes.translate(table).decode("latin-1")
            ):
                for kind_idx, length in entries:
                    yield end - length, kind_idx
