"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import re
import zlib

import pytest

from candlemill.llm import secret_scan
from candlemill.llm.secret_scan import KINDS, SecretScanner, find_secrets, redacted
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    random_texts,
    with_edge_case_rows,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "password",
    "PassWD",
    "secre",
    "token",
    "api_key",
    "APIKEY",
    "toKen",
    "=",
    ":",
    " ",
    "'",
    '"',
]
TEXT_FRAGMENTS += [
    "AKIA",
    "akia",
    "Q7" * 4,
    "0123456789ab",
    "f",
    "x.y",
    "😀",
    "İ",
    "\n",
]


def brute_force(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** n % len(alphabet)] for n in range(length)
    )[::-1]


def make_crc_token(prefix):
    body = "MadeUpForTheTest" + "x" * 14
    return (
        prefix + body + encode_base_n(zlib.crc32(body.encode()), secret_scan.BASE62, 6)
    )


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data), secret_scan.BASE58, 111)


def test_prefiltered_scan_matches_full_scan():
    scanner = SecretScanner(KINDS)
    texts = random_texts(TEXT_FRAGMENTS, 5000, 30)
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert list(map(scanner.spans, texts)) == expected


@pytest.mark.parametrize(
    "kind, token",
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
        # All 32 bytes of this key are 0x42.
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
    ids=["github", "npm", "wallet", "age"],
)
def test_detects_token_only_with_valid_checksum(kind, token):
    scanner = SecretScanner(KINDS)
    assert scanner.spans(f"é {token}.") == [(kind, 2, 2 + len(token))]
    assert scanner.spans(f"é {token[:20]}7{token[21:]}.") == []


def test_returns_one_result_per_edge_case_row(spark):
    rows = with_edge_case_rows(
        ["😀 token = 'abcdef'", "token=" + "a" * 24, "x " * 900_000 + "AKIA" * 5]
    )
    actual = to_multiset(find_secrets(make_docs_df(spark, rows)))
    assert actual == to_multiset((doc_id, brute_force(text)) for doc_id, text in rows)
    assert actual[2, (("assign", 0, 30), ("hex", 6, 30))] == 1


def test_redaction_merges_overlapping_secrets(spark):
    docs_df = make_docs_df(
        spark, [(1, f"a token={'b' * 30} z {'AKIA' * 5}"), (2, None), (3, "clean")]
    )
    expected = [(1, "a [assign] z [access]"), (2, None), (3, "clean")]
    assert to_multiset(docs_df.select("doc_id", redacted("text"))) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_docs_df(spark, [])).isEmpty()
