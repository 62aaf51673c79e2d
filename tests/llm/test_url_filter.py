import re

import pyarrow as pa
import pytest

from candlemill.llm.queries import SITE_RULES
from candlemill.llm.url_filter import (
    MAX_POSITIONS,
    ShiftAnd,
    UrlRule,
    filter_allowed_pages,
    apply_url_rules,
)
from candlemill.schemas import LONG, STRING, schema
from tests.builders import make_df
from tests.llm.corpora import to_multiset, with_conflicting_columns, random_texts

LONG_PATH = "/es/" + "x" * 1_000_000
URL_FILTER_CASES = [
    (
        "HTTP://Blog.EXAMPLE.com/en/1?x=/",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://www.example.com/en/#top",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
    ("https://example.com?to=x://net/es/", "example.com", "", None, "allow"),
    ("https://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    ("://net" + LONG_PATH, "net", LONG_PATH, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, schema(page_id=LONG, url=STRING), rows)
    )


def glob_to_regex(glob):
    def translate_token(token):
        if token[0] == "*":
            return "[^/]*" if token == "*" else ".*"
        return "[^/]" if token == "?" else re.escape(token[-1])

    return "".join(map(translate_token, re.findall(r"\*+|\\?.", glob)))


def test_multiword_automaton_matches_regex_reference():
    globs = sorted(
        random_texts(["a", "b", "/", ".", "é", "*", "**", "?", "\\*"], 300, 8), key=len
    )[:40:-1]
    texts = ["", *random_texts(["a", "b", "/", ".", "é", "*"], 1500, 7)]
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            len(globs),
        )
        for text in texts
    ]
    automaton = ShiftAnd(globs)
    assert len(automaton.initial) > 10 and len(set(expected)) > 20
    assert automaton.first_matches(pa.array(texts)).tolist() == expected


def test_longest_matching_site_rule_takes_precedence(spark):
    rows = [
        *enumerate(URL_FILTER_CASES),
        (0, URL_FILTER_CASES[0]),
        (None, URL_FILTER_CASES[1]),
    ]
    pages = make_pages_df(spark, [(page_id, case[0]) for page_id, case in rows])
    assert to_multiset(apply_url_rules(pages, SITE_RULES)) == to_multiset(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_filter_breaks_ties_by_rule_order_and_preserves_columns(spark):
    rules = [UrlRule.glob("allow", "**.pdf"), UrlRule.glob("block", "bet*/*")]
    pages = make_pages_df(
        spark, enumerate(["x://bet.test/a.pdf", "x://bet.test/a", "x://other.test/"])
    )
    assert to_multiset(
        filter_allowed_pages(pages, rules, default="block")
    ) == to_multiset(pages.filter("page_id = 0"))
    assert to_multiset(filter_allowed_pages(pages, [])) == to_multiset(pages)


def test_rejects_rules_too_large_to_broadcast():
    with pytest.raises(ValueError, match="several passes"):
        ShiftAnd(["x" * MAX_POSITIONS])


def test_empty_input_returns_empty_result(spark):
    assert apply_url_rules(make_pages_df(spark, []), SITE_RULES).isEmpty()
