import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from candlemill.llm.corpus import WORD_TOKENIZER, resolve_tokenizer_path
from candlemill.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    count_prefix_tokens,
    truncate_to_token_budget,
)
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    random_texts,
    random_words,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    "tion",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'re",
    "'ll",
    "'l",
    "'T",
]
TEXT_FRAGMENTS += ["İ", "ΑΣ", "é", "é", "̸", "하", "漢", "😀", "1", "23", "!", "..."]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "\xa0",
    " ",
    "\x00",
    "\x1c",
    "\x85",
]


def get_reference_token_counts(texts, tokenizer_name=WORD_TOKENIZER):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(texts, add_special_tokens=False)
    return [len(encoding) for encoding in encodings]


def get_prefixes(text):
    return [text[:length] for length in range(len(text) + 1)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_prefix_counts_match_reference_tokenizer(name):
    texts = [
        *random_texts(TEXT_FRAGMENTS, 800, 14),
        "",
        "a" * 400,
        "international" * 20,
        " " * 70 + "x",
    ]
    normalized_texts, count_tables = PrefixCounter(resolve_tokenizer_path(name)).tables(
        texts
    )
    expected = get_reference_token_counts(
        [prefix for text in normalized_texts for prefix in get_prefixes(text)], name
    )
    assert [count for table in count_tables for count in table] == expected
    assert [table[-1] for table in count_tables] == get_reference_token_counts(
        texts, name
    )


def test_count_tokens_handles_edge_case_rows(spark):
    rows = with_edge_case_rows(
        ["a b c", "a b c é", " ".join(random_words(0, 100_000)), "z" * 200_000]
    )
    texts = [text or "" for _, text in rows]
    result = count_tokens(
        make_docs_df(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), limit=3
    )
    assert to_multiset(result.drop("fitting_chars", "fitting_tokens")) == to_multiset(
        (doc_id, len(text.encode()), count, count > 3)
        for (doc_id, _), text, count in zip(
            rows, texts, get_reference_token_counts(texts)
        )
    )
    assert to_multiset(result.filter("doc_id = 2")) == to_multiset(
        [(2, 8, 4, True, 6, 3)]
    )


def test_truncation_returns_longest_prefix_within_budget(spark):
    text = "An internationalisation isn't cheap"
    reference_counts = list(
        zip(get_prefixes(text), get_reference_token_counts(get_prefixes(text)))
    )
    docs = make_docs_df(spark, [(1, text), (2, None)])
    count_tables = spark.createDataFrame(
        count_prefix_tokens(docs, resolve_tokenizer_path(WORD_TOKENIZER)).toArrow()
    )
    for budget in (0, 2, 3, 99):
        longest = [entry for entry in reference_counts if entry[1] <= budget][-1]
        assert to_multiset(
            truncate_to_token_budget(count_tables, budget)
        ) == to_multiset([(1, *longest), (2, "", 0)])


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not a supported"):
        PrefixCounter(str(tmp_path / "other.json"))


def test_empty_input_returns_empty_result(spark):
    assert count_tokens(
        make_docs_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
