import random
from itertools import groupby

import pytest

from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    random_words,
    with_edge_case_rows,
)


def brute_force_deduplicate(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for ngram in get_ngrams(words):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in rows:
        is_removed = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                is_removed[start : start + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(words)), is_removed.__getitem__)
            if removed
        ]
        deduplicated_text = b" ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), sum(is_removed), spans, deduplicated_text.decode()


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_returns_longest_match_lengths(seed):
    passages = [random_words(seed * 10 + n, 30, 3) for n in range(4)]
    words = random_words(seed + 99, 200, 4)
    substrings = {
        tuple(p[start:stop])
        for p in passages
        for stop in range(31)
        for start in range(stop + 1)
    }
    expected = [
        max(
            stop - start
            for start in range(stop + 1)
            if tuple(words[start:stop]) in substrings
        )
        for stop in range(1, len(words) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(words) == expected


def test_removes_only_passages_of_at_least_50_words_seen_in_earlier_documents(spark):
    shared_words = random_words(0, 80)
    long_doc = random_words(1, 20_000)
    texts = [
        shared_words,
        [*random_words(2, 5), *shared_words[10:60], *random_words(3, 5)],
        [*random_words(4, 5), *shared_words[10:59], *random_words(5, 30)],
        [*shared_words[20:59], *random_words(5, 11)],
        random_words(6, 60) * 2,
        long_doc,
        [*long_doc[:9000], "changed", *long_doc[9001:]],
        ["again"] * 20_000,
        ["again"] * 60,
        [word.upper() for word in shared_words],
    ]
    rows = with_edge_case_rows(
        " \n"[i % 2].join(words) for i, words in enumerate(texts)
    )
    actual = to_multiset(remove_repeated_passages(make_docs_df(spark, rows)))
    assert actual == to_multiset(brute_force_deduplicate(rows, 50))
    assert {row[0]: row[2] for row in actual if row[2]} == {
        2: 50,
        4: 50,
        7: 19_999,
        9: 60,
    }


def test_overlapping_repeats_across_shards_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    shared_words = random_words(0, 40, 4)
    texts = [
        random_words(n, rng.randint(0, 60), 4) + shared_words[rng.randint(0, 40) :]
        for n in range(90)
    ]
    rows = [
        (rng.randint(-30, 30), " ".join(words)) for words in texts + [shared_words] * 40
    ]
    broadcast_words = 10_000 if either_plan == "broadcast" else 60
    result_df = remove_repeated_passages(
        make_docs_df(spark, rows), 6, 20, broadcast_words
    )
    assert to_multiset(result_df) == to_multiset(brute_force_deduplicate(rows, 6))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()
