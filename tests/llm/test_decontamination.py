import random
import re

import pyarrow as pa
import pytest

from candlemill.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from candlemill.llm.words import ALPHANUMERIC_TABLE, Words
from candlemill.schemas import LONG, STRING, schema
from tests.builders import make_df
from tests.llm.corpora import (
    to_multiset,
    with_conflicting_columns,
    make_docs_df,
    random_words,
    with_edge_case_rows,
)

QUESTION = "Which of the two rivers is longer, and by how many miles?"
ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Ünï CODE"),
    (None, "nameless one"),
]
ITEMS += [(3, None), (4, "?!")]
ROWS = with_edge_case_rows(
    [
        "So: WHICH of the two-rivers is longer\nand by how... no idea",
        "Ünï code, but not ünï code; a nameless one",
        "which of the two rivers",
        "is longer and by how many miles",
        " ".join(random_words(0, 300_000)) + " " + QUESTION,
    ]
)


def brute_force_matches(text, items, window=10):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start, word in enumerate(words):
            if word in item and tuple(words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, schema(item_id=LONG, text=STRING), items)
    )


def make_benchmark_index(items, window):
    ids, texts = zip(*items)
    return BenchmarkIndex(
        pa.table({"item_id": list(map(str, ids)), "text": texts}), window
    )


@pytest.mark.parametrize("window", [1, 2, 4, 10])
def test_search_matches_brute_force(window):
    rng = random.Random(window)
    items = [(n, " ".join(random_words(n, rng.randint(3, 25), 3))) for n in range(12)]
    texts = [" ".join(random_words(100 + n, rng.randint(0, 300), 4)) for n in range(60)]
    hits = make_benchmark_index(items, window).hits(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in hits] == [
        brute_force_matches(t, items, window) for t in texts
    ]


def test_search_skips_most_unrelated_text(monkeypatch):
    (search,) = make_benchmark_index(ITEMS[:1], 10).searches
    words = Words(pa.array([" ".join(random_words(1, 8000))]), ALPHANUMERIC_TABLE)
    probes, original_slots = [], search._slots
    monkeypatch.setattr(
        search, "_slots", lambda w, ends: probes.extend(ends) or original_slots(w, ends)
    )
    search.occurrences(words)
    assert len(probes) < len(words) / 6


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda _self, start, _stop: (start * 0).astype("uint64")
    )
    hits = (
        make_benchmark_index([(1, "a b c")], 10)
        .hits(pa.array(["a b cd", "x a b c"]))
        .to_pylist()
    )
    assert [row["hit_words"] for row in hits] == [[], [1, 2, 3]]


def test_returns_one_result_per_edge_case_row(spark):
    result_df = find_contamination(
        make_docs_df(spark, ROWS), make_benchmark_df(spark, ITEMS)
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *brute_force_matches(text, ITEMS)) for doc_id, text in ROWS
    )
    assert to_multiset(result_df)[1, 13, tuple(range(1, 11)), ("10", "9")] == 2


def test_sharded_benchmark_matches_brute_force(spark, either_plan):
    result_df = find_contamination(
        make_docs_df(spark, ROWS), make_benchmark_df(spark, ITEMS), shard_bytes=150
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *brute_force_matches(text, ITEMS)) for doc_id, text in ROWS
    )


def test_preserves_clean_rows_without_shuffle(spark):
    docs_df = make_docs_df(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df) == to_multiset(
        docs_df.filter("doc_id IN (3, 4, 6, 7, 8)")
    )
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_docs_df(spark, []), make_benchmark_df(spark, ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        make_docs_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, [], [])])
