"""Tests for the toxicity classifier, using made-up toxic words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.toxicity import (
    TrainingConfig,
    _minimise_risk,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from candlemill.schemas import INT, LONG, schema
from tests.builders import make_df
from tests.llm.corpora import (
    to_multiset,
    with_conflicting_columns,
    make_docs_df,
    random_words,
    with_edge_case_rows,
)

TOXIC_WORDS = ["blorfing", "snarkle", "grimwit", "zonkhead"]


def generate_text(seed, is_toxic, length=30):
    rng = random.Random(seed)
    words = random_words(seed, length, 300)
    for toxic_word in rng.sample(TOXIC_WORDS, 2 * is_toxic):
        words.insert(rng.randrange(length), toxic_word)
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, schema(doc_id=LONG, toxic=INT), rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a third of the toxic texts labelled positive and no negative labels."""
    rows = with_edge_case_rows(generate_text(n, n % 5 == 0) for n in range(1, 1501))
    labels = [(n, 1) for n in range(15, 1501, 15)] + [
        (15, 1),
        (None, 1),
        (7, None),
        (9999, 1),
    ]
    config = TrainingConfig(max_positives=90, max_unlabelled=1200)
    return fit_toxicity(
        make_docs_df(spark, rows), make_labels_df(spark, labels), 0.2, config
    )


def test_classifies_unseen_texts_accurately(model):
    is_toxic = np.arange(400) % 4 == 0
    texts = [generate_text(5000 + n, bool(toxic)) for n, toxic in enumerate(is_toxic)]
    assert ((model.scores(pa.array(texts)) >= 0.7) == is_toxic).mean() >= 0.99


def test_scores_edge_case_rows_and_detects_toxic_words_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(0, False, 400_000)
    rows = with_edge_case_rows(
        ["“SNARKLE”—Grimwit!", "harmless", long_text, f"{long_text} zonkhead blorfing"]
    )
    docs = make_docs_df(spark, rows)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.7) == [1, 1, 4]
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 4)")
    )
    assert drop_toxic(
        docs, model, threshold=min(score for _, score in scores)
    ).isEmpty()


def test_estimated_negative_class_risk_stays_non_negative():
    is_positive = np.arange(200) < 50
    unique_terms = [[row] for row in range(200)]
    features = pa.table(
        {"terms": unique_terms, "positive": is_positive, "unlabelled": ~is_positive}
    )
    weights, bias = _minimise_risk(features, 200, prior=0.4, steps=300)
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.02


def test_flags_nothing_without_positive_examples(spark):
    docs = make_docs_df(spark, [(1, "snarkle")])
    empty_docs = make_docs_df(spark, [])
    assert to_multiset(
        score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, [])))
    ) == to_multiset([(1, 0)])
    assert score_toxicity(
        empty_docs, fit_toxicity(empty_docs, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_fits_when_only_positive_example_has_null_text(spark):
    docs = make_docs_df(spark, [(1, None), (2, "fine")])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, make_labels_df(spark, [(1, 1)]), 0.1)
        ).count()
        == 2
    )
