"""Toxicity scoring with a positive-unlabelled (PU) classifier.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Unlabelled
text is a mixture with a known fraction of toxic text, the class prior. The loss on non-toxic text
is therefore the loss on unlabelled text minus the prior times the loss on the toxic examples, so no
negative labels are needed.

The model is linear in binary term features, so a few insults weigh as much in a long text as in a
short one. Spark counts terms in two bounded samples, NumPy fits the weights, and the model is
broadcast to score documents without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    crc32,
    desc,
    lit,
    xxhash64,
)

from candlemill.llm.adam import Adam
from candlemill.llm.arrays import (
    group_values_by_row,
    lengths_to_segment_ids,
    run_start_mask,
)
from candlemill.llm.tasks import (
    bounded_sample,
    map_chunks,
    map_texts,
    broadcast_with_code,
    text_or_empty,
)
from candlemill.llm.words import ALPHANUMERIC_TABLE, Words
from candlemill.runtime import materialize, scratch_scope

THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6)
_TERM_BITS = 44
_FILTER_BITS = 22

# Minimum log-likelihood ratio of a term, as a fraction of the log of the number of terms tested.
_MIN_SURPRISE = 0.4
# L2 regularization strength, relative to the loss of one misclassified toxic example.
_PENALTY = 0.003


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first four fields cap the data sampled and collected."""

    max_positives: int = 20_000
    max_unlabelled: int = 40_000
    max_candidate_terms: int = 1 << 18
    max_terms: int = 4096
    min_term_support: int = 3
    steps: int = 300


class Vocabulary:
    """Maps term hashes to consecutive term ids."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.might_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.might_hold[self.terms >> (_TERM_BITS - _FILTER_BITS)] = True

    def __len__(self) -> int:
        return len(self.terms)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, term id) pairs found in ``texts``, sorted by row."""
        rows, terms = _extract_term_hashes(texts)
        candidates = np.flatnonzero(
            self.might_hold[terms >> (_TERM_BITS - _FILTER_BITS)]
        )
        rows, terms = rows[candidates], terms[candidates]
        term_ids = np.searchsorted(self.terms[:-1], terms)
        in_vocabulary = self.terms[term_ids] == terms
        return _deduplicate_pairs(rows[in_vocabulary], term_ids[in_vocabulary])


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, term_ids = self.vocabulary.find(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[term_ids], len(texts))
        )

    def column(self, spark: SparkSession, text: Column | str = "text") -> Column:
        model = broadcast_with_code(spark, self)
        return map_texts(
            lambda texts: pa.array(model.value.scores(texts)), text, "double"
        )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic third of all ids as the holdout set for model evaluation."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model whose positives are the ``docs`` marked 1 in ``labels`` (``doc_id``, ``toxic``).

    All of ``docs`` serve as unlabelled data. Other labels are only used to estimate the class
    ``prior`` when it is not given, which assumes the labelled rows are a representative sample.

    Null labels and null ids are ignored. An id is positive if any of its labels is, and duplicate
    texts count once. With no positive documents, the model scores every text 0.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    if prior is None:
        (prior,) = doc_labels.agg(avg(col("toxic").cast("double"))).first()
    examples = materialize(
        _sample_training_examples(docs, doc_labels.filter("toxic"), config)
    )
    n_positive, n_unlabelled = examples.agg(
        count_if("positive"), count_if("unlabelled")
    ).first()
    if not (n_positive and n_unlabelled and prior):
        return ToxicityModel(Vocabulary(np.empty(0, np.int64)), np.empty(0), -np.inf)

    vocabulary = _select_discriminative_terms(
        examples, n_positive, n_unlabelled, prior, config
    )
    broadcast_vocabulary = broadcast_with_code(docs.sparkSession, vocabulary)

    def encode_terms(texts: pa.Array) -> pa.Array:
        rows, term_ids = broadcast_vocabulary.value.find(texts)
        return group_values_by_row(term_ids.astype(np.int32), rows, len(texts))

    terms_col = map_texts(encode_terms, "text", "array<int>").alias("terms")
    features = (
        examples.select("copy", "positive", "unlabelled", terms_col)
        .toArrow()
        .sort_by("copy")
    )
    weights, bias = _minimise_risk(features, len(vocabulary), prior, config.steps)
    return ToxicityModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1; higher means more likely toxic.

    Long texts are not truncated. Null or empty text scores like text with no vocabulary terms. Rows
    are scored independently, even with null or duplicate ids. Empty input yields empty output.
    """
    return docs.select("doc_id", model.column(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``."""
    return docs.filter(model.column(docs.sparkSession) < threshold)


def _sample_training_examples(
    docs: DataFrame, positive_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ids, then return their distinct texts flagged ``positive``, ``unlabelled`` or both."""
    ids = docs.select("doc_id").dropna()
    toxic_ids = ids.join(positive_labels, "doc_id", "left_semi")
    positives = bounded_sample(toxic_ids, "doc_id", config.max_positives, seed=1)
    unlabelled = bounded_sample(ids, "doc_id", config.max_unlabelled, seed=2)
    sampled_ids = positives.withColumn("positive", lit(True)).union(
        unlabelled.withColumn("positive", lit(False))
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("text")
        .agg(
            F.max("positive").alias("positive"),
            (~F.min("positive")).alias("unlabelled"),
        )
        .withColumn("copy", xxhash64("text"))
    )


def _select_discriminative_terms(
    examples: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> Vocabulary:
    """Select the terms most significantly overrepresented in toxic versus unlabelled examples.

    The frequency ratio is at most ``1 / prior``. A term must exceed the square root of that bound.
    """
    positive_counts = (
        _compute_document_frequencies(
            examples.filter("positive"),
            lambda texts: _deduplicate_pairs(*_extract_term_hashes(texts)),
        )
        .filter(col("texts") >= min(config.min_term_support, n_positive))
        .orderBy(desc("texts"), "term")
        .limit(config.max_candidate_terms)
        .toArrow()
        .sort_by("term")
    )
    candidates = Vocabulary(positive_counts["term"].to_numpy())
    broadcast_candidates = broadcast_with_code(examples.sparkSession, candidates)
    unlabelled_counts = _compute_document_frequencies(
        examples.filter("unlabelled"),
        lambda texts: broadcast_candidates.value.find(texts),
    )
    unlabelled_counts = unlabelled_counts.toArrow()
    broadcast_candidates.destroy()

    observed = positive_counts["texts"].to_numpy() / (n_positive + 1)
    expected = np.bincount(
        unlabelled_counts["term"], unlabelled_counts["texts"], len(candidates)
    )
    expected = (expected + 0.5) / (n_unlabelled + 1)
    log_likelihood_ratio = n_positive * (
        observed * np.log(observed / expected)
        + (1 - observed) * np.log((1 - observed) / (1 - expected))
    )
    ranked = np.argsort(-log_likelihood_ratio, kind="stable")
    is_discriminative = observed * prior**0.5 > expected
    is_discriminative &= log_likelihood_ratio >= _MIN_SURPRISE * np.log(
        len(candidates) + 1
    )
    return Vocabulary(
        candidates.terms[ranked[is_discriminative[ranked]][: config.max_terms]]
    )


def _compute_document_frequencies(
    examples: DataFrame, extract_terms: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Return the number of ``texts`` that contain each ``term``."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        terms, doc_counts = np.unique(
            extract_terms(batch["text"])[1], return_counts=True
        )
        return {"term": terms, "texts": doc_counts}

    partial_counts = map_chunks(
        examples.select("text"), count_terms, "term long, texts long"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _minimise_risk(
    features: pa.Table, term_count: int, prior: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative risk under the sigmoid loss.

    Weights are clipped at zero, so padding a toxic text with other words cannot lower its score.
    """
    rows = pc.list_parent_indices(features["terms"]).to_numpy()
    term_ids = pc.list_flatten(features["terms"]).to_numpy()
    is_positive, is_unlabelled = (
        features[name].to_numpy() for name in ("positive", "unlabelled")
    )
    positive_loss_weights = prior * is_positive / is_positive.sum()
    negative_loss_weights = is_unlabelled / is_unlabelled.sum() - positive_loss_weights
    l2_penalty = _PENALTY * prior / is_positive.sum()

    weights = np.zeros(term_count)
    bias = np.array([np.log(prior)])
    optimiser = Adam([weights, bias])
    for step in range(steps):
        scores = _sigmoid(bias + np.bincount(rows, weights[term_ids], len(features)))
        # An estimated loss below zero on non-toxic text indicates overfitting. In that case, take
        # a gradient ascent step on that loss instead of minimising the risk.
        score_grads = (
            negative_loss_weights - positive_loss_weights
            if negative_loss_weights @ scores >= 0
            else -negative_loss_weights
        )
        logit_grads = score_grads * scores * (1 - scores)
        weight_grads = (
            np.bincount(term_ids, logit_grads[rows], term_count) + l2_penalty * weights
        )
        optimiser.step(
            [weight_grads, logit_grads.sum(keepdims=True)], 0.2 * (1 - step / steps)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term: unigrams, bigrams and stems of longer words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words(normalized, ALPHANUMERIC_TABLE)
    rows = lengths_to_segment_ids(words.counts)
    starts = words.byte_offsets[:-1]
    ends = words.byte_offsets[1:] - 1
    bigram_idx = np.flatnonzero(rows[:-1] == rows[1:])
    spans = [
        (rows, starts, ends),
        (rows[bigram_idx], starts[bigram_idx], ends[bigram_idx + 1]),
    ]
    for stem_length in _STEM_BYTES:
        stem_idx = np.flatnonzero(ends - starts > stem_length)
        spans.append((rows[stem_idx], starts[stem_idx], starts[stem_idx] + stem_length))
    rows, starts, ends = map(np.concatenate, zip(*spans))
    return rows, (words.byte_hashes(starts, ends) >> np.uint64(64 - _TERM_BITS)).view(
        np.int64
    )


def _deduplicate_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << _TERM_BITS | terms)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << _TERM_BITS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
