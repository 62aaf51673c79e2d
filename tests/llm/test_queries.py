"""Tests for the built-in corpus queries, run against the sample tables."""

import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from candlemill.llm import queries, sql
from candlemill.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_simhash import brute_force_clusters, plain_fingerprint
from tests.llm.test_token_counts import get_reference_token_counts
from tests.llm.test_vector_search import compute_recall


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")["text"]
        .sort_index()
    )


def collect_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.secret_spans, sql.GENERIC_SECRET_SPANS),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.stripped_boilerplate, sql.STRIPPED_BOILERPLATE),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["contamination", "secrets", "urls", "boilerplate", "passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_toxicity_false_positive_rate_and_recall_on_held_out_labels(spark, data_dir):
    scores = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.index
    ]
    labels = (
        pd.read_parquet(f"{data_dir}/labels.parquet")
        .join(scores, "doc_id")
        .query("held_out")
    )
    positive_rates = labels.groupby("toxic")["predicted"].mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.5


def test_simhash_components_match_brute_force(spark, data_dir, texts):
    expected = brute_force_clusters(
        list(zip(texts.index, map(plain_fingerprint, texts))), 2
    )
    actual = collect_by_doc_id(queries.simhash_components(spark, data_dir)).itertuples(
        name=None
    )
    assert list(actual) == [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    actual = collect_by_doc_id(queries.token_counts(spark, data_dir))
    assert list(actual["n_tokens"]) == get_reference_token_counts(list(texts))


def test_piece_ids_match_sentencepiece(spark, data_dir, texts):
    actual = collect_by_doc_id(queries.piece_encodings(spark, data_dir))
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert [ids.tolist() for ids in actual["piece_ids"]] == reference.encode(
        list(texts)
    )
    assert actual["round_trips"].all()


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    matrix = np.stack(embeddings["embedding"]).astype(float)
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    assert compute_recall(neighbours_df, matrix, range(0, len(matrix), 20), 20) >= 0.9
