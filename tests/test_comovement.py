"""Tests for correlations, neighbours and the market factor against dense-matrix references."""

import numpy as np
import pandas as pd
import pytest

from candlemill.models.correlation import (
    find_correlated_clusters,
    compute_peer_correlations,
)
from candlemill.models.factor import compute_factor_loadings
from candlemill.models.neighbours import find_similar_tickers
from candlemill.models.vectors import ReturnVectors
from candlemill.plans import research, sql
from candlemill.plans.setting import read_priced_bars
from candlemill.runtime import materialize
from tests.builders import make_bars_df, random_walk
from tests.traffic import row_traffic


def compute_unit_vectors(bars) -> pd.DataFrame:
    bars_pdf = bars.orderBy("date").toPandas()
    bars_pdf["move"] = bars_pdf.groupby("ticker")["close"].pct_change()
    returns = bars_pdf.pivot(index="ticker", columns="date", values="move")
    returns = returns[
        (returns.count(axis=1) >= 60)
        & (returns.max(axis=1) - returns.min(axis=1) > 1e-9)
    ]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def assert_neighbour_recall(result, bars):
    vectors = compute_unit_vectors(bars)
    similarity_matrix = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool))
    k = min(5, len(vectors) - 1)
    result_pdf = result.orderBy("ticker", "place").toPandas()
    assert set(result_pdf["ticker"]) == set(vectors.index)

    hits = 0
    for ticker, rows in result_pdf.groupby("ticker"):
        ranking = list(zip(-rows["similarity"], rows["neighbour"]))
        assert list(rows["place"]) == list(range(1, k + 1))
        assert ranking == sorted(ranking) and rows["neighbour"].is_unique
        expected = similarity_matrix.loc[ticker, rows["neighbour"]]
        np.testing.assert_allclose(rows["similarity"], expected, atol=1e-12)
        hits += (
            rows["similarity"] >= similarity_matrix[ticker].nlargest(k).min() - 1e-9
        ).sum()
    assert hits / len(result_pdf) >= 0.85


def assert_loadings_match_reference(result, bars):
    vectors = compute_unit_vectors(bars)
    loadings = vectors @ np.linalg.svd(vectors, full_matrices=False).Vh[0]
    result_pdf = result.toPandas().set_index("ticker").loc[vectors.index]
    assert result.count() == len(vectors)
    np.testing.assert_allclose(
        result_pdf["loading"], loadings * np.sign(loadings.sum()), atol=1e-8
    )
    np.testing.assert_allclose(result_pdf["explained_share"], (loadings**2).mean())


def test_approx_similar_tickers_reaches_target_recall(spark, market):
    result = research.approx_similar_tickers(spark, market)
    assert_neighbour_recall(result, read_priced_bars(spark, market))


@pytest.mark.parametrize(
    "seeds",
    [range(3), range(150), [0] * 60 + [*range(90)]],
    ids=["few", "noise", "many-copies"],
)
def test_search_reaches_target_recall_on_unclustered_or_skewed_data(spark, seeds):
    bars = make_bars_df(
        spark, **{f"T{n}": random_walk(70, seed) for n, seed in enumerate(seeds)}
    )
    assert_neighbour_recall(find_similar_tickers(bars, shard_tickers=20), bars)


def test_search_shuffle_size_is_bounded_for_uncorrelated_tickers(spark):
    bars = materialize(
        make_bars_df(spark, **{f"T{n}": random_walk(201, n) for n in range(1000)})
    )
    with row_traffic(spark) as baseline_metrics:
        ReturnVectors.of(bars)
    with row_traffic(spark) as search_metrics:
        result = materialize(find_similar_tickers(bars))
    assert_neighbour_recall(result, bars)
    assert search_metrics.bytes_shuffled - baseline_metrics.bytes_shuffled < 3.5 * (
        1000 * 200 * 8
    )


def test_single_eligible_ticker_has_no_neighbours(spark):
    assert find_similar_tickers(
        make_bars_df(spark, A=random_walk(70), FLAT=[1] * 70, NEW=[1, 2])
    ).isEmpty()


def test_factor_loadings_match_svd_reference(spark, market):
    result = research.market_factor_loadings(spark, market)
    assert_loadings_match_reference(result, read_priced_bars(spark, market))


def test_factor_loadings_fall_back_to_iteration_above_max_entries(spark, data_dir):
    bars = read_priced_bars(spark, data_dir)
    assert_loadings_match_reference(
        compute_factor_loadings(bars, max_entries=30_000), bars
    )
