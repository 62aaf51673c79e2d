from datetime import date

import numpy as np
import pytest
from pytest import approx

from candlemill.models import arima, forest
from candlemill.models.arma_fit import fit_arma
from candlemill.models.regression import evaluate_walk_forward
from candlemill.plans import sql
from tests.builders import (
    make_bars_df,
    closes_from_returns,
    day,
    random_walk,
    collect_sorted_tuples,
)


def simulate_arma(length: int, seed: int, ar=(), ma=()) -> np.ndarray:
    innovations = np.random.default_rng(seed).normal(0, 0.01, length)
    values = np.convolve(innovations, [1, *ma])[:length]
    for t in range(len(ar), length):
        values[t] += np.dot(ar, values[t - len(ar) : t][::-1])
    return values


def compute_residuals(values, ar, ma, num_presample=2) -> np.ndarray:
    residuals = np.zeros(len(values))
    for t in range(num_presample, len(values)):
        predicted = sum(coef * values[t - lag] for lag, coef in enumerate(ar, 1))
        predicted += sum(coef * residuals[t - lag] for lag, coef in enumerate(ma, 1))
        residuals[t] = values[t] - predicted
    return residuals


@pytest.mark.parametrize(
    "ar, ma", [((0.5, -0.3), ()), ((), (0.6, 0.3)), ((0.7,), (0.4,))]
)
def test_fit_arma_recovers_coefficients_for_different_series_lengths(ar, ma):
    series = [simulate_arma(length, length, ar, ma) for length in (2000, 3000)]
    for values, fit in zip(
        series, fit_arma(series, len(ar), len(ma), given=2).itertuples()
    ):
        assert fit.ar + fit.ma == approx([*ar, *ma], abs=0.06)
        residuals = compute_residuals(values, fit.ar, fit.ma)
        assert fit.variance == approx((residuals[2:] ** 2).mean())
        assert fit.variance <= (compute_residuals(values, ar, ma)[2:] ** 2).mean()
        assert fit.last_shocks == approx(list(residuals[::-1][: len(ma)]))


def test_fit_arma_converges_or_raises_at_max_steps():
    noise = [simulate_arma(300, seed) for seed in range(60)]
    with pytest.raises(ArithmeticError, match="over 30 steps"):
        fit_arma(noise, 2, 2, given=2, max_steps=30)
    assert fit_arma(noise, 2, 2, given=2).equals(
        fit_arma(noise, 2, 2, given=2, max_steps=10**7)
    )


def test_outlier_last_close_is_flagged_and_does_not_distort_forecast(spark):
    closes = random_walk(80)
    bars = make_bars_df(spark, CALM=closes, WILD=[*closes, closes[-1] * 10])
    forecasts = arima.forecast_arima_models(arima.select_arima_models(bars), horizon=1)
    assert collect_sorted_tuples(
        forecasts, "ticker", "last_close_suspect", "forecast_close"
    ) == [
        ("CALM", False, approx(closes[-1], rel=0.05)),
        ("WILD", True, approx(closes[-1], rel=0.05)),
    ]


def test_selected_models_beat_naive_forecast_and_intervals_cover_holdout(spark):
    trend = np.arange(405) / 200
    levels = {
        f"W{n}": simulate_arma(405, n, ma=[-0.7]).cumsum() + trend for n in range(40)
    }
    levels |= {f"S{n}": simulate_arma(405, 100 + n, ar=[-0.6]) for n in range(40)}
    bars = make_bars_df(
        spark, **{ticker: np.exp(level[:400]) for ticker, level in levels.items()}
    )
    forecasts = arima.forecast_arima_models(arima.select_arima_models(bars)).toPandas()

    is_nonstationary = forecasts["ticker"].str.startswith("W")
    assert ((forecasts["d"] == 1) == is_nonstationary).mean() > 0.9
    assert (forecasts["q"][is_nonstationary] > 0).mean() > 0.9
    actual = np.array(
        [levels[row.ticker][399 + row.horizon] for row in forecasts.itertuples()]
    )
    naive_forecast = np.array([levels[ticker][399] for ticker in forecasts["ticker"]])
    errors = np.log(forecasts["forecast_close"]) - actual
    assert (errors**2).mean() < 0.6 * ((naive_forecast - actual) ** 2).mean()
    in_interval = (forecasts["lower_close"] <= np.exp(actual)) & (
        np.exp(actual) <= forecasts["upper_close"]
    )
    assert in_interval.mean() == approx(0.95, abs=0.04)


def test_holdout_accuracy_scores_forecasts_fitted_without_holdout_bars(spark):
    closes = {f"T{n}": random_walk(60 + n, n) for n in range(6)} | {
        "FLAT": np.full(40, 3.0)
    }
    train_df = make_bars_df(
        spark, **{ticker: series[:-5] for ticker, series in closes.items()}
    )
    forecasts = arima.forecast_arima_models(
        arima.select_arima_models(train_df)
    ).toPandas()
    scores = arima.evaluate_holdout_accuracy(
        make_bars_df(spark, **closes, SHORT=random_walk(34))
    ).collect()

    assert sorted((row.horizon, row.tickers) for row in scores) == [
        (n, 7) for n in range(1, 6)
    ]
    for row in scores:
        predictions = forecasts[forecasts["horizon"] == row.horizon]
        tails = np.array([closes[ticker][-6:] for ticker in predictions["ticker"]])
        naive_forecast = tails[:, 0]
        actual = tails[:, row.horizon]
        in_interval = (predictions["lower_close"] - 1e-9 <= actual) & (
            actual <= predictions["upper_close"] + 1e-9
        )
        assert row.mean_error == approx(
            np.log(predictions["forecast_close"] / actual).abs().mean()
        )
        assert row.naive_error == approx(abs(np.log(naive_forecast / actual)).mean())
        assert row.coverage == approx(in_interval.mean())


def test_forecast_matches_arima_recurrence(spark):
    model = spark.sql(
        """SELECT 'A' AS ticker, 1 AS p, 1 AS d, 2 AS q, array(0.5d) AS ar, array(0.4d, 0.2d) AS ma,
                  array(0.2d) AS last_values, array(0.1d, -0.3d) AS last_shocks, 0.01d AS mean,
                  1d AS last_level, 0.04d AS variance, 0d AS log_likelihood, 0d AS aicc,
                  false AS last_close_suspect"""
    )
    forecasts = (
        arima.forecast_arima_models(model, horizon=3).orderBy("horizon").toPandas()
    )
    levels = 1 + np.cumsum(np.array([0.08, 0.06, 0.03]) + 0.01)
    std_errors = 0.2 * np.sqrt(np.cumsum(np.cumsum([1, 0.9, 0.65]) ** 2))
    np.testing.assert_allclose(forecasts["forecast_close"], np.exp(levels))
    np.testing.assert_allclose(
        forecasts["upper_close"], np.exp(levels + 1.959964 * std_errors), rtol=1e-6
    )


def test_random_forest_beats_baseline_without_data_leakage(spark, tmp_path):
    oscillating_closes = closes_from_returns(simulate_arma(900, 0, ar=[-0.8]))
    altered_test_closes = np.concatenate([oscillating_closes[:600], random_walk(100)])
    (scored, errors), (rescored, _) = (
        forest.predict_direction(
            make_bars_df(spark, A=closes), day(600), str(tmp_path / name)
        )
        for name, closes in (
            ("first", oscillating_closes),
            ("second", altered_test_closes),
        )
    )
    assert errors["test"].baseline == approx(0.25, abs=0.01)
    assert errors["test"].forest < 0.75 * errors["test"].baseline
    assert collect_sorted_tuples(
        scored.where("subset = 'train'")
    ) == collect_sorted_tuples(rescored.where("subset = 'train'"))


def test_probability_is_null_without_training_rows(spark, tmp_path):
    bars = make_bars_df(spark, A=random_walk(40))
    scored, errors = forest.predict_direction(bars, day(5), str(tmp_path))
    assert set(collect_sorted_tuples(scored, "subset", "probability_up")) == {
        ("test", None)
    }
    assert errors == {}


def test_rank_deficient_regression_returns_null(spark):
    alternating_bars = make_bars_df(
        spark, A=closes_from_returns(np.tile([0.02, -0.01], 25))
    )
    monthly_results = evaluate_walk_forward(alternating_bars, 2024)
    assert collect_sorted_tuples(
        monthly_results, "month_start", "train_rows", "weight_1", "rmse"
    ) == [
        (date(2024, 1, 1), 0, None, None),
        (date(2024, 2, 1), 28, None, None),
    ]


def test_order_search_plan_has_single_python_eval_node(spark, capsys):
    arima.select_arima_models(make_bars_df(spark, A=random_walk(60))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
