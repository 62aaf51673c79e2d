import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, rand, sqrt
from pytest import approx

from candlemill.functions.windows import SeriesSpec
from candlemill.operators import indicators
from candlemill.operators.features import (
    build_features,
    build_latest_features,
    build_incremental_features,
)
from candlemill.operators.rolling import with_rolling_covariance
from candlemill.schemas import FEATURES
from tests.builders import make_bars_df, column, day, random_walk, collect_sorted_tuples
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def cases(spark):
    """Return a function that looks up a feature column for one of the synthetic series."""
    bars = make_bars_df(
        spark,
        rising=np.linspace(100, 120, 60),
        falling=range(30, 10, -1),
        flat=[50.1] * 230,
        alternating=[10, 11] * 8,
        counting=range(1, 21),
        zero_close=[50, 50, 0] + [50] * 27,
    )
    rows = build_features(bars).orderBy("date").collect()
    return lambda ticker, col_name: [
        row[col_name] for row in rows if row.ticker == ticker
    ]


def compute_ema(values, span: int) -> pd.Series:
    return pd.Series(values).ewm(span=span, adjust=False).mean()


def test_features_match_declared_schema(spark):
    features = build_features(make_bars_df(spark, A=[1]))
    assert features.schema.simpleString() == FEATURES.simpleString()


def test_sma_is_null_until_window_is_full(spark):
    averages = indicators.with_moving_averages(
        make_bars_df(spark, A=[1, 2, 3, 4, 5]), [5]
    )
    assert column(averages, "sma_5") == [None, None, None, None, 3.0]


def test_rsi_starts_on_bar_14_and_reaches_bounds(cases):
    assert cases("rising", "rsi") == [None] * 13 + [100.0] * 47
    assert cases("falling", "rsi") == [None] * 13 + [0.0] * 7


def test_rsi_uses_simple_averages_and_treats_first_bar_as_unchanged(cases):
    assert cases("alternating", "rsi")[13:15] == approx([100 * 7 / 13, 50])


def test_flat_series_has_null_rsi_zero_volatility_and_no_signals(cases):
    assert set(cases("flat", "rsi")) == {None}
    assert cases("flat", "volatility_20") == [None] * 20 + [0.0] * 210
    assert cases("flat", "bollinger_upper") == cases("flat", "bollinger_lower")
    assert set(cases("flat", "macd") + cases("flat", "signal_line")) == {0.0}
    for col_name in ("buy_flag", "sell_flag", "golden_cross", "death_cross"):
        assert set(cases("flat", col_name)) == {False}


def test_bollinger_bands_use_sample_stddev(cases):
    assert cases("counting", "bollinger_upper") == [None] * 19 + [
        approx(10.5 + 2 * 35**0.5)
    ]
    assert cases("counting", "bollinger_lower")[-1] == approx(10.5 - 2 * 35**0.5)


def test_volatility_is_null_while_window_includes_return_after_zero_close(cases):
    assert cases("zero_close", "volatility_20") == [None] * 23 + [0.0] * 7


def test_ema_is_seeded_with_first_close(spark):
    changes = indicators.with_changes(make_bars_df(spark, A=[10, 11, 12]))
    assert column(indicators.with_exponential_averages(changes, [3]), "ema_3") == [
        10,
        10.5,
        11.25,
    ]


def test_ema_span_must_exceed_one(spark):
    with pytest.raises(ValueError, match="span"):
        indicators.with_exponential_averages(
            indicators.with_changes(make_bars_df(spark, A=[1])), [1]
        )


def test_ema_matches_pandas_across_block_boundaries(spark):
    closes, spans = random_walk(6000), (2, 26, 500)
    changes = indicators.with_changes(make_bars_df(spark, A=closes))
    averages = (
        indicators.with_exponential_averages(changes, spans).orderBy("date").toArrow()
    )
    for span in spans:
        np.testing.assert_allclose(
            averages[f"ema_{span}"], compute_ema(closes, span), rtol=1e-12
        )


@pytest.mark.parametrize("fast, slow, signal", [(12, 26, 9), (5, 35, 5)])
def test_macd_matches_pandas(spark, fast, slow, signal):
    closes = random_walk(3000)
    changes = indicators.with_changes(make_bars_df(spark, A=closes))
    result = indicators.with_macd(changes, fast, slow, signal).orderBy("date").toArrow()
    macd = compute_ema(closes, fast) - compute_ema(closes, slow)
    np.testing.assert_allclose(result["macd"], macd, atol=1e-11)
    np.testing.assert_allclose(
        result["signal_line"], compute_ema(macd, signal), atol=1e-11
    )


def test_sma_of_any_period_retains_precision_after_extreme_outlier(spark):
    closes = random_walk(500)
    periods = (3, 7, 20, 30, 45, 90, 200)
    closes[5] = 1e30
    averages = indicators.with_moving_averages(make_bars_df(spark, A=closes), periods)
    table = averages.orderBy("date").toArrow()
    for period in periods:
        expected = np.lib.stride_tricks.sliding_window_view(closes, period).mean(axis=1)
        assert table[f"sma_{period}"].null_count == period - 1
        np.testing.assert_allclose(
            table[f"sma_{period}"][period - 1 :], expected, rtol=1e-13
        )


@pytest.mark.parametrize("period", [7, 15, 60])
def test_rolling_covariance_matches_pandas(spark, period):
    closes = pd.Series(random_walk(150))
    bars = make_bars_df(spark, A=closes).withColumn("root", sqrt("close"))
    result = (
        with_rolling_covariance(bars, "close", "root", period)
        .orderBy("date")
        .toPandas()
    )
    np.testing.assert_allclose(
        result["covariance"], closes.rolling(period).cov(closes**0.5)
    )
    np.testing.assert_allclose(result["close_variance"], closes.rolling(period).var())


def test_true_range_includes_previous_close_and_atr_is_smoothed(spark):
    changes = indicators.with_changes(make_bars_df(spark, A=[10, 10, 17, 17]))
    atr_df = indicators.with_average_true_range(changes, period=3)
    assert column(atr_df, "true_range") == [2, 2, 8, 2]
    assert column(atr_df, "atr_3") == [None, None, approx(4), approx(10 / 3)]


def test_indicators_support_custom_key_order_and_price_columns(spark):
    rows = [("x", 2, 4.0), ("x", 1, 2.0), ("y", 3, 9.0)]
    quotes = spark.createDataFrame(rows, "id string, at int, bid double")
    averages = indicators.with_moving_averages(
        quotes, [2], SeriesSpec(("id",), ("at",), "bid")
    )
    assert column(averages, "sma_2", ["at"]) == [None, 3.0, None]


def test_features_are_independent_of_future_bars_other_tickers_and_row_order(spark):
    closes = random_walk(400)
    expected = build_features(make_bars_df(spark, A=closes[:300]))
    mixed_bars = (
        make_bars_df(spark, B=random_walk(350, seed=1), A=closes)
        .orderBy(rand(0))
        .repartition(5)
    )
    actual = (
        build_features(mixed_bars).where("ticker = 'A'").where(col("date") <= day(300))
    )
    assert actual.orderBy("date").collect() == expected.orderBy("date").collect()


def test_incremental_features_match_full_build(spark):
    bars = make_bars_df(
        spark, crossing=[10] * 450 + [11], long=random_walk(480), ended=random_walk(90)
    )
    is_new = col("date") > day(450)
    assert collect_sorted_tuples(
        build_incremental_features(bars, is_new)
    ) == collect_sorted_tuples(build_features(bars).where(is_new))


def test_latest_features_match_last_rows_of_full_build(spark):
    bars = make_bars_df(
        spark, crossing=[10] * 300 + [11], long=random_walk(1500), short=[1, 2]
    )
    latest = build_latest_features(bars)
    assert column(latest, "bar_count") == [301, 1500, 2]
    assert column(latest, "golden_cross")[0]
    expected = build_features(bars).join(latest, ["ticker", "date"], "left_semi")
    assert_same_rows(latest.drop("bar_count"), expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-3, 2000), min_size=30, max_size=60))
def test_feature_invariants_hold_for_any_closes(spark, cents):
    rows = build_features(make_bars_df(spark, A=np.repeat(cents, 8) / 100)).collect()
    for row in rows:
        assert not any(isinstance(value, float) and np.isnan(value) for value in row)
        assert row.rsi is None or 0 <= row.rsi <= 100
        assert (
            row.sma_20 is None
            or row.bollinger_lower <= row.sma_20 <= row.bollinger_upper
        )
        assert (
            row.buy_flag + row.sell_flag < 2 and row.golden_cross + row.death_cross < 2
        )
