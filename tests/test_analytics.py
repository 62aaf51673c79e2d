"""Tests for charts, market summaries, risk and backtests against hand-calculated results."""

import math

import numpy as np
from pyspark.sql.functions import col, datediff, get, lit
from pytest import approx

from candlemill.analytics import backtests, market, risk, watchlists
from candlemill.models.arima import fit_drift_models, forecast_drift_models
from candlemill.operators import indicators, signals
from candlemill.operators.features import with_signals
from candlemill.runtime import create_local_dataframe
from candlemill.schemas import LISTINGS, WATCHLISTS
from tests.builders import (
    make_bars_df,
    make_calendar_df,
    column,
    closes_from_returns,
    day,
    make_df,
    collect_sorted_tuples,
)


def with_values(bars, **values):
    """Set columns from lists that have one value for each day of a series."""
    day_index = datediff("date", lit(day(1)))
    return bars.withColumns(
        {name: get(lit(series), day_index) for name, series in values.items()}
    )


def with_flags(bars, buy=(), sell=()):
    """Add signal columns, setting ticker A's buy and sell flags on the given day numbers."""
    days_by_flag = {
        "buy_flag": buy,
        "sell_flag": sell,
        "golden_cross": (),
        "death_cross": (),
    }
    is_ticker_a = col("ticker") == "A"
    return bars.withColumns(
        {
            flag: is_ticker_a & col("date").isin([*map(day, days)])
            for flag, days in days_by_flag.items()
        }
    )


def test_volume_averages_and_on_balance_volume(spark):
    bars = with_values(make_bars_df(spark, A=[5, 6, 6, 4]), volume=[10, 30, 0, 0])
    result = indicators.with_relative_volume(
        indicators.with_volume_averages(bars, [2]), 2
    )
    assert column(result, "vol_ma_2") == [None, 20, 15, 0]
    assert column(result, "relative_volume") == [None, 1.5, 0, None]
    changes = indicators.with_changes(with_values(bars, volume=[10, 30, 7, 50]))
    obv = indicators.with_on_balance_volume(changes)
    assert column(obv, "on_balance_volume") == [0, 30, 30, -20]


def test_macd_crossover_is_detected_from_tie_or_opposite_side(spark):
    macd_bars = with_values(
        make_bars_df(spark, A=[1] * 6), macd=[0, 1, 2, 0, -1, 3], signal_line=[0] * 6
    )
    assert collect_sorted_tuples(
        signals.find_macd_crossovers(macd_bars),
        "date",
        "direction",
        "bars_since_previous",
    ) == [
        (day(2), "bullish", None),
        (day(5), "bearish", 3),
        (day(6), "bullish", 1),
    ]


def test_breakout_requires_first_close_outside_bands_and_high_volume(spark):
    bands = with_values(
        make_bars_df(spark, A=[10, 13, 14, 10, 13, 7]),
        bollinger_upper=[12] * 6,
        bollinger_lower=[8] * 6,
        relative_volume=[2.0, 2.0, 2.0, 2.0, 1.5, 1.6],
    )
    result = collect_sorted_tuples(
        signals.band_breakouts(bands), "date", "direction", "band"
    )
    assert result == [(day(2), "up", 12), (day(6), "down", 8)]


def test_market_breadth_and_top_movers(spark):
    bars = make_bars_df(spark, A=[10, 15, 12], B=[10, 15, 15], C=[10, 5, 4])
    breadth = market.compute_market_breadth(with_signals(bars))
    assert collect_sorted_tuples(
        breadth, "date", "advancers", "decliners", "advance_decline_line"
    ) == [
        (day(1), 0, 0, 0),
        (day(2), 2, 1, 1),
        (day(3), 0, 2, -1),
    ]
    assert collect_sorted_tuples(
        market.rank_top_movers(bars, places=1), "date", "side", "ticker"
    ) == [
        (day(2), "gainer", "A"),
        (day(2), "loser", "C"),
        (day(3), "loser", "A"),
    ]


def test_sector_rollup_weights_returns_equally(spark):
    listings = [
        {"ticker": "A", "sector": "Energy", "venue": "X"},
        {"ticker": "B", "venue": "X"},
    ]
    bars = make_bars_df(spark, A=[1, 2, 4], B=[2, 1], UNLISTED=[1, 9])
    result = market.compute_sector_rollup(
        bars, create_local_dataframe(spark, listings, LISTINGS)
    )
    assert collect_sorted_tuples(
        result.filter("grain != 'venue'").drop("month_start", "venue")
    ) == [
        ("market", "All", 2, 3, 0.5, 7000),
        ("sector", "Energy", 1, 2, 1, 6000),
        ("sector", "Unknown", 1, 1, -0.5, 1000),
    ]


def test_sharpe_ratio_requires_nonzero_volatility(spark):
    bars = make_bars_df(
        spark, A=closes_from_returns(np.array([0.1, 0.2, 0.3])), STEADY=[1, 2, 4]
    )
    assert collect_sorted_tuples(risk.compute_yearly_sharpe(bars)) == [
        ("A", 2024, 3, approx(0.2), approx(0.1), approx(2 * math.sqrt(252))),
        ("STEADY", 2024, 2, 1, 0, None),
    ]


def test_beta_is_minus_two_for_double_inverse_returns(spark):
    returns = np.array([0.1, -0.2, 0.05])
    result = risk.compute_market_beta(
        make_bars_df(
            spark, M=closes_from_returns(returns), A=closes_from_returns(-2 * returns)
        ),
        "M",
        3,
    )
    assert column(result, "beta") == [None, None, None, approx(-2)]
    assert column(result, "correlation")[-1] == approx(-1)


def test_max_drawdown_and_recovery_date(spark):
    bars = make_bars_df(spark, A=[8, 6, 16, 12, 4, 15, 16], RISING=[1, 2])
    assert collect_sorted_tuples(risk.compute_max_drawdown(bars)) == [
        ("A", 0.75, day(3), day(5), day(7)),
        ("RISING", 0, None, None, None),
    ]


def test_sigma_clipping_removes_masked_outliers(spark):
    bars = make_bars_df(
        spark, A=closes_from_returns(np.array([0.01, -0.01] * 10 + [0.2, 9]))
    )
    assert collect_sorted_tuples(risk.compute_sigma_clipped_volatility(bars)) == [
        ("A", 2, 20, 2, approx(0, abs=1e-12), approx(0.01 * math.sqrt(20 / 19)))
    ]


def test_forward_returns_by_signal(spark):
    result = backtests.compute_forward_returns(
        with_flags(make_bars_df(spark, A=[4, 8, 4, 5]), buy=[1, 2, 4]), [1]
    )
    assert collect_sorted_tuples(result.filter("signal IN ('all', 'buy', 'sell')")) == [
        ("all", 1, 3, 0.25, 0.25, approx(2 / 3)),
        ("buy", 1, 2, 0.25, 0.25, 0.5),
        ("sell", 1, 0, None, None, None),
    ]


def test_round_trip_trades_ignore_repeated_signals(spark):
    flagged_bars = with_flags(
        make_bars_df(spark, A=[9, 4, 5, 6, 7, 8]), buy=[2, 3, 6], sell=[1, 4, 5]
    )
    assert collect_sorted_tuples(backtests.round_trips(flagged_bars)) == [
        ("A", day(2), 4, day(4), 6, 2, 0.5),
        ("A", day(6), 8, None, None, None, None),
    ]


def test_portfolio_forward_fills_gaps_and_includes_unstarted_accounts(spark):
    bars = make_bars_df(spark, A=[10, 20, 0, 5, 8, 24], B=[0, 0, 4, 8])
    history = backtests.compute_portfolio_history(
        with_flags(bars, buy=[1, 5], sell=[4])
    )
    assert collect_sorted_tuples(history) == [
        (day(1), 1, 1, 0.5, 0, 0, 1),
        (day(2), 1, 1.5, approx(2 / 3), 0.5, 0, 1.5),
        (day(3), 1, 1.5, approx(2 / 3), 0, 0, 1.5),
        (day(4), 0, 0.75, 0, -0.5, 0.5, 1.25),
        (day(5), 1, 0.75, approx(1 / 3), 0, 0.5, approx(1.4)),
        (day(6), 1, 1.25, 0.6, approx(2 / 3), approx(1 / 6), approx(2.2)),
    ]


def test_trailing_stop_tracks_highest_close(spark):
    flagged_bars = with_flags(
        make_bars_df(spark, A=[10, 20, 19, 18, 30]), buy=[1, 2, 5]
    )
    assert collect_sorted_tuples(backtests.backtest_trailing_stops(flagged_bars)) == [
        ("A", day(1), 10, 20, day(4), 18, approx(0.8)),
        ("A", day(5), 30, 30, None, None, None),
    ]


def test_crossover_returns_start_on_bar_after_signal(spark):
    result = backtests.sweep_crossover_periods(
        make_bars_df(spark, A=[1, 2, 8, 4, 2]), [1], [2, 3]
    )
    assert collect_sorted_tuples(result) == [
        ("A", 1, 2, 1, 2, 2, True),
        ("A", 1, 3, 1, 1, 0.5, False),
    ]


def test_drift_model_extrapolates_geometrically_decaying_changes(spark):
    models = fit_drift_models(
        make_bars_df(spark, A=[10, 26, 34, 38, 40], SHORT=[1, 2]), min_bars=5
    )
    assert collect_sorted_tuples(forecast_drift_models(models, horizon=2)) == [
        ("A", 1, approx(0), approx(0.5), approx(41)),
        ("A", 2, approx(0), approx(0.5), approx(41.5)),
    ]


def test_watchlist_valuation_and_screening_use_latest_known_closes(spark):
    holdings = make_df(
        spark, WATCHLISTS, [(1, " a", 2), (1, "B", -1), (1, "C", 5), (1, "A", None)]
    )
    bars = make_bars_df(spark, A=[10, 20], B=[0, 3, 4]).filter("close > 0")
    assert collect_sorted_tuples(
        watchlists.compute_holdings_value(holdings, bars, make_calendar_df(spark, 3))
    ) == [
        (1, day(1), 1, 2, 20),
        (1, day(2), 2, 1, 37),
        (1, day(3), 2, 1, 36),
    ]
    features = with_values(
        with_flags(bars, buy=[1]), sma_200=[0] * 3, rsi=[1, 2, 3], macd=[0] * 3
    )
    assert collect_sorted_tuples(
        watchlists.screen_watchlists(holdings, features),
        "ticker",
        "close",
        "rsi",
        "last_buy",
    ) == [
        ("A", 20, 2, day(1)),
        ("B", 4, 3, None),
        ("C", None, None, None),
    ]
