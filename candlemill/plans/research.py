"""Queries for risk metrics, backtests and models."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import backtests, market, risk
from candlemill.models import (
    arima,
    behaviour,
    correlation,
    factor,
    forest,
    neighbours,
    regression,
)
from candlemill.operators.features import with_signals
from candlemill.plans.setting import (
    FIRST_RUN,
    MARKET_TICKER,
    YEAR_END,
    read_bars,
    read_priced_bars,
)
from candlemill.runtime import create_scratch_folder
from candlemill.sources.feeds import MarketData
from candlemill.sources.table import write_table


def _model_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_folder(spark, 'models')}/{name}"


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualised Sharpe ratio (return / volatility) per calendar year."""
    return risk.compute_yearly_sharpe(read_priced_bars(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta and correlation to the index over the last 60 paired returns."""
    return risk.compute_market_beta(read_priced_bars(spark, data_dir), MARKET_TICKER)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return risk.compute_max_drawdown(read_priced_bars(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility with returns sigma-clipped at three standard deviations."""
    return risk.compute_sigma_clipped_volatility(read_priced_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 5th, 50th, 95th and 99th percentiles of daily returns per sector."""
    listings = MarketData(spark, data_dir).listings
    return market.estimate_return_quantiles(read_priced_bars(spark, data_dir), listings)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns for the four signals and an all-days baseline."""
    return backtests.compute_forward_returns(with_signals(read_bars(spark, data_dir)))


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build round-trip trades from each buy signal to the next sell signal, with their returns."""
    return backtests.round_trips(with_signals(read_bars(spark, data_dir)))


def signal_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio that trades every ticker's signals against buy-and-hold.

    The result contains the daily portfolio value, exposure and drawdown.
    """
    return backtests.compute_portfolio_history(with_signals(read_bars(spark, data_dir)))


def trailing_stop_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trades that enter on a buy signal and exit on a 10% trailing stop on the close."""
    return backtests.backtest_trailing_stops(with_signals(read_bars(spark, data_dir)))


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growth under eight moving-average crossover rules and find the best per ticker."""
    return backtests.sweep_crossover_periods(read_priced_bars(spark, data_dir))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations between the tickers in each peer group."""
    listings = MarketData(spark, data_dir).listings
    return correlation.compute_peer_correlations(
        read_priced_bars(spark, data_dir), listings
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly correlated peers, whose signals are redundant."""
    listings = MarketData(spark, data_dir).listings
    return correlation.find_correlated_clusters(
        read_priced_bars(spark, data_dir), listings
    )


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours in the market by price movement."""
    return neighbours.find_similar_tickers(read_priced_bars(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant factor common to all tickers."""
    return factor.compute_factor_loadings(read_priced_bars(spark, data_dir))


def arima_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an ARIMA(1,1,0) model with drift per ticker, then forecast five closes."""
    models = arima.fit_drift_models(read_priced_bars(spark, data_dir))
    return arima.forecast_drift_models(
        write_table(models, _model_path(spark, "arima_110"))
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each ticker's best-fitting ARIMA model and forecast five closes with 95% intervals."""
    models = arima.select_arima_models(read_priced_bars(spark, data_dir))
    return arima.forecast_arima_models(write_table(models, _model_path(spark, "arima")))


def arima_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the selected ARIMA models on a holdout of each ticker's last five closes."""
    return arima.evaluate_holdout_accuracy(read_priced_bars(spark, data_dir))


def forest_next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close with a random forest.

    The model is trained on data up to ``FIRST_RUN`` and saved.
    """
    bars = read_bars(spark, data_dir)
    predictions, _ = forest.predict_direction(
        bars, FIRST_RUN, _model_path(spark, "forest")
    )
    return predictions.drop(*forest.FEATURE_COLUMNS)


def walk_forward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a two-lag return model before each month of the year and report that month's error."""
    return regression.evaluate_walk_forward(
        read_priced_bars(spark, data_dir), YEAR_END.year
    )


def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by return, risk and volume; save scaling and centroids."""
    ticker_features = behaviour.compute_ticker_features(
        read_priced_bars(spark, data_dir)
    )
    return behaviour.cluster_tickers(ticker_features, _model_path(spark, "behaviour"))
