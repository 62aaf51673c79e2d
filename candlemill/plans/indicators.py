"""Queries for individual indicators and signals over each ticker's full history."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators, signals
from candlemill.operators.features import with_bands, with_signals
from candlemill.operators.trades import compute_trade_indicators
from candlemill.plans.setting import read_bars
from candlemill.schemas import BAR_KEY
from candlemill.sources.feeds import MarketData


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_changes(read_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change, return, gain and loss relative to the previous close."""
    return _changes(spark, data_dir).drop("open", "high", "low", "volume")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling sample standard deviation of returns and closing prices."""
    volatility_df = indicators.with_price_deviation(
        indicators.with_volatility(_changes(spark, data_dir))
    )
    return volatility_df.select(*BAR_KEY, "volatility_20", "close_deviation_20")


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages (EMA) of the close."""
    ema_df = indicators.with_exponential_averages(_changes(spark, data_dir))
    return ema_df.select(*BAR_KEY, "close", "ema_12", "ema_26")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and the smoothed 14-bar average true range (ATR)."""
    atr_df = indicators.with_average_true_range(_changes(spark, data_dir))
    return atr_df.select(*BAR_KEY, "true_range", "atr_14")


def volume_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar and 50-bar volume moving averages, relative volume and on-balance volume."""
    return (
        _changes(spark, data_dir)
        .transform(indicators.with_volume_averages, (20, 50))
        .transform(indicators.with_relative_volume)
        .transform(indicators.with_on_balance_volume)
        .select(
            *BAR_KEY,
            "volume",
            "vol_ma_20",
            "vol_ma_50",
            "relative_volume",
            "on_balance_volume"
        )
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, RSI and MACD for each trade tick."""
    return compute_trade_indicators(MarketData(spark, data_dir).trade_ticks)


def buy_sell_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker is oversold in an uptrend or overbought in a downtrend."""
    events = signals.explode_signal_events(
        with_signals(read_bars(spark, data_dir)), ("buy", "sell")
    )
    return events.select(*BAR_KEY, "signal", "close", "sma_20", "sma_50", "rsi")


def golden_death_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker's 50-bar SMA crosses above or below its 200-bar SMA."""
    events = signals.explode_signal_events(
        with_signals(read_bars(spark, data_dir)), ("golden", "death")
    )
    return events.select(*BAR_KEY, "signal", "close", "sma_50", "sma_200")


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MACD signal line crossovers, with the number of bars since the previous crossover."""
    crossovers = signals.find_macd_crossovers(
        indicators.with_macd(_changes(spark, data_dir))
    )
    return crossovers.select(
        *BAR_KEY, "direction", "macd", "signal_line", "bars_since_previous"
    )


def confirmed_band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that break out of the Bollinger Bands on more than 1.5x average volume."""
    return (
        read_bars(spark, data_dir)
        .transform(indicators.with_volume_averages)
        .transform(with_bands)
        .transform(indicators.with_relative_volume)
        .transform(signals.band_breakouts)
        .select(*BAR_KEY, "direction", "close", "band", "relative_volume")
    )
