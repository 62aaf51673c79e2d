"""Trading signals. Null indicators and ties never trigger a signal, and flags are never null."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    lag,
    when,
)

from candlemill.functions.compare import above, is_below, null_to_false
from candlemill.functions.windows import DAILY_SERIES, SeriesSpec, turns_true

# RSI thresholds for classifying a ticker as oversold or overbought.
OVERSOLD, OVERBOUGHT = 30.0, 70.0
HIGH_VOLUME_RATIO = 1.5

SIGNAL_FLAGS = {
    "buy": "buy_flag",
    "sell": "sell_flag",
    "golden": "golden_cross",
    "death": "death_cross",
}


def with_trade_flags(
    indicators: DataFrame,
    fast_col: str = "sma_20",
    slow_col: str = "sma_50",
    oversold: float = OVERSOLD,
    overbought: float = OVERBOUGHT,
) -> DataFrame:
    """Add ``buy_flag`` (oversold in an uptrend) and ``sell_flag`` (overbought in a downtrend).

    A flag is set on every row where its condition holds, not just the first.
    """
    trend = col(fast_col) - col(slow_col)
    rsi = col("rsi")
    return indicators.withColumns(
        {
            "buy_flag": null_to_false(above(trend, 0.0) & is_below(rsi, oversold)),
            "sell_flag": null_to_false(is_below(trend, 0.0) & above(rsi, overbought)),
        }
    )


def with_cross_flags(
    averages: DataFrame,
    fast_col: str = "sma_50",
    slow_col: str = "sma_200",
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Flag where the fast average crosses above (``golden_cross``) or below (``death_cross``) the
    slow average.

    Becoming equal does not count as a crossover, but moving from equal to above or below does.
    """
    spread = col(fast_col) - col(slow_col)
    window = series.window()
    return averages.withColumns(
        {
            "golden_cross": turns_true(above(spread, 0.0), window),
            "death_cross": turns_true(is_below(spread, 0.0), window),
        }
    )


def active_signal_names(signals: Iterable[str] = tuple(SIGNAL_FLAGS)) -> Column:
    """Return an array column with the names of the ``signals`` whose flags are set on the row."""
    return array_compact(
        array(*(when(col(SIGNAL_FLAGS[name]), name) for name in signals))
    )


def explode_signal_events(
    flags: DataFrame, signals: Iterable[str] = tuple(SIGNAL_FLAGS)
) -> DataFrame:
    """Return one row per active flag, with the signal name in a new ``signal`` column."""
    return flags.withColumn("signal", explode(active_signal_names(signals)))


def find_macd_crossovers(
    macd_df: DataFrame, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Return the rows where ``macd`` crosses ``signal_line``.

    Adds ``direction`` (bullish or bearish) and ``bars_since_previous``, the number of bars since
    the previous crossover.
    """
    spread = col("macd") - col("signal_line")
    window = series.window()
    row_number = col("_row")
    direction = when(turns_true(above(spread, 0.0), window), "bullish").when(
        turns_true(is_below(spread, 0.0), window), "bearish"
    )
    return (
        macd_df.withColumns(
            {"direction": direction, "_row": F.row_number().over(window)}
        )
        .filter(isnotnull("direction"))
        .withColumn(
            "bars_since_previous",
            (row_number - lag(row_number).over(window)).cast("long"),
        )
        .drop("_row")
    )


def band_breakouts(
    bands: DataFrame,
    volume_threshold: float = HIGH_VOLUME_RATIO,
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Return the Bollinger band breakouts with ``relative_volume`` above ``volume_threshold``.

    Adds ``direction`` (up or down) and ``band``, the value of the band that the price crossed.
    """
    price = col(series.price)
    window = series.window()
    upper = col("bollinger_upper")
    lower = col("bollinger_lower")
    crosses_above = turns_true(above(price, upper), window)
    crosses_below = turns_true(is_below(price, lower), window)
    return bands.withColumns(
        {
            "direction": when(crosses_above, "up").when(crosses_below, "down"),
            "band": when(crosses_above, upper).otherwise(lower),
        }
    ).filter(isnotnull("direction") & above(col("relative_volume"), volume_threshold))
