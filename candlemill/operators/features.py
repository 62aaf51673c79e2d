"""Construction of feature rows, each a bar with its ten indicators and four signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lead, when

from candlemill.functions.windows import DAILY_SERIES, partition_agg
from candlemill.operators import indicators, signals
from candlemill.operators.bars import filter_complete_rows
from candlemill.schemas import FEATURES

# Indicators that can be added to an existing table. Jobs that write to it then compute them too.
OPTIONAL_INDICATORS = {"atr_14": indicators.with_average_true_range}

# Number of preceding bars needed for crossovers (long) and for other rolling features (short).
LONG_LOOKBACK = max(indicators.SMA_PERIODS)
_SHORT_LOOKBACK = max(
    indicators.VOLUME_PERIOD,
    indicators.VOLATILITY_PERIOD,
    indicators.BOLLINGER_PERIOD,
    indicators.RSI_PERIOD,
)


def build_features(
    bars: DataFrame, columns: Sequence[str] = tuple(FEATURES.names)
) -> DataFrame:
    """Build feature rows from current bars. Windows start at each ticker's first input bar."""
    return (
        with_features(bars)
        .transform(_with_optional_indicators, columns)
        .select(*columns)
    )


def with_features(
    bars: DataFrame, macd_state: str | None = None, keep: Column | None = None
) -> DataFrame:
    """Add all indicators and signals, along with their intermediate columns.

    ``keep`` filters to each ticker's most recent bars after MACD but before the rolling windows.
    """
    macd_bars = indicators.with_macd(indicators.with_changes(bars), state=macd_state)
    return (
        (macd_bars if keep is None else macd_bars.filter(keep))
        .transform(indicators.with_moving_averages)
        .transform(_with_short_window_features)
        .transform(signals.with_cross_flags)
    )


def build_incremental_features(
    bars: DataFrame, is_new: Column, columns: Sequence[str] = tuple(FEATURES.names)
) -> DataFrame:
    """Build the :func:`build_features` rows for new bars, which must be each ticker's most recent.

    Only MACD needs the full history. Other features skip the bars outside their lookback window.
    """
    window = DAILY_SERIES.window()
    lookback_flags = {
        name: lead("_is_new", lookback, default=True).over(window)
        for name, lookback in (
            ("_in_long_reach", LONG_LOOKBACK),
            ("_in_short_reach", _SHORT_LOOKBACK),
        )
    }
    return (
        bars.withColumn("_is_new", is_new)
        .withColumns(lookback_flags)
        .transform(indicators.with_changes)
        .transform(indicators.with_macd)
        .transform(_with_optional_indicators, columns)
        .filter("_in_long_reach")
        .transform(indicators.with_moving_averages)
        .filter("_in_short_reach")
        .transform(_with_short_window_features)
        .transform(signals.with_cross_flags)
        .filter("_is_new")
        .select(*columns)
    )


def compact_lookback_bars(
    feed: DataFrame, is_new: Column, columns: Sequence[str]
) -> DataFrame:
    """Reduce the feed's shuffle size without changing :func:`build_incremental_features` output.

    Only optional indicators read more than close and volume from lookback bars. If none is
    requested, drop incomplete rows, then set each lookback bar's other prices to its close.
    """
    if any(name in OPTIONAL_INDICATORS for name in columns):
        return feed
    return filter_complete_rows(feed).withColumns(
        {
            name: when(is_new, col(name)).otherwise(col("close"))
            for name in ("open", "high", "low")
        }
    )


def build_latest_features(bars: DataFrame) -> DataFrame:
    """Build the latest feature row for each ticker, along with its ``bar_count``."""
    window = DAILY_SERIES.window()
    bars_with_count = bars.withColumn("bar_count", partition_agg(count("*"), window))
    is_last = lead("date").over(window).isNull()
    return build_incremental_features(
        bars_with_count, is_last, [*FEATURES.names, "bar_count"]
    )


def with_signals(bars: DataFrame) -> DataFrame:
    """Add only the four signal flags and the price changes, moving averages and RSI they need."""
    return (
        bars.transform(indicators.with_changes)
        .transform(indicators.with_moving_averages)
        .transform(indicators.with_rsi)
        .transform(signals.with_trade_flags)
        .transform(signals.with_cross_flags)
    )


def with_bands(bars: DataFrame) -> DataFrame:
    """Add only the Bollinger bands and the moving average and standard deviation they need."""
    return (
        bars.transform(indicators.with_price_deviation)
        .transform(indicators.with_moving_averages, [indicators.BOLLINGER_PERIOD])
        .transform(indicators.with_bollinger_bands)
    )


def _with_optional_indicators(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    for name, with_indicator in OPTIONAL_INDICATORS.items():
        if name in columns:
            changes = with_indicator(changes)
    return changes


def _with_short_window_features(bars: DataFrame) -> DataFrame:
    """Add short-window features. The three 20-bar statistics are adjacent to share one frame."""
    return (
        bars.transform(indicators.with_volume_averages)
        .transform(indicators.with_volatility)
        .transform(indicators.with_price_deviation)
        .transform(indicators.with_rsi)
        .transform(indicators.with_bollinger_bands)
        .transform(signals.with_trade_flags)
    )
