"""Operators for trade ticks from the live feed. Unlike daily bars, ticks per ticker are unbounded."""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hour,
    lead,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    minute,
    struct,
    to_date,
    when,
)

from candlemill.functions.compare import above, is_below, is_finite
from candlemill.functions.windows import DAILY_SERIES, SeriesSpec
from candlemill.operators import indicators
from candlemill.operators.as_of import filter_bars_for_as_of_join
from candlemill.operators.long_series import split_into_overlapping_chunks
from candlemill.operators.skew import find_hot_keys, salted_join
from candlemill.operators.smoothing import decay_horizon, span_decay
from candlemill.schemas import BAR_KEY

TRADE_SERIES = SeriesSpec(
    keys=("ticker",), order=("traded_at", "tick_id"), price="price"
)
TRADE_SMA_PERIODS = (20, 200)
BAR_MINUTES = 5


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite, positive price and a positive share count, without deduplicating."""
    return ticks.filter(is_finite("price") & (col("price") > 0) & (col("shares") > 0))


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return the distinct valid ticks. Duplicates in the feed are identical in every column."""
    return filter_valid_ticks(ticks).distinct()


def with_trade_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("date", to_date("traded_at"))


def get_trade_date_range(ticks: DataFrame) -> tuple[date | None, date | None]:
    """Collect the first and last trade dates, for use in pruning a scan of daily bars."""
    return tuple(with_trade_date(ticks).agg(F.min("date"), F.max("date")).first())


def join_by_trade_date(
    ticks: DataFrame, daily_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated trades to ``daily_df`` on ticker and trade date."""
    dated_ticks = with_trade_date(ticks)
    hot_keys = find_hot_keys(dated_ticks, BAR_KEY)
    return salted_join(
        deduplicate_trades(dated_ticks), daily_df, BAR_KEY, hot_keys, "tick_id", how
    )


def compute_trade_indicators(ticks: DataFrame) -> DataFrame:
    """Compute moving averages, RSI and MACD per trade, treating each ticker as one multi-day series.

    Hot tickers are processed in chunks with enough overlap to leave the results unchanged.
    """
    hot_keys = find_hot_keys(ticks, TRADE_SERIES.keys)
    overlap = 0 if hot_keys is None else _get_indicator_lookback(ticks)
    chunks, series = split_into_overlapping_chunks(
        deduplicate_trades(ticks), TRADE_SERIES, overlap, hot_keys
    )
    sma_cols = (f"sma_{period}" for period in TRADE_SMA_PERIODS)
    return (
        chunks.transform(indicators.with_changes, series)
        .transform(indicators.with_moving_averages, TRADE_SMA_PERIODS, series)
        .transform(indicators.with_rsi, series=series)
        .transform(indicators.with_macd, series=series)
        .filter("NOT is_warm_up")
        .select("tick_id", "ticker", "price", *sma_cols, "rsi", "macd", "signal_line")
    )


def _get_indicator_lookback(ticks: DataFrame) -> int:
    """Return the number of warm-up trades needed for the highest price's contribution to the
    slowest average to decay well below the floating-point precision of the lowest price.
    """
    (min_max_ratio,) = (
        filter_valid_ticks(ticks).agg(F.min("price") / F.max("price")).first()
    )
    tolerance = (min_max_ratio or 0.0) * sys.float_info.epsilon**2
    return max(
        decay_horizon(span_decay(indicators.MACD_SLOW), tolerance), *TRADE_SMA_PERIODS
    )


def interval_start(minutes: int = BAR_MINUTES) -> Column:
    """Round ``traded_at`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour("traded_at") * 60 + minute("traded_at")
    since_midnight = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return to_date("traded_at").cast("timestamp_ntz") + since_midnight


def aggregate_interval_bars(ticks: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Aggregate trades into one OHLCV bar per ticker and non-empty interval, including VWAP."""
    sort_key = struct(*TRADE_SERIES.order)
    price = col("price")
    return (
        deduplicate_trades(ticks)
        .groupBy("ticker", interval_start(minutes).alias("bar_start"))
        .agg(
            min_by(price, sort_key).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            max_by(price, sort_key).alias("close"),
            F.sum("shares").alias("volume"),
            (F.sum(price * col("shares")) / F.sum("shares")).alias("vwap"),
            count("*").alias("trade_count"),
        )
    )


def get_daily_limits(bands: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the Bollinger bands of each ticker's latest bar strictly before each of ``dates``."""
    recent_bands = filter_bars_for_as_of_join(bands, min(dates), max(dates)).select(
        "ticker",
        col("date").alias("band_date"),
        coalesce(lead("date").over(DAILY_SERIES.window()), lit(max(dates))).alias(
            "last_day"
        ),
        col("bollinger_upper").alias("upper"),
        col("bollinger_lower").alias("lower"),
    )
    effective_dates = F.filter(
        lit(list(dates)),
        lambda day: (day > col("band_date")) & (day <= col("last_day")),
    )
    return recent_bands.select(
        "ticker", explode(effective_dates).alias("date"), "band_date", "upper", "lower"
    )


def find_band_breaches(ticks: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the trades priced outside their ticker's daily limits; see :func:`get_daily_limits`."""
    price = col("price")
    upper = col("upper")
    lower = col("lower")
    is_above = above(price, upper)
    return (
        join_by_trade_date(ticks, limits)
        .filter(is_above | is_below(price, lower))
        .select(
            "tick_id",
            "ticker",
            "traded_at",
            "price",
            "band_date",
            when(is_above, "above").otherwise("below").alias("side"),
            when(is_above, upper).otherwise(lower).alias("band"),
        )
    )
