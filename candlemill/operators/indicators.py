"""Technical indicators. Each operator adds columns to complete, deduplicated rows.

All operators use built-in window functions with the same partitioning, so chaining them costs one
shuffle and Catalyst prunes those whose columns are never selected. A rolling value is null until
its window is full.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.functions.compare import above
from candlemill.functions.windows import (
    DAILY_SERIES,
    SeriesSpec,
    cumulative_agg,
    rolling_agg,
)
from candlemill.operators.rolling import with_rolling_means
from candlemill.operators.smoothing import (
    DecayRecurrence,
    span_decay,
    with_decayed_sums,
)

# Indicator parameters used by the feature table.
SMA_PERIODS = (20, 50, 200)
VOLATILITY_PERIOD = 20
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BOLLINGER_PERIOD, BOLLINGER_WIDTH = 20, 2.0
VOLUME_PERIOD = 20

ATR_PERIOD = 14
RETURN_LIMIT = 0.1


def with_changes(bars: DataFrame, series: SeriesSpec = DAILY_SERIES) -> DataFrame:
    """Add ``previous_close``, ``price_change``, ``simple_return``, ``gain`` and ``loss``.

    The first three are null on a series' first row, and the return is also null after a zero price.
    Gain and loss are the magnitudes of a price increase and decrease, and zero otherwise.
    """
    price = col(series.price)
    previous = col("previous_close")
    change = price - previous
    return bars.withColumn(
        "previous_close", lag(price).over(series.window())
    ).withColumns(
        {
            "price_change": change,
            "simple_return": try_divide(price, previous) - 1,
            "gain": when(change > 0, change).otherwise(0.0),
            "loss": when(change < 0, -change).otherwise(0.0),
        }
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Apply :func:`with_changes` and keep the bars with a non-null return."""
    return with_changes(bars).filter(isnotnull("simple_return"))


def clipped_return(limit: float = RETURN_LIMIT) -> Column:
    """Clip ``simple_return`` to ``[-limit, limit]`` so erroneous prices cannot dominate a model."""
    value = col("simple_return")
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def with_moving_averages(
    bars: DataFrame,
    periods: Iterable[int] = SMA_PERIODS,
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add ``sma_<period>``, the mean of the last ``period`` prices, for each period."""
    return with_rolling_means(bars, series.price, "sma", periods, series)


def with_volume_averages(
    bars: DataFrame,
    periods: Iterable[int] = (VOLUME_PERIOD,),
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add ``vol_ma_<period>``, the mean of the last ``period`` volumes, for each period."""
    return with_rolling_means(bars, "volume", "vol_ma", periods, series)


def with_volatility(
    changes: DataFrame,
    period: int = VOLATILITY_PERIOD,
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add ``volatility_<period>``, the rolling sample standard deviation of returns.

    Not annualised, and null if any return in the window is null. Requires :func:`with_changes`.
    """
    frame = series.window().rowsBetween(1 - period, 0)
    is_full = count("simple_return").over(frame) == period
    stddev = stddev_samp("simple_return").over(frame)
    return changes.withColumn(f"volatility_{period}", when(is_full, stddev))


def with_price_deviation(
    bars: DataFrame, period: int = BOLLINGER_PERIOD, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add ``<price>_deviation_<period>``, the rolling sample standard deviation of prices."""
    stddev = rolling_agg(stddev_samp(series.price), period, series.window())
    return bars.withColumn(f"{series.price}_deviation_{period}", stddev)


def with_bollinger_bands(
    bars: DataFrame,
    period: int = BOLLINGER_PERIOD,
    width: float = BOLLINGER_WIDTH,
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add ``bollinger_upper`` and ``bollinger_lower``, ``width`` standard deviations from the SMA.

    Requires :func:`with_price_deviation` and :func:`with_moving_averages` for the same ``period``.
    """
    middle = col(f"sma_{period}")
    offset = col(f"{series.price}_deviation_{period}") * width
    return bars.withColumns(
        {"bollinger_upper": middle + offset, "bollinger_lower": middle - offset}
    )


def with_rsi(
    changes: DataFrame, period: int = RSI_PERIOD, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add ``rsi``, gains as a percentage of gains plus losses over the last ``period`` rows.

    Uses simple averages without smoothing. The first row counts as zero change, so the index starts
    on row ``period``. It is null if the price is flat in the window. Requires :func:`with_changes`.
    """
    window = series.window()
    gains = col("_gains")
    losses = col("_losses")
    totals = {
        "_gains": rolling_agg(F.sum("gain"), period, window),
        "_losses": rolling_agg(F.sum("loss"), period, window),
    }
    movement = when(above(greatest(gains, losses) / period, 0.0), gains + losses)
    return (
        changes.withColumns(totals)
        .withColumn("rsi", gains / movement * 100)
        .drop(*totals)
    )


def with_exponential_averages(
    changes: DataFrame,
    spans: Iterable[int] = (MACD_FAST, MACD_SLOW),
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add ``ema_<span>`` for each span. The EMA is seeded with the first price and is never null.

    Requires :func:`with_changes`.
    """
    recurrences = {f"ema_{span}": _ema_deviation(span) for span in spans}
    return with_decayed_sums(changes, recurrences, series).withColumns(
        {name: col(series.price) - col(name) for name in recurrences}
    )


def with_macd(
    changes: DataFrame,
    fast: int = MACD_FAST,
    slow: int = MACD_SLOW,
    signal: int = MACD_SIGNAL,
    series: SeriesSpec = DAILY_SERIES,
    state: str | None = None,
) -> DataFrame:
    """Add ``macd``, the fast EMA minus the slow EMA, and ``signal_line``, the EMA of ``macd``.

    Both are zero on a series' first row. Requires :func:`with_changes`.

    An EMA of an EMA is a weighted difference of the two individual EMAs, so one pass over the
    prices gives both lines. A second pass is needed only if ``signal`` equals ``fast`` or ``slow``.

    To resume mid-series, pass the name of a ``state`` column. It is read on the first row, where
    null means no prior state, and set on every row to the state needed to resume from that row.
    """
    spans = (fast, slow, signal)
    if state is not None and signal in (fast, slow):
        raise ValueError("a state needs a signal span that differs from the other two")
    recurrences = {
        f"_lead_{span}": _ema_deviation(span, get(state, index) if state else None)
        for index, span in enumerate(spans)
    }
    deviations = {span: col(f"_lead_{span}") for span in spans}
    df = with_decayed_sums(changes, recurrences, series).withColumn(
        "macd", deviations[slow] - deviations[fast]
    )
    if state is not None:
        df = df.withColumn(state, array(*(deviations[span] for span in spans)))
    if signal in (fast, slow):
        signal_ema = DecayRecurrence(
            col("macd") * (1 - span_decay(signal)), span_decay(signal)
        )
        return with_decayed_sums(
            df.drop(*recurrences), {"signal_line": signal_ema}, series
        )

    def smooth_deviation(span: int) -> Column:
        return (deviations[span] - deviations[signal]) * ((span - 1) / (span - signal))

    return df.withColumn(
        "signal_line", smooth_deviation(slow) - smooth_deviation(fast)
    ).drop(*recurrences)


def _ema_deviation(span: int, initial_value: Column | None = None) -> DecayRecurrence:
    """Build the recurrence for price minus its EMA. It depends only on price changes, so it loses
    no precision at high price levels and is exactly zero on a flat series.
    """
    decay = span_decay(span)
    input_term = coalesce(col("price_change") * decay, lit(initial_value), lit(0.0))
    return DecayRecurrence(input_term, decay)


def with_average_true_range(
    changes: DataFrame, period: int = ATR_PERIOD, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add ``true_range``, the bar's range extended to the previous close, and ``atr_<period>``.

    The ATR is seeded with a simple mean on row ``period`` and then uses Wilder's smoothing, which
    weights each new range by ``1 / period``. Requires :func:`with_changes`.
    """
    high = col("high")
    low = col("low")
    previous = col("previous_close")
    window = series.window()
    name = f"atr_{period}"
    row_num = col("_row")
    ranges = changes.withColumn(
        "true_range",
        greatest(high - low, F.abs(high - previous), F.abs(low - previous)),
    ).withColumns(
        {
            "_row": row_number().over(window),
            "_total": cumulative_agg(F.sum("true_range"), window),
        }
    )
    input_term = (
        when(row_num > period, col("true_range"))
        .when(row_num == period, col("_total"))
        .otherwise(0.0)
    )
    smoothed = with_decayed_sums(
        ranges, {name: DecayRecurrence(input_term / period, 1 - 1 / period)}, series
    )
    return smoothed.withColumn(name, when(row_num >= period, col(name))).drop(
        "_row", "_total"
    )


def with_relative_volume(bars: DataFrame, period: int = VOLUME_PERIOD) -> DataFrame:
    """Add ``relative_volume``, volume divided by its moving average, or null unless that is > 0.

    Requires :func:`with_volume_averages`.
    """
    avg_volume = col(f"vol_ma_{period}")
    return bars.withColumn(
        "relative_volume", col("volume") / when(avg_volume > 0, avg_volume)
    )


def with_on_balance_volume(
    changes: DataFrame, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add ``on_balance_volume``, the cumulative volume of up bars minus that of down bars.

    Requires :func:`with_changes`.
    """
    volume = col("volume")
    signed_volume = (
        when(col("gain") > 0, volume).when(col("loss") > 0, -volume).otherwise(0)
    )
    return changes.withColumn(
        "on_balance_volume", cumulative_agg(F.sum(signed_volume), series.window())
    )
