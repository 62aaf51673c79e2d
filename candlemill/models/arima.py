"""ARIMA forecasts of each ticker's close. Fitting produces a table with one model per ticker, which
can be persisted; forecasting needs only that table. Closes must be positive.
"""

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline_outer,
    isnotnull,
    lead,
    lit,
    log,
    max_by,
    pandas_udf,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_slope,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from candlemill.functions.compare import TOLERANCE, above, is_below, null_to_false
from candlemill.functions.windows import DAILY_SERIES, partition_agg, cumulative_agg
from candlemill.models.arma_fit import FIT_SCHEMA, fit_arma
from candlemill.operators.indicators import with_changes

MIN_BARS = 30
HORIZON = 5

# KPSS level-stationarity test: 5% critical value and number of lags in the variance estimate.
_KPSS_CRITICAL_VALUE, _KPSS_LAGS = 0.463, 6
_BAD_PRINT_FACTOR = 2.0
_SERIES_PER_FIT = 512


def fit_drift_models(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Fit ARIMA(1,1,0) with drift per ticker by regressing each price change on the previous one.

    ``phi`` is 0 if the lagged changes are constant.
    """
    change = col("price_change")
    prev_change = col("change_before")
    slope = when(
        above(F.max(prev_change), F.min(prev_change)), regr_slope(change, prev_change)
    ).otherwise(0.0)
    return (
        with_changes(bars)
        .withColumn("change_before", F.lag(change).over(DAILY_SERIES.window()))
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            (
                regr_avgy(change, prev_change) - slope * regr_avgx(change, prev_change)
            ).alias("intercept"),
            slope.alias("phi"),
            F.max("date").alias("last_date"),
            max_by("close", "date").alias("last_close"),
            max_by(change, "date").alias("last_change"),
        )
        .where(col("bar_count") >= min_bars)
    )


def forecast_drift_models(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one ``forecast_close`` per :func:`fit_drift_models` model and forecast step."""
    drift = array_repeat("intercept", horizon)
    changes = _autoregress(array("phi"), array("last_change"), drift)
    return _explode_by_horizon(models, change=changes).select(
        "ticker",
        "horizon",
        "intercept",
        "phi",
        (col("last_close") + _cumulative_sum(col("change"))).alias("forecast_close"),
    )


def select_arima_models(
    bars: DataFrame, max_p: int = 2, max_q: int = 2, min_bars: int = MIN_BARS
) -> DataFrame:
    """Select the best ARIMA(p, d, q) model of the log close for each ticker.

    Following Hyndman and Khandakar (2008), a KPSS test determines whether to difference, and the
    orders ``p`` and ``q`` are chosen to minimise ``aicc``.

    Isolated closes over twice or under half their neighbours are replaced as bad prints. The last
    close has only one neighbour and may be a real jump, so ``last_close_suspect`` flags models that
    forecast from the previous close instead.
    """
    candidates = (
        _fit_candidate(p, q, max_p) for p in range(max_p + 1) for q in range(max_q + 1)
    )
    fits = _build_stationary_series(bars, min_bars).select(
        "ticker",
        "d",
        "mean",
        "last_date",
        "last_level",
        "last_close_suspect",
        F.slice(reverse("series"), 1, max_p).alias("last_values"),
        (size("series") - max_p).alias("observations"),
        array(*candidates).alias("candidates"),
    )
    num_obs = col("observations")
    num_params = col("p") + col("q") + 2
    variance = greatest("variance", lit(TOLERANCE**2))
    penalty = 2 * num_params * num_obs / (num_obs - num_params - 1)
    rank_window = Window.partitionBy("ticker").orderBy("aicc", "p", "q")
    # Use inline_outer: with inline, Spark adds a non-empty filter that fits every model again.
    return (
        fits.select("*", inline_outer("candidates"))
        .drop("candidates")
        .withColumns({"p": size("ar"), "q": size("ma")})
        .withColumn("log_likelihood", -num_obs / 2 * (log(variance * math.tau) + 1))
        .withColumn("aicc", penalty - 2 * col("log_likelihood"))
        .withColumn("rank", row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank")
    )


def forecast_arima_models(
    models: DataFrame, horizon: int = HORIZON, coverage: float = 0.95
) -> DataFrame:
    """Return the median ``forecast_close`` per :func:`select_arima_models` model and forecast step,
    with a prediction interval from ``lower_close`` to ``upper_close`` at the given ``coverage``.
    """
    steps = sequence(lit(1), lit(horizon))
    ar = col("ar")
    ma = col("ma")
    ma_terms = transform(
        steps, lambda step: _dot(F.slice(ma, step, "q"), col("last_shocks"))
    )
    impulse = transform(
        steps, lambda step: zeroifnull(try_element_at(array_prepend(ma, 1.0), step))
    )
    paths = _explode_by_horizon(
        models,
        expected=_autoregress(ar, col("last_values"), ma_terms),
        response=_autoregress(ar, array(), impulse),
    )
    is_differenced = col("d") == 1
    expected = col("mean") + col("expected")
    level = when(
        is_differenced, col("last_level") + _cumulative_sum(expected)
    ).otherwise(expected)
    response = when(is_differenced, _cumulative_sum(col("response"))).otherwise(
        col("response")
    )
    std_error = sqrt(col("variance") * _cumulative_sum(F.pow("response", 2)))
    return (
        paths.withColumns({"level": level, "response": response})
        .withColumn("margin", std_error * NormalDist().inv_cdf((1 + coverage) / 2))
        .selectExpr(
            "ticker",
            "horizon",
            "p",
            "d",
            "q",
            "log_likelihood",
            "aicc",
            "exp(level) AS forecast_close",
            "exp(level - margin) AS lower_close",
            "exp(level + margin) AS upper_close",
            "last_close_suspect",
        )
    )


def evaluate_holdout_accuracy(bars: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Hold out each ticker's last ``horizon`` bars, fit on the rest, and evaluate the forecasts.

    Returns one row per ``horizon`` with ``mean_error`` (mean absolute error of the log close),
    ``naive_error`` (the same for a last-close baseline) and the ``coverage`` of the 95% intervals.
    """
    window = DAILY_SERIES.window()
    close = col("close")
    steps_ahead = (
        row_number().over(window) - partition_agg(count("*"), window) + horizon
    )
    numbered = bars.withColumn("horizon", steps_ahead.cast("int"))
    last_train_close = partition_agg(F.max(when(col("horizon") == 0, close)), window)
    holdout = numbered.where("horizon >= 0").withColumn("last_seen", last_train_close)
    forecasts = forecast_arima_models(
        select_arima_models(numbered.where("horizon <= 0")), horizon
    )
    is_covered = ~is_below(close, col("lower_close")) & ~above(
        close, col("upper_close")
    )
    return (
        forecasts.join(holdout, ["ticker", "horizon"])
        .groupBy("horizon")
        .agg(
            count("*").alias("tickers"),
            avg(F.abs(log(col("forecast_close") / close))).alias("mean_error"),
            avg(F.abs(log(col("last_seen") / close))).alias("naive_error"),
            avg(is_covered.cast("int")).alias("coverage"),
        )
    )


def _with_log_level(bars: DataFrame) -> DataFrame:
    """Add the log close as ``level``. An isolated close far from both its neighbours is treated as
    a bad print and replaced by their mean, as it would otherwise dominate the likelihood. At either
    end of the series, it is replaced by its only neighbour.
    """
    window = DAILY_SERIES.window()
    level = col("level")
    prev_level = col("before")
    next_level = col("after")
    threshold = math.log(_BAD_PRINT_FACTOR)
    is_spike = (level - prev_level > threshold) & (level - next_level > threshold)
    is_dip = (prev_level - level > threshold) & (next_level - level > threshold)
    neighbours = {
        "before": F.lag(level).over(window),
        "after": lead(level).over(window),
    }
    sole_neighbour = when(prev_level.isNull(), next_level).when(
        next_level.isNull(), prev_level
    )
    is_endpoint_outlier = null_to_false(F.abs(level - sole_neighbour) > threshold)
    return (
        bars.withColumn("level", log("close"))
        .withColumns(neighbours)
        .withColumn(
            "level",
            when(is_spike | is_dip, (prev_level + next_level) / 2).otherwise(level),
        )
        .withColumns(neighbours)
        .withColumn("is_bad_end", is_endpoint_outlier)
        .withColumn("level", when(col("is_bad_end"), sole_neighbour).otherwise(level))
    )


def _build_stationary_series(bars: DataFrame, min_bars: int) -> DataFrame:
    """Collect each ticker's log closes, differenced ``d`` times, into a mean-centred ``series``."""
    window = DAILY_SERIES.window()
    level = col("level")
    residual = col("offset")
    weighted_lags = sum(
        F.lag(residual, lag, 0.0).over(window) * (2 - 2 * lag / (_KPSS_LAGS + 1))
        for lag in range(1, _KPSS_LAGS + 1)
    )
    kpss = try_divide(
        partition_agg(avg(F.pow("wander", 2)), window),
        partition_agg(F.sum("long_run_variance"), window),
    )
    has_variance = above(
        partition_agg(F.max(level), window), partition_agg(F.min(level), window)
    )
    value = when(col("d") == 1, col("step")).otherwise(level)
    dated_value = when(isnotnull("value"), struct("date", "value"))
    return (
        _with_log_level(bars)
        .withColumn("offset", level - partition_agg(avg(level), window))
        .withColumns(
            {
                "step": level - F.lag(level).over(window),
                "wander": cumulative_agg(F.sum(residual), window),
                "long_run_variance": residual * (residual + weighted_lags),
            }
        )
        .withColumn(
            "d", null_to_false(has_variance & (kpss > _KPSS_CRITICAL_VALUE)).cast("int")
        )
        .withColumn("mean", partition_agg(avg(value), window))
        .withColumn("value", value - col("mean"))
        .groupBy("ticker", "d", "mean")
        .agg(
            sort_array(collect_list(dated_value))["value"].alias("series"),
            F.max("date").alias("last_date"),
            max_by(level, "date").alias("last_level"),
            max_by("is_bad_end", "date").alias("last_close_suspect"),
        )
        .where(size("series") + col("d") >= min_bars)
    )


def _fit_candidate(p: int, q: int, presample_size: int) -> Column:
    @pandas_udf(FIT_SCHEMA)
    def fit(series: pd.Series) -> pd.DataFrame:
        batch_starts = range(0, len(series), _SERIES_PER_FIT)
        return pd.concat(
            fit_arma(series[i : i + _SERIES_PER_FIT], p, q, presample_size)
            for i in batch_starts
        )

    return fit("series")


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, truncated to the shorter one."""
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _autoregress(coeffs: Column, history: Column, inputs: Column) -> Column:
    """Apply an autoregressive filter to ``inputs``, starting from ``history`` (newest first)."""
    extended = aggregate(
        inputs,
        history.cast("array<double>"),
        lambda acc, x: concat(array(x + _dot(coeffs, acc)), acc),
    )
    return reverse(F.slice(extended, 1, size(inputs)))


def _explode_by_horizon(models: DataFrame, **paths: Column) -> DataFrame:
    """Explode the forecast ``paths`` into one row per model and ``horizon``."""
    steps = posexplode(arrays_zip(*paths)).alias("index", "step")
    exploded = models.withColumns(paths).select(*models.columns, steps)
    return exploded.select(
        *models.columns, (col("index") + 1).alias("horizon"), "step.*"
    )


def _cumulative_sum(value: Column) -> Column:
    return cumulative_agg(F.sum(value), Window.partitionBy("ticker").orderBy("horizon"))
