"""Rolling statistics over long windows, built from partial aggregates over short ones.

Spark recomputes a sliding frame for every row, so a 200-row mean would cost 200 additions per row.
Here it takes four lookups of the 50-row sum, which in turn takes five of the 10-row sum.
Differencing a cumulative sum would be as fast, but a single extreme outlier would cause precision
loss in all later windows.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    least,
    regr_count,
    struct,
    var_pop,
    when,
)

from candlemill.functions.compare import above
from candlemill.functions.windows import DAILY_SERIES, SeriesSpec, rolling_agg

_SHORT_FRAME = 10


def with_rolling_means(
    df: DataFrame,
    column: str,
    prefix: str,
    periods: Iterable[int],
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add the rolling mean of ``column`` as ``<prefix>_<period>`` for each period.

    ``column`` must not contain nulls. Each mean is null until its window is full.
    """
    window, periods = series.window(), set(periods)
    has_long_period = any(
        n > 2 * _SHORT_FRAME and n % _SHORT_FRAME == 0 for n in periods
    )
    sum_cols: dict[int, str] = {}
    for length in sorted(periods | {_SHORT_FRAME} if has_long_period else periods):
        part_size = max((size for size in sum_cols if length % size == 0), default=0)
        if part_size < _SHORT_FRAME:
            total = rolling_agg(F.sum(col(column).cast("double")), length, window)
        else:
            lagged_sums = (
                F.lag(sum_cols[part_size], lag).over(window)
                for lag in range(part_size, length, part_size)
            )
            total = _sum_columns([col(sum_cols[part_size]), *lagged_sums])
        sum_cols[length] = f"_sum_{length}"
        df = df.withColumn(sum_cols[length], total)
    means = {
        f"{prefix}_{period}": col(sum_cols[period]) / period
        for period in sorted(periods)
    }
    return df.withColumns(means).drop(*sum_cols.values())


def with_rolling_covariance(
    df: DataFrame, x: str, y: str, period: int, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add the sample ``covariance``, ``<x>_variance`` and ``<y>_variance`` over ``period`` rows.

    Results are null unless the window holds ``period`` non-null pairs. A variance is exactly zero
    if all its values are equal within tolerance. The within-subwindow covariances are combined with
    the covariance of the subwindow means, avoiding the precision loss of a sum-of-squares formula.
    """
    window, part_size = series.window(), math.gcd(period, _SHORT_FRAME)
    if part_size <= 2:
        part_size = period
    current_moments = _rolling_moments(x, y, part_size, window)
    lags = range(part_size, period, part_size)
    lagged_moments = {f"_part_{lag}": F.lag("_part", lag).over(window) for lag in lags}
    part_cols = ["_part", *lagged_moments]

    def get_moments(moment: str) -> list[Column]:
        return [col(f"{part_col}.{moment}") for part_col in part_cols]

    def mean_deviations(axis: str) -> list[Column]:
        return [mean - col(f"_mean_{axis}") for mean in get_moments(f"mean_{axis}")]

    def covariance(a: str, b: str) -> Column:
        within = get_moments(f"cov_{a}{b}")
        between = map(operator.mul, mean_deviations(a), mean_deviations(b))
        return _sum_columns([*within, *between]) * (part_size / (period - 1))

    def variance(axis: str) -> Column:
        extremes = get_moments(f"min_{axis}") + get_moments(f"max_{axis}")
        has_variance = above(greatest(*extremes), least(*extremes))
        return covariance(axis, axis) * has_variance.cast("int")

    means = {
        f"_mean_{axis}": _sum_columns(get_moments(f"mean_{axis}")) / len(part_cols)
        for axis in ("x", "y")
    }
    results = {
        "covariance": covariance("x", "y"),
        f"{x}_variance": variance("x"),
        f"{y}_variance": variance("y"),
    }
    moments_df = (
        df.withColumn("_part", current_moments)
        .withColumns(lagged_moments)
        .withColumns(means)
    )
    return moments_df.withColumns(results).drop(*part_cols, *means)


def _rolling_moments(x: str, y: str, length: int, window: WindowSpec) -> Column:
    """Return a struct of summary statistics over the last ``length`` rows.

    The struct is null unless the frame holds ``length`` non-null pairs.
    """
    frame = window.rowsBetween(1 - length, 0)
    moments = {
        "mean_x": avg(x),
        "mean_y": avg(y),
        "cov_xx": var_pop(x),
        "cov_xy": covar_pop(x, y),
        "cov_yy": var_pop(y),
        "min_x": F.min(x),
        "max_x": F.max(x),
        "min_y": F.min(y),
        "max_y": F.max(y),
    }
    summary = struct(
        *(moment.over(frame).alias(name) for name, moment in moments.items())
    )
    return when(regr_count(x, y).over(frame) == length, summary)


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
