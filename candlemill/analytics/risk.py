"""Per-ticker risk metrics. Input bars must have positive closes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lag,
    pandas_udf,
    size,
    stddev_samp,
    struct,
    when,
    year,
)

from candlemill.functions.compare import TOLERANCE, above, is_below, approx_equal
from candlemill.functions.windows import DAILY_SERIES, partition_agg, cumulative_agg
from candlemill.operators.indicators import compute_returns
from candlemill.operators.rolling import with_rolling_covariance
from candlemill.schemas import DOUBLE, INT, LONG, schema

SESSIONS_PER_YEAR = 252

_SIGMA_CLIP_SCHEMA = schema(
    rounds=INT, kept=LONG, removed=LONG, mean_return=DOUBLE, volatility=DOUBLE
)


def compute_yearly_sharpe(bars: DataFrame) -> DataFrame:
    """Compute the annualised Sharpe ratio per ticker and calendar year (zero risk-free rate)."""
    volatility = col("volatility")
    nonzero_vol = when(above(volatility, 0.0), volatility)
    return (
        compute_returns(bars)
        .groupBy("ticker", year("date").alias("calendar_year"))
        .agg(
            count("*").alias("return_count"),
            avg("simple_return").alias("mean_return"),
            stddev_samp("simple_return").alias("volatility"),
        )
        .withColumn(
            "sharpe", col("mean_return") / nonzero_vol * math.sqrt(SESSIONS_PER_YEAR)
        )
    )


def compute_market_beta(
    bars: DataFrame, market_ticker: str, period: int = 60
) -> DataFrame:
    """Compute every other ticker's rolling ``beta`` and ``correlation`` against ``market_ticker``.

    The window spans ``period`` returns, computed between dates on which both tickers have a bar.
    Beta is null if the market returns have zero variance; correlation is null if either series
    does. The market is a single ticker with one bar per date, so it is small enough to broadcast.
    """
    is_market = col("ticker") == market_ticker
    market = bars.where(is_market).select("date", col("close").alias("market_close"))
    returns = {
        name: col(close_col) / lag(close_col).over(DAILY_SERIES.window()) - 1
        for name, close_col in (("own", "close"), ("market", "market_close"))
    }
    paired_returns = (
        bars.where(~is_market).join(broadcast(market), "date").withColumns(returns)
    )
    return with_rolling_covariance(paired_returns, "own", "market", period).selectExpr(
        "ticker",
        "date",
        "try_divide(covariance, market_variance) AS beta",
        "try_divide(covariance, sqrt(own_variance * market_variance)) AS correlation",
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Ties are broken by the earliest trough. Dates are null for a ticker with no drawdown.
    """
    window = DAILY_SERIES.window()
    close = col("close")
    day = col("date")
    max_drawdown = col("max_drawdown")
    peak = col("trough.peak")
    is_trough = above(max_drawdown, 0.0) & approx_equal(col("drawdown"), max_drawdown)
    is_peak = (day < col("trough.date")) & approx_equal(close, peak)
    has_recovered = (day > col("trough.date")) & ~is_below(close, peak)
    return (
        bars.withColumn("peak", cumulative_agg(F.max(close), window))
        .withColumn("drawdown", 1 - close / col("peak"))
        .withColumn("max_drawdown", partition_agg(F.max("drawdown"), window))
        .withColumn(
            "trough",
            partition_agg(F.min(when(is_trough, struct("date", "peak"))), window),
        )
        .groupBy("ticker")
        .agg(
            F.max(max_drawdown).alias("max_drawdown"),
            F.max(when(is_peak, day)).alias("peak_date"),
            F.max("trough.date").alias("trough_date"),
            F.min(when(has_recovered, day)).alias("recovery_date"),
        )
    )


def compute_sigma_clipped_volatility(
    bars: DataFrame, n_sigma: float = 3.0, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's mean return and volatility after iteratively removing outliers until
    no return is more than ``n_sigma`` standard deviations from the mean.

    The number of iterations varies by ticker, so the loop runs in a pandas UDF over each ticker's
    returns (at most one per date) and the table is scanned only once.
    """

    @pandas_udf(_SIGMA_CLIP_SCHEMA)
    def sigma_clip_udf(return_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(r, n_sigma) for r in return_arrays],
            columns=_SIGMA_CLIP_SCHEMA.names,
        )

    return (
        compute_returns(bars)
        .groupBy("ticker")
        .agg(collect_list("simple_return").alias("returns"))
        .where(size("returns") >= min_returns)
        .select("ticker", sigma_clip_udf("returns").alias("clipped"))
        .select("ticker", "clipped.*")
    )


def _sigma_clip(
    returns: np.ndarray, n_sigma: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = np.sort(returns), 0
    while True:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) - n_sigma * stddev > TOLERANCE
        if not is_outlier.any():
            return iterations, len(inliers), len(returns) - len(inliers), mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
