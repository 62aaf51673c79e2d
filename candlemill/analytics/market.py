"""Market-wide summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from candlemill.functions.compare import above, is_below
from candlemill.functions.windows import cumulative_agg
from candlemill.operators.indicators import compute_returns
from candlemill.operators.signals import OVERBOUGHT, OVERSOLD

UNKNOWN, ALL = "Unknown", "All"


def compute_market_breadth(flags: DataFrame) -> DataFrame:
    """Count advancers, decliners, tickers above their 200-day SMA and signals per date.

    Takes the output of ``with_signals``. The advance-decline line uses an unpartitioned window over
    the daily totals, which have only one row per date.
    """
    change, rsi = col("price_change"), col("rsi")
    daily = flags.groupBy("date").agg(
        count("*").alias("tickers"),
        count_if(above(change, 0.0)).alias("advancers"),
        count_if(is_below(change, 0.0)).alias("decliners"),
        count_if(above(col("close"), col("sma_200"))).alias("above_sma_200"),
        count_if(is_below(rsi, OVERSOLD)).alias("oversold"),
        count_if(above(rsi, OVERBOUGHT)).alias("overbought"),
        count_if("golden_cross").alias("golden_crosses"),
        count_if("death_cross").alias("death_crosses"),
    )
    net_advances = F.sum(col("advancers") - col("decliners"))
    return daily.withColumn(
        "advance_decline_line", cumulative_agg(net_advances, Window.orderBy("date"))
    )


def compute_sector_rollup(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up the monthly mean return and turnover of listed tickers at three levels of ``grain``:
    sector and venue, sector, and market.

    Pre-aggregating to one row per ticker and month needs no extra shuffle after computing returns,
    shrinks the join, and replaces a distinct count of tickers with a row count.
    """
    monthly = (
        compute_returns(bars)
        .groupBy("ticker", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("bars"),
            F.sum("simple_return").alias("returns"),
            F.sum(col("close") * col("volume")).alias("traded"),
        )
    )
    ticker_dim = listings.select("ticker", "sector", "venue").fillna(UNKNOWN)
    group_cols = ["month_start", "sector", "venue"]
    totals = (
        monthly.join(ticker_dim, "ticker")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count("*").alias("tickers"),
            F.sum("bars").alias("bar_count"),
            (F.sum("returns") / F.sum("bars")).alias("mean_return"),
            F.sum("traded").alias("turnover"),
        )
    )
    grain = (
        when(isnull("sector"), "market")
        .when(isnull("venue"), "sector")
        .otherwise("venue")
    )
    return totals.select(
        "month_start", grain.alias("grain"), *totals.columns[1:]
    ).fillna(ALL)


def rank_top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Rank each date's top gainers and losers. Ties at 8 decimal places are broken by ticker.

    Spark applies the rank limit within each task before the shuffle, so no task gets a whole date.
    """
    daily_return = col("simple_return")
    window = Window.partitionBy("date", "side").orderBy(
        F.round(F.abs(daily_return), 8).desc(), "ticker"
    )
    return (
        compute_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= places)
        .select("date", "side", "place", "ticker", "close", "simple_return")
    )


def estimate_return_quantiles(
    bars: DataFrame,
    listings: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate the given percentiles of daily returns per sector.

    Each estimate is an observed return whose rank is off by at most ``relative_error`` times the
    sector's return count. Only mergeable sketches are shuffled, so this scales to any sector size.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "simple_return", probabilities, round(1 / relative_error)
    )
    return (
        compute_returns(bars)
        .join(listings.select("ticker", "sector"), "ticker", "left")
        .fillna(UNKNOWN, "sector")
        .groupBy("sector")
        .agg(count("*").alias("return_count"), estimates.alias("estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select("sector", "return_count", inline(arrays_zip("percent", "estimate")))
        .select("sector", "percent", "return_count", "estimate")
    )
