"""Reconciliation of daily bars against independent price sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, when

from candlemill.functions.compare import above, is_below
from candlemill.operators.ingest import union_all_feeds
from candlemill.operators.trades import (
    TRADE_SERIES,
    join_by_trade_date,
    get_trade_date_range,
)
from candlemill.schemas import BAR_KEY

CLOSE_TOLERANCE = 0.01


def reconcile_trades(
    ticks: DataFrame, bars: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Reconcile trades against the daily bar for the same ticker and date.

    ``status`` is the first match among: no_bar; outside_range if a trade is outside the high-low
    range; close_differs if the last trade deviates from the close by more than the relative
    ``tolerance``; agrees.
    """
    bars_in_range = bars.filter(col("date").between(*get_trade_date_range(ticks)))
    price, close = col("price"), col("close")
    is_outside_range = above(price, col("high")) | is_below(price, col("low"))
    return (
        join_by_trade_date(ticks, bars_in_range, "left")
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("trade_count"),
            max_by(price, struct(*TRADE_SERIES.order)).alias("last_price"),
            F.max(close).alias("close"),
            F.sum(is_outside_range.cast("int")).alias("outside_range"),
        )
        .withColumn(
            "status",
            when(close.isNull(), "no_bar")
            .when(col("outside_range") > 0, "outside_range")
            .when(_deviates_from_close("last_price", tolerance), "close_differs")
            .otherwise("agrees"),
        )
    )


def reconcile_feeds(
    bars: DataFrame,
    other_feeds: Mapping[str, DataFrame],
    tolerance: float = CLOSE_TOLERANCE,
) -> DataFrame:
    """For each ticker and other feed, count the bars ``missing`` from ``bars`` and the closes
    ``differing`` by more than the relative ``tolerance``, with the date range of the mismatches.

    Each feed must have one row per ticker and date. Mismatches that stop on a given date suggest a
    feed that was not restated after a split or dividend.
    """
    other_bars = union_all_feeds(other_feeds).selectExpr(
        "source", *BAR_KEY, "close AS other_close"
    )
    is_mismatch = _deviates_from_close("other_close", tolerance)
    return (
        other_bars.join(bars, list(BAR_KEY), "left")
        .groupBy("ticker", "source")
        .agg(
            count("*").alias("bar_count"),
            count_if(isnull("close")).alias("missing"),
            count_if(is_mismatch).alias("differing"),
            F.min(when(is_mismatch, col("date"))).alias("first_difference"),
            F.max(when(is_mismatch, col("date"))).alias("last_difference"),
        )
    )


def _deviates_from_close(price_col: str, tolerance: float) -> Column:
    return above(F.abs(col(price_col) - col("close")), F.abs("close") * tolerance)
