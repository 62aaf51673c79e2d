"""Queries that normalize the source feeds to the bar schema."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.watchlists import get_watched_tickers
from candlemill.operators import adjustment, ingest
from candlemill.operators.bars import filter_complete_rows, get_current_bars_for_tickers
from candlemill.runtime import materialize
from candlemill.sources.feeds import MarketData


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the per-ticker CSV downloads into one typed bar per parsable line."""
    return ingest.parse_downloads(MarketData(spark, data_dir).feed_files).drop(
        "fetched_at"
    )


def flatten_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the multi-ticker downloads into one bar per download, date and ticker."""
    return ingest.flatten_frames(MarketData(spark, data_dir).feed_frames)


def coerce_staged_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged text fields to their target types and count the unparsable fields per row."""
    return ingest.coerce_bar_text(MarketData(spark, data_dir).staged_bars)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale unadjusted bars to the provider's adjusted close."""
    return adjustment.adjust_by_provider(MarketData(spark, data_dir).unadjusted_bars)


def back_adjust_from_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust raw closing prices for all subsequent splits and dividends."""
    data = MarketData(spark, data_dir)
    return adjustment.adjust_by_actions(data.unadjusted_bars, data.corporate_actions)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars for tickers on any watchlist, with each ticker's watchlist count."""
    data = MarketData(spark, data_dir)
    watched_tickers = materialize(get_watched_tickers(data.watchlists))
    return get_current_bars_for_tickers(data.daily_bars, watched_tickers).join(
        watched_tickers, "ticker"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the complete bars from all four feeds, tagged by ``source``, without deduplicating."""
    data = MarketData(spark, data_dir)
    return ingest.union_all_feeds(
        {
            "daily": filter_complete_rows(data.daily_bars),
            "adjusted": adjustment.adjust_by_provider(data.unadjusted_bars),
            "files": ingest.parse_downloads(data.feed_files),
            "frames": ingest.flatten_frames(data.feed_frames).filter("complete"),
        }
    )
