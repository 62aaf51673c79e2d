"""Audit reports on feed data quality and the effects of incremental loading."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import feed_audits, load_audits, reconciliation, series_audits
from candlemill.jobs.daily import HistoryConfig
from candlemill.operators.adjustment import adjust_by_provider
from candlemill.operators.bars import get_current_bars
from candlemill.operators.ingest import flatten_frames, parse_downloads
from candlemill.plans.setting import FIRST_RUN, read_bars, read_priced_bars
from candlemill.runtime import create_scratch_folder
from candlemill.schemas import DOWNLOAD_ORDER
from candlemill.sources.feeds import MarketData
from candlemill.sources.table import write_table


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of deliveries failing each of six expectations, by arrival month."""
    report = feed_audits.build_expectation_report(
        MarketData(spark, data_dir).daily_bars
    )
    return write_table(report, f"{create_scratch_folder(spark, 'quality')}/report")


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars delivered more than once and flag those with conflicting values."""
    return feed_audits.find_duplicate_keys(MarketData(spark, data_dir).daily_bars)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of delivered tickers and bars."""
    return feed_audits.estimate_coverage(MarketData(spark, data_dir).daily_bars)


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines parsed into bars per downloaded file, to identify files to download again."""
    return feed_audits.build_download_report(MarketData(spark, data_dir).feed_files)


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days with no bar, which a ticker's row-based windows silently span."""
    calendar = MarketData(spark, data_dir).market_calendar
    return series_audits.find_session_gaps(read_bars(spark, data_dir), calendar)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars with the same close, which suggest a halt or stale data."""
    return series_audits.find_stale_price_runs(read_bars(spark, data_dir))


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positive closes above twice or below half the centered 21-bar rolling median."""
    return series_audits.find_price_spikes(read_priced_bars(spark, data_dir))


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live trades against the daily bar for each ticker and date."""
    ticks = MarketData(spark, data_dir).trade_ticks
    return reconciliation.reconcile_trades(ticks, read_bars(spark, data_dir))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each of the other feeds against the daily feed, per ticker.

    Reports bars that are missing from the daily feed or whose closes differ by more than 1%.
    """
    data = MarketData(spark, data_dir)
    other_feeds = {
        "adjusted": adjust_by_provider(data.unadjusted_bars),
        "files": get_current_bars(
            parse_downloads(data.feed_files), DOWNLOAD_ORDER, read_once=True
        ),
        "frames": get_current_bars(
            flatten_frames(data.feed_frames), order=["row_id"], read_once=True
        ),
    }
    return reconciliation.reconcile_feeds(read_bars(spark, data_dir), other_feeds)


def new_rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rows per listed ticker after the first run's watermark, including zero counts."""
    data = MarketData(spark, data_dir)
    return load_audits.count_new_rows(data.daily_bars, data.listings, FIRST_RUN)


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's latest bar date and its lag in sessions behind the overall latest date."""
    data = MarketData(spark, data_dir)
    return load_audits.check_freshness(
        data.daily_bars, data.listings, data.market_calendar
    )


def late_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving bars that a nightly job with a single global watermark would never load."""
    return load_audits.find_late_arriving_bars(MarketData(spark, data_dir).daily_bars)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per ticker, the new rows that differ between a one-year lookback and a full rebuild."""
    return load_audits.measure_lookback_drift(
        read_bars(spark, data_dir), FIRST_RUN, HistoryConfig.lookback_days
    )


def restated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals dated up to the first run that were removed or added by later deliveries."""
    return load_audits.find_restated_signals(
        MarketData(spark, data_dir).daily_bars, FIRST_RUN
    )
