"""Queries that build, stage, validate and load the feature table."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.jobs.batches import LOADED_BARS, load_backlog, load_feature_batch
from candlemill.jobs.daily import run_daily_load, build_run_log, stage_new_rows
from candlemill.jobs.downloads import build_from_downloads
from candlemill.jobs.maintenance import rebuild_features
from candlemill.jobs.per_ticker import run_per_ticker_load
from candlemill.jobs.ticker_log import log_run, open_ticker_log
from candlemill.operators.adjustment import adjust_feed_as_of
from candlemill.operators.bars import get_current_bars_for_tickers
from candlemill.operators.features import build_incremental_features
from candlemill.operators.ingest import coerce_bar_text
from candlemill.operators.validation import BatchRejected, build_validation_report
from candlemill.plans.setting import (
    FIRST_RUN,
    NEXT_SESSION,
    SECOND_RUN,
    YEAR_END,
    Workspace,
)
from candlemill.runtime import create_local_dataframe, materialize, scratch_scope
from candlemill.schemas import FEATURES
from candlemill.sources.database import DatabaseTable, create_in_memory_database
from candlemill.sources.feeds import MarketData
from candlemill.sources.table import write_table

log = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.candlemill.jdbcUrl"

# A Friday, the following Saturday and Monday, and two runs after long gaps.
_RUN_DATES = (
    FIRST_RUN,
    FIRST_RUN + timedelta(days=1),
    NEXT_SESSION,
    SECOND_RUN,
    YEAR_END,
)
_TRADED_PRICE_RUN_DATES = (date(2025, 10, 31), YEAR_END)


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the feature table, with ten indicators and four signals per bar."""
    data = MarketData(spark, data_dir)
    table = Workspace(data, "features").table()
    rebuild_features(table, data.daily_bars)
    return table.read()


def first_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job's initial two-year load of listed tickers and return the target table."""
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "first-run")
    target = workspace.table()
    run_daily_load(
        data.daily_bars, data.listings, target, workspace.staging(), FIRST_RUN
    )
    return target.read()


def incremental_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and an incremental load, and return the target table.

    The incremental load appends only rows after the high-water mark.
    """
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "incremental-run")
    target = workspace.table()
    for run_date in (FIRST_RUN, SECOND_RUN):
        run_daily_load(
            data.daily_bars, data.listings, target, workspace.staging(), run_date
        )
    return target.read()


def daily_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a schedule with a Saturday and long gaps, and return the run log."""
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "run-history")
    reports = [
        run_daily_load(
            data.daily_bars,
            data.listings,
            workspace.table(),
            workspace.staging(),
            run_date,
        )
        for run_date in _RUN_DATES
    ]
    return build_run_log(spark, reports).drop(
        "rows_resumed", "batch_path", "verdicts_path", "failure"
    )


def ticker_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows, loaded rows and staleness per listed ticker over five daily runs."""
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "ticker-log")
    target = workspace.table()
    staging = workspace.staging()
    ticker_log = open_ticker_log(spark, f"{workspace.folder}/ticker_log")
    for run_date in _RUN_DATES:
        report = run_daily_load(
            data.daily_bars, data.listings, target, staging, run_date
        )
        log_run(ticker_log, report, data.listings, target, staging)
    return ticker_log.read()


def traded_prices_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table after two daily loads of raw prices adjusted as of each run date."""
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "traded-prices")
    target = workspace.table()
    for run_date in _TRADED_PRICE_RUN_DATES:
        with scratch_scope():
            adjusted_feed = adjust_feed_as_of(
                data.unadjusted_bars, data.corporate_actions, run_date
            )
            run_daily_load(
                adjusted_feed, data.listings, target, workspace.staging(), run_date
            )
    return target.read()


def per_ticker_mark_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads with per-ticker high-water marks and return the target table.

    Each load reads only the data that had arrived by its run date.
    """
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "per-ticker-run")
    target = workspace.table()
    staging = workspace.staging("parquet")
    for run_date in (FIRST_RUN, SECOND_RUN):
        run_per_ticker_load(data.daily_bars, data.listings, target, staging, run_date)
    return target.read()


def stage_feature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the CSV batch for a year-end run and read it back without validation."""
    data = MarketData(spark, data_dir)
    staging = Workspace(data, "staging").staging()
    path = stage_new_rows(
        data.daily_bars, data.listings, staging, YEAR_END, mark=FIRST_RUN
    )
    return staging.read(path) if path else create_local_dataframe(spark, [], FEATURES)


def validate_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null dates, duplicate keys, non-positive closes and the verdict per staged batch."""
    return build_validation_report(
        coerce_bar_text(MarketData(spark, data_dir).staged_bars), "batch_id"
    )


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches that pass validation and return the target table.

    When batches overlap, the earliest batch takes precedence.
    """
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "backlog")
    target = workspace.table("bars", LOADED_BARS)
    write_table(
        load_backlog(data.staged_bars, target).rejected,
        f"{workspace.folder}/rejected_batches",
    )
    return target.read()


def database_load(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load two daily batches over JDBC, retry the second, and return the feature table.

    The result includes the high-water mark as ``mark``. The JDBC ``url`` defaults to the
    ``spark.candlemill.jdbcUrl`` setting and falls back to an in-process database, which works only
    in local mode.
    """
    data = MarketData(spark, data_dir)
    url = (
        url
        or spark.conf.get(JDBC_URL_SETTING, None)
        or create_in_memory_database(spark)
    )
    target = DatabaseTable(spark, url)
    date_col = col("date")
    bars = get_current_bars_for_tickers(
        data.daily_bars.filter(date_col <= NEXT_SESSION), data.listings
    )
    features = materialize(build_incremental_features(bars, date_col >= FIRST_RUN))
    for batch_date in (FIRST_RUN, NEXT_SESSION, NEXT_SESSION):
        load_feature_batch(features.filter(date_col == batch_date), target)
    return target.read().withColumn("mark", lit(target.latest_date()).cast("date"))


def feed_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from raw downloads. The result is empty if validation fails."""
    data = MarketData(spark, data_dir)
    workspace = Workspace(data, "downloads")
    table = workspace.table()
    try:
        write_table(
            build_from_downloads(data.feed_files, table),
            f"{workspace.folder}/rows_written",
        )
    except BatchRejected as exc:
        log.error("downloads rejected, nothing written: %s", exc)
    return table.read()
