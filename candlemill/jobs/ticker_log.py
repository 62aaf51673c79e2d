"""Persistent per-ticker audit log of daily runs, used to detect stale tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from candlemill.jobs.daily import RunReport, Target
from candlemill.runtime import create_local_dataframe
from candlemill.schemas import DATE, INT, LONG, STRING, TICKER_VERDICTS, schema
from candlemill.sources.layout import Layout
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable

TICKER_LOG_SCHEMA = schema(
    run_day=DATE,
    ticker=STRING,
    run_status=STRING,
    rows_staged=LONG,
    invalid_closes=LONG,
    rows_loaded=LONG,
    last_stored=DATE,
    silent_runs=INT,
)


def open_ticker_log(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(
        spark, path, TICKER_LOG_SCHEMA, ("run_day", "ticker"), Layout("day", "run_day")
    )


def log_run(
    log_table: ParquetTable,
    report: RunReport,
    tickers: DataFrame,
    target: Target,
    staging: StagingArea,
) -> DataFrame:
    """Write and return one log row per ticker for the run just finished, regardless of its status.

    ``silent_runs`` counts consecutive non-empty runs that staged no rows for the ticker. A retry
    overwrites the run day's partition. If the retry is a no-op because the batch was already
    loaded, it logs that earlier load, so a failure between loading and logging loses no entries.
    """
    spark = log_table.spark
    batch_path = report.batch_path or staging.find_loaded(report.run_day)
    status = "loaded" if batch_path and report.status == "empty" else report.status
    counts_df = (
        staging.verdicts(batch_path)
        if batch_path
        else create_local_dataframe(spark, [], TICKER_VERDICTS)
    )
    previous_day = max(
        (day for day in log_table.periods() if day < report.run_day), default=None
    )
    previous_df = create_local_dataframe(spark, [], TICKER_LOG_SCHEMA)
    if previous_day is not None:
        previous_df = log_table.read(previous_day, previous_day)

    rows_staged = zeroifnull("row_count")
    silent_runs = zeroifnull("silent_runs") + int(status != "empty")
    log_table.overwrite_folders(
        tickers.select("ticker")
        .distinct()
        .join(counts_df, "ticker", "left")
        .join(target.ticker_marks(), "ticker", "left")
        .join(previous_df.select("ticker", "silent_runs"), "ticker", "left")
        .withColumns(
            {
                "run_day": lit(report.run_day),
                "run_status": lit(status),
                "rows_staged": rows_staged,
                "invalid_closes": zeroifnull("invalid_closes"),
                "rows_loaded": rows_staged * int(status == "loaded"),
                "last_stored": col("mark"),
                "silent_runs": when(rows_staged > 0, 0).otherwise(silent_runs),
            }
        )
    )
    return log_table.read(report.run_day, report.run_day)
