"""Command-line interface. Each command is one scheduler task and exits 1 on a rejected batch."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.charts import CHART_COLUMNS
from candlemill.jobs import daily as daily_job
from candlemill.jobs import maintenance
from candlemill.jobs.dashboard import Dashboard
from candlemill.jobs.downloads import build_from_downloads
from candlemill.jobs.per_ticker import (
    PerTickerReport,
    refresh_from_archive,
    run_per_ticker_load,
)
from candlemill.jobs.ticker_log import log_run, open_ticker_log
from candlemill.operators.adjustment import adjust_feed_as_of
from candlemill.operators.bars import (
    arrived_by,
    filter_by_tickers,
    get_distinct_tickers,
)
from candlemill.operators.features import OPTIONAL_INDICATORS
from candlemill.operators.ingest import downloads_to_feed
from candlemill.operators.validation import BatchRejected, require_valid
from candlemill.plans.catalog import QUERIES
from candlemill.runtime import create_local_dataframe, create_session_builder
from candlemill.schemas import (
    CORPORATE_ACTIONS,
    DAILY_BARS,
    DOUBLE,
    STRING,
    UNADJUSTED_BARS,
    schema,
)
from candlemill.sources.database import DatabaseTable
from candlemill.sources.feeds import read_download_folder
from candlemill.sources.layout import Layout
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable, write_table
from candlemill.streaming.bars import archive_deliveries
from candlemill.streaming.landing import drain, read_landing

log = logging.getLogger(__name__)

# Default tickers for load commands. Never used by commands that modify existing rows.
DEFAULT_TICKERS = ("AAPL", "MSFT", "AMZN", "GOOGL", "TSLA")

_TICKERS_SCHEMA = schema(ticker=STRING)
_OPTIONS = {
    "feed": {"required": True, "help": "folder of landed price data"},
    "feed-format": {
        "choices": ("parquet", "csv", "traded"),
        "default": "parquet",
        "help": "adjusted Parquet bars, <ticker>.csv downloads, or Parquet bars with an adj_close",
    },
    "tickers": {"nargs": "+", "help": "the tickers to cover"},
    "listings": {"help": "Parquet table with a ticker column, in place of --tickers"},
    "target": {
        "required": True,
        "help": "folder of the feature table; for loads also a JDBC URL",
    },
    "connection": {
        "type": Path,
        "help": "JSON file of JDBC properties such as user and password",
    },
    "buckets": {
        "type": int,
        "default": 1,
        "help": "ticker buckets of a new Parquet table",
    },
    "staging": {"required": True, "help": "folder of this target's staged batches"},
    "run-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day to load",
    },
    "since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day of the last such run",
    },
    "actions": {
        "help": "Parquet table of corporate actions, for splits and traded prices"
    },
    "indicator": {
        "required": True,
        "choices": OPTIONAL_INDICATORS,
        "help": "the new column",
    },
    "charts": {"required": True, "help": "folder of the dashboard's datasets"},
    "chart": {
        "required": True,
        "choices": CHART_COLUMNS,
        "help": "the dataset to look in",
    },
    "start": {"type": date.fromisoformat, "help": "first day to show"},
    "end": {"type": date.fromisoformat, "help": "last day to show"},
    "state": {
        "required": True,
        "help": "folder for the stream's checkpoint, archive and batches",
    },
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "data": {"required": True, "help": "folder of input tables"},
    "output": {
        "help": "new folder for the result as Parquet; without it, a preview is shown"
    },
}
_SOURCE_OPTIONS = ("feed", "feed-format", "actions", "tickers", "listings")
_TARGET_OPTIONS = ("target", "connection", "buckets")


class UsageError(ValueError):
    """Raised when options are incompatible with each other or with the input data."""


class Options(argparse.Namespace):
    """Parsed CLI options, with helpers to open the sources and targets they reference."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or create_session_builder().getOrCreate()

    def read_feed(self) -> DataFrame:
        if self.feed_format == "csv":
            return downloads_to_feed(read_download_folder(self.spark, self.feed))
        if self.feed_format == "traded":
            unadjusted_df = self.spark.read.schema(UNADJUSTED_BARS).parquet(self.feed)
            as_of = getattr(self, "run_day", None) or date.today()
            return adjust_feed_as_of(unadjusted_df, self.read_actions(), as_of)
        return self.read_adjusted_feed()

    def read_adjusted_feed(self) -> DataFrame:
        feed = self.spark.read.schema(DAILY_BARS).parquet(self.feed)
        if (
            not feed.isEmpty()
            and "adj_close" in self.spark.read.parquet(self.feed).columns
        ):
            raise UsageError(
                "this feed has prices as traded; load it with --feed-format traded"
            )
        return feed

    def read_actions(self) -> DataFrame:
        if not self.actions:
            raise UsageError("--actions is required here")
        return self.spark.read.schema(CORPORATE_ACTIONS).parquet(self.actions)

    def read_selection(self, default: Sequence[str] = ()) -> DataFrame | None:
        if self.listings:
            return self.spark.read.schema(_TICKERS_SCHEMA).parquet(self.listings)
        rows = [{"ticker": ticker} for ticker in self.tickers or default]
        return (
            create_local_dataframe(self.spark, rows, _TICKERS_SCHEMA) if rows else None
        )

    def read_universe(self) -> DataFrame:
        return self.read_selection(DEFAULT_TICKERS)

    def selected_or_stored(self, table: ParquetTable) -> DataFrame:
        tickers = self.read_selection()
        return table.ticker_marks() if tickers is None else tickers

    def open_table(self) -> ParquetTable:
        return ParquetTable(
            self.spark, self.target, layout=Layout(buckets=self.buckets)
        )

    def open_target(self) -> daily_job.Target:
        if not self.target.startswith("jdbc:"):
            return self.open_table()
        properties = json.loads(self.connection.read_text()) if self.connection else {}
        return DatabaseTable(self.spark, self.target, properties)

    def open_staging(self) -> StagingArea:
        return StagingArea(self.spark, self.staging)


def daily(options: Options) -> int:
    """Stage, validate and load the feature rows after the target's latest date."""
    feed = options.read_feed()
    tickers = options.read_universe()
    target = options.open_target()
    staging = options.open_staging()
    report = daily_job.run_daily_load(feed, tickers, target, staging, options.run_day)
    ticker_log = open_ticker_log(options.spark, f"{options.staging}/ticker_log")
    stale_df = log_run(ticker_log, report, tickers, target, staging).filter(
        "silent_runs > 0"
    )
    _print_json(
        **asdict(report),
        tickers_silent=stale_df.count(),
        ticker_log_path=ticker_log.path,
    )
    return int(report.status == "rejected")


def daily_per_ticker(options: Options) -> None:
    """Load the feature rows after each ticker's own latest date."""
    feed = options.read_feed()
    tickers = options.read_universe()
    target = options.open_target()
    staging = StagingArea(options.spark, options.staging, "parquet")
    _print_per_ticker_report(
        run_per_ticker_load(feed, tickers, target, staging, options.run_day)
    )


def stage(options: Options) -> None:
    """Stage new feature rows as the run day's CSV batch (step 1 of daily)."""
    feed = options.read_feed()
    tickers = options.read_universe()
    target = options.open_target()
    staging = options.open_staging()
    daily_job.resume_incomplete_batches(staging, target)
    watermark = target.latest_date()
    columns = target.schema.names
    path = daily_job.stage_new_rows(
        feed, tickers, staging, options.run_day, watermark, columns=columns
    )
    _print_json(batch_path=path)


def validate(options: Options) -> None:
    """Validate the run day's staged batch, if any (step 2 of daily)."""
    staging = options.open_staging()
    path = staging.find(options.run_day)
    _print_json(
        batch_path=path, **(asdict(require_valid(staging.read(path))) if path else {})
    )


def load(options: Options) -> None:
    """Append the run day's staged batch if it exists and is valid (step 3 of daily)."""
    staging = options.open_staging()
    path = staging.find(options.run_day)
    rows_loaded = (
        daily_job.load_staged_batch(staging, path, options.open_target()) if path else 0
    )
    _print_json(batch_path=path, rows_loaded=rows_loaded)


def refresh(options: Options) -> None:
    """Archive newly landed Parquet files, then load each ticker's new feature rows."""
    spark = options.spark
    state_dir = options.state
    layout = Layout(buckets=options.buckets)
    archive = ParquetTable(spark, f"{state_dir}/archive", DAILY_BARS, layout=layout)
    landing_stream = read_landing(
        spark, options.feed, options.read_adjusted_feed().schema
    )
    drain(archive_deliveries(landing_stream, archive), f"{state_dir}/checkpoint")
    tickers = options.read_universe()
    target = options.open_target()
    staging = StagingArea(spark, f"{state_dir}/staging", "parquet")
    _print_per_ticker_report(
        refresh_from_archive(archive, tickers, target, staging, options.run_day)
    )


def rebuild(options: Options) -> None:
    """Rebuild the feature table from the full feed, for all tickers or only the selected ones."""
    table = options.open_table()
    feed = options.read_feed()
    tickers = options.read_selection()
    table.recover()
    if tickers is None or table.latest_date() is None:
        if get_distinct_tickers(feed).isEmpty():
            raise UsageError("the feed has no usable bars to rebuild from")
        maintenance.rebuild_features(table, feed, tickers)
    else:
        available_tickers = filter_by_tickers(get_distinct_tickers(feed), tickers)
        maintenance.rebuild_tickers(
            table, maintenance.up_to_mark(feed, table), available_tickers
        )


def repair(options: Options) -> None:
    """Recompute feature rows affected by deliveries after a given day, up to the watermark."""
    table = options.open_table()
    feed = maintenance.up_to_mark(options.read_feed(), table)
    updated_tickers = get_distinct_tickers(feed.filter(~arrived_by(options.since)))
    tickers = filter_by_tickers(updated_tickers, options.selected_or_stored(table))
    _print_json(rows_upserted=maintenance.repair_features(table, feed, tickers).count())


def rebuild_splits(options: Options) -> None:
    """Rebuild feature rows up to the watermark for tickers that split on or after a given day."""
    table = options.open_table()
    feed = maintenance.up_to_mark(options.read_feed(), table)
    split_tickers = maintenance.split_tickers(options.read_actions(), options.since)
    tickers = filter_by_tickers(split_tickers, options.selected_or_stored(table))
    maintenance.rebuild_tickers(
        table, feed, filter_by_tickers(get_distinct_tickers(feed), tickers)
    )


def upkeep(options: Options) -> None:
    """Repair the feature table's full history from the feed up to the watermark, then compact."""
    table = options.open_table()
    feed = options.read_feed()
    repaired_df = maintenance.run_upkeep(table, feed, options.read_selection())
    _print_json(
        rows_mended=repaired_df.count(), obsolete_folders=table.changes.obsolete()
    )


def compact(options: Options) -> None:
    """Apply pending merges and compact small files in a batch or streaming table."""
    table = options.open_table()
    _print_json(
        folders_rewritten=len(table.compact()),
        obsolete_folders=table.changes.obsolete(),
    )


def add_indicator(options: Options) -> None:
    """Add an indicator column, to be populated by later loads and backfilled by upkeep."""
    table = options.open_table()
    _print_json(
        schema_version=table.extend(schema(table.schema, **{options.indicator: DOUBLE}))
    )


def publish(options: Options) -> None:
    """Create or refresh the five chart datasets from the feature table."""
    layout = Layout("month", buckets=options.buckets)
    Dashboard(options.spark, options.charts, layout).publish(options.open_target())


def lookup(options: Options) -> None:
    """Query a published chart dataset by ticker and date range."""
    dashboard = Dashboard(options.spark, options.charts)
    _write_or_show(
        dashboard.lookup(options.chart, options.tickers, options.start, options.end),
        options,
    )


def from_downloads(options: Options) -> None:
    """Overwrite the feature table with features from all <ticker>.csv files under a directory."""
    build_from_downloads(options.feed, options.open_table()).orderBy("ticker").show()


def query(options: Options) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(QUERIES[options.name](options.spark, options.data), options)


def list_queries(_options: Options) -> None:
    """List the built-in queries with their descriptions."""
    for name, query_func in QUERIES.items():
        print(f"{name}: {_get_docstring_summary(query_func)}")


_COMMANDS = {
    daily: (*_SOURCE_OPTIONS, *_TARGET_OPTIONS, "staging", "run-day"),
    daily_per_ticker: (*_SOURCE_OPTIONS, *_TARGET_OPTIONS, "staging", "run-day"),
    stage: (*_SOURCE_OPTIONS, *_TARGET_OPTIONS, "staging", "run-day"),
    validate: ("staging", "run-day"),
    load: (*_TARGET_OPTIONS, "staging", "run-day"),
    refresh: ("feed", "tickers", "listings", *_TARGET_OPTIONS, "state", "run-day"),
    rebuild: (*_SOURCE_OPTIONS, "target", "buckets"),
    repair: (*_SOURCE_OPTIONS, "target", "buckets", "since"),
    rebuild_splits: (*_SOURCE_OPTIONS, "target", "buckets", "since"),
    upkeep: (*_SOURCE_OPTIONS, "target", "buckets"),
    compact: ("target", "buckets"),
    add_indicator: ("target", "buckets", "indicator"),
    publish: (*_TARGET_OPTIONS, "charts"),
    lookup: ("charts", "chart", "tickers", "start", "end", "output"),
    from_downloads: ("feed", "target", "buckets"),
    query: ("name", "data", "output"),
    list_queries: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv, Options())

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except BatchRejected as validation_error:
        log.error("batch rejected: %s", validation_error)
        return 1
    except UsageError as error:
        parser.error(str(error))


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        write_table(df, options.output)
    else:
        df.show(truncate=False)


def _print_per_ticker_report(report: PerTickerReport) -> None:
    _print_json(
        rows_loaded=report.rows_loaded,
        tickers_held_back=report.tickers_held_back,
        verdicts_path=report.verdicts_path,
    )


def _print_json(**fields: object) -> None:
    print(json.dumps(fields, default=str))
