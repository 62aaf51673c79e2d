"""Daily incremental load: read the watermark, then compute, stage, validate and append features."""

import calendar
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from candlemill.operators.bars import (
    Tickers,
    get_current_bars_for_tickers,
    filter_by_tickers,
    get_distinct_tickers,
)
from candlemill.operators.features import (
    build_features,
    build_incremental_features,
    compact_lookback_bars,
)
from candlemill.operators.validation import (
    BatchRejected,
    summarize_validation_report,
    require_valid,
)
from candlemill.runtime import create_local_dataframe
from candlemill.schemas import DATE, FEATURES, LONG, STRING, schema
from candlemill.sources.staging import StagingArea

log = logging.getLogger(__name__)


class Target(Protocol):
    """Feature table interface, implemented by ``ParquetTable`` and ``DatabaseTable``."""

    @property
    def schema(self) -> StructType: ...

    def read(self) -> DataFrame: ...

    def latest_date(self) -> date | None: ...

    def ticker_marks(self) -> DataFrame: ...

    def append(self, df: DataFrame, /) -> None: ...

    def append_new(self, df: DataFrame, /) -> int: ...


@dataclass(frozen=True)
class HistoryConfig:
    """How much history to read for window warm-up before the watermark, or for an initial load."""

    lookback_days: int = 365
    initial_years: int = 2

    def first_day(self, run_day: date, mark: date | None) -> date:
        if mark is not None:
            return mark - timedelta(days=self.lookback_days)
        year = run_day.year - self.initial_years
        _, days_in_month = calendar.monthrange(year, run_day.month)
        return date(year, run_day.month, min(run_day.day, days_in_month))


@dataclass(frozen=True)
class RunReport:
    """Status and metrics of a single run.

    ``mark_before`` and ``mark_after`` are watermarks: the target's latest date, or None if empty.
    ``rows_resumed`` counts rows recovered from an interrupted run; ``failure`` names the failed
    check. The table at ``verdicts_path`` has row and violation counts for each staged ticker.
    """

    run_day: date
    mark_before: date | None
    mark_after: date | None
    status: Literal["empty", "rejected", "loaded"] = "empty"
    rows_staged: int = 0
    tickers_staged: int = 0
    rows_loaded: int = 0
    rows_resumed: int = 0
    batch_path: str | None = None
    verdicts_path: str | None = None
    failure: str | None = None


RUN_LOG_SCHEMA = schema(
    run_day=DATE,
    mark_before=DATE,
    rows_staged=LONG,
    tickers_staged=LONG,
    status=STRING,
    rows_loaded=LONG,
    mark_after=DATE,
    rows_resumed=LONG,
    batch_path=STRING,
    verdicts_path=STRING,
    failure=STRING,
)


def run_daily_load(
    feed: DataFrame,
    tickers: Tickers,
    target: Target,
    staging: StagingArea,
    run_day: date,
    history: HistoryConfig = HistoryConfig(),
) -> RunReport:
    """Append the feature rows dated after the target's latest date, up to ``run_day``.

    The load is idempotent and catches up on any missed days. A batch that fails validation stays
    staged for inspection and none of its rows are loaded.
    """
    rows_resumed = resume_incomplete_batches(staging, target)
    watermark = target.latest_date()
    report = RunReport(
        run_day, mark_before=watermark, mark_after=watermark, rows_resumed=rows_resumed
    )
    path = stage_new_rows(
        feed, tickers, staging, run_day, watermark, history, target.schema.names
    )
    if path is None:
        log.info("%s: no bars after %s, nothing to load", run_day, watermark)
        return report

    validation = summarize_validation_report(staging.verdicts(path))
    report = replace(
        report,
        rows_staged=validation.row_count,
        tickers_staged=validation.ticker_count,
        batch_path=path,
        verdicts_path=staging.verdicts_path(path),
    )
    if not validation.passed:
        log.error("%s: batch %s rejected: %s", run_day, path, BatchRejected(validation))
        return replace(report, status="rejected", failure=validation.verdict)
    with staging.loading(path):
        target.append(staging.read(path))
    log.info(
        "%s: staged and loaded %d rows from %s", run_day, validation.row_count, path
    )
    return replace(
        report,
        status="loaded",
        rows_loaded=validation.row_count,
        mark_after=target.latest_date(),
    )


def stage_new_rows(
    feed: DataFrame,
    tickers: Tickers,
    staging: StagingArea,
    run_day: date,
    mark: date | None,
    history: HistoryConfig = HistoryConfig(),
    columns: Sequence[str] = tuple(FEATURES.names),
) -> str | None:
    """Stage feature rows after the watermark ``mark``; return the batch path, or None if empty.

    Earlier bars only warm up the windows, so they are dropped after the indicators are computed.
    """
    in_range_df = feed.filter(
        col("date").between(history.first_day(run_day, mark), run_day)
    )
    is_new = lit(True) if mark is None else col("date") > mark
    tickers_with_new_bars = get_distinct_tickers(in_range_df.filter(is_new))
    if filter_by_tickers(tickers_with_new_bars, tickers).isEmpty():
        return None
    if mark is None:
        return staging.write(
            build_features(get_current_bars_for_tickers(in_range_df, tickers), columns),
            run_day,
        )
    bars = get_current_bars_for_tickers(
        compact_lookback_bars(in_range_df, is_new, columns), tickers
    )
    return staging.write(build_incremental_features(bars, is_new, columns), run_day)


def load_staged_batch(staging: StagingArea, path: str, target: Target) -> int:
    """Validate a staged batch, append the rows missing from the target and return their count."""
    batch_df = staging.read(path)
    require_valid(batch_df)
    with staging.loading(path):
        return target.append_new(batch_df)


def resume_incomplete_batches(
    staging: StagingArea,
    target: Target,
    batch_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Resume interrupted loads, applying ``batch_filter``, and return the appended row count.

    Call this before reading the target's dates: a partially loaded batch can advance the watermark
    past rows that were never written.
    """
    total_rows = 0
    for path in staging.open_batches():
        with staging.loading(path):
            rows_added = target.append_new(batch_filter(staging.read(path)))
        log.warning(
            "finished the interrupted load of %s with %d rows", path, rows_added
        )
        total_rows += rows_added
    return total_rows


def build_run_log(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    """Convert run reports to a DataFrame with one row per run."""
    return create_local_dataframe(
        spark, [asdict(report) for report in reports], RUN_LOG_SCHEMA
    )
