from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlemill.jobs.daily import HistoryConfig, run_daily_load
from candlemill.jobs.ticker_log import log_run, open_ticker_log
from candlemill.operators.bars import get_current_bars
from candlemill.operators.features import build_features
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable
from tests.builders import (
    column,
    day,
    make_deliveries,
    make_feed_df,
    random_walk,
    make_tickers_df,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows


class PartialAppendTable(ParquetTable):
    """Writes only the latest date's rows, then fails, so the watermark hides the missing rows."""

    def append(self, df):
        super().append(df.filter(col("date") == df.agg(F.max("date")).first()[0]))
        raise ConnectionError


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "features"))


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging"))


def test_history_start_date_for_initial_and_incremental_runs():
    assert HistoryConfig().first_day(date(2025, 9, 12), None) == date(2023, 9, 12)
    assert HistoryConfig().first_day(date(2024, 2, 29), None) == date(2022, 2, 28)
    assert HistoryConfig().first_day(date(2030, 1, 1), date(2024, 9, 12)) == date(
        2023, 9, 13
    )


def test_appends_only_rows_after_global_watermark(spark, target, staging):
    feed = make_feed_df(
        spark,
        make_deliveries("A", random_walk(40))
        + make_deliveries("B", random_walk(40, 1)),
    )
    first = run_daily_load(feed, ["A"], target, staging, day(30))
    second = run_daily_load(feed, ["A", "B"], target, staging, day(35))
    rerun = run_daily_load(feed, ["A", "B"], target, staging, day(35))

    assert (first.mark_before, first.rows_loaded, first.mark_after) == (
        None,
        30,
        day(30),
    )
    assert (second.rows_staged, second.tickers_staged, second.rows_loaded) == (
        10,
        2,
        10,
    )
    assert (rerun.status, rerun.batch_path, rerun.mark_after) == (
        "empty",
        None,
        day(35),
    )
    is_loaded = (col("date") <= day(35)) & (
        (col("ticker") == "A") | (col("date") > day(30))
    )
    assert_same_rows(
        target.read(), build_features(get_current_bars(feed)).filter(is_loaded)
    )


def test_rolling_windows_reset_at_lookback_start(spark, target, staging):
    feed = make_feed_df(spark, make_deliveries("A", range(1, 33)))
    short_history = HistoryConfig(lookback_days=17)
    for run_date in (day(30), day(32)):
        run_daily_load(feed, ["A"], target, staging, run_date, short_history)
    assert column(target.read(), "sma_20")[-3:] == [20.5, None, 22.5]


def test_run_without_new_bars_writes_nothing(spark, target, staging, tmp_path):
    feed = make_feed_df(
        spark, make_deliveries("A", [1], volume=None) + make_deliveries("UNLISTED", [1])
    )
    assert run_daily_load(feed, ["A"], target, staging, day(5)).status == "empty"
    assert list(tmp_path.iterdir()) == []


def test_rejected_batch_is_retained_and_not_loaded_until_corrected(
    spark, target, staging
):
    rows = make_deliveries("A", [5, 0, 5])
    rejected_run = run_daily_load(
        make_feed_df(spark, rows), ["A"], target, staging, day(3)
    )
    assert (rejected_run.status, rejected_run.failure) == ("rejected", "invalid_close")
    assert (rejected_run.rows_staged, rejected_run.rows_loaded) == (3, 0)
    assert target.read().isEmpty()

    corrected_feed = make_feed_df(spark, rows + make_deliveries("A", [6], first=2))
    assert (
        run_daily_load(corrected_feed, ["A"], target, staging, day(4)).status
        == "loaded"
    )
    assert column(target.read(), "close") == [5, 6, 5]
    assert Path(rejected_run.batch_path).exists()


@pytest.mark.parametrize("restart_day", [8, 10])
def test_restart_resumes_incomplete_batch_first(spark, target, staging, restart_day):
    feed = make_feed_df(spark, make_deliveries("A", range(1, restart_day + 1)))
    with pytest.raises(ConnectionError):
        run_daily_load(
            feed, ["A"], PartialAppendTable(spark, str(target.path)), staging, day(8)
        )
    assert column(target.read(), "date") == [day(8)]
    with pytest.raises(RuntimeError, match="partly loaded"):
        staging.write(target.read(), day(8))

    restart = run_daily_load(feed, ["A"], target, staging, day(restart_day))
    assert (restart.rows_resumed, restart.rows_loaded) == (7, restart_day - 8)
    assert staging.open_batches() == []
    assert_same_rows(target.read(), build_features(get_current_bars(feed)))


def test_each_run_logs_every_ticker_once_even_when_retried(
    spark, target, staging, tmp_path
):
    feed = make_feed_df(
        spark,
        make_deliveries("A", [1])
        + make_deliveries("A", [2, 0], 3)
        + make_deliveries("B", [1]),
    )
    tickers = make_tickers_df(spark, "A", "B", "B")
    log = open_ticker_log(spark, str(tmp_path / "log"))
    unlogged_run = run_daily_load(feed, tickers, target, staging, day(1))
    assert collect_sorted_tuples(
        spark.read.parquet(unlogged_run.verdicts_path), "row_count"
    ) == [(1,), (1,)]
    for day_number in (1, 2, 3, 3, 4):
        run = run_daily_load(feed, tickers, target, staging, day(day_number))
        log_run(log, run, tickers, target, staging)
    assert collect_sorted_tuples(log.read()) == [
        (day(1), "A", "loaded", 1, 0, 1, day(1), 0),
        (day(1), "B", "loaded", 1, 0, 1, day(1), 0),
        (day(2), "A", "empty", 0, 0, 0, day(1), 0),
        (day(2), "B", "empty", 0, 0, 0, day(1), 0),
        (day(3), "A", "loaded", 1, 0, 1, day(3), 0),
        (day(3), "B", "loaded", 0, 0, 0, day(1), 1),
        (day(4), "A", "rejected", 1, 1, 0, day(3), 0),
        (day(4), "B", "rejected", 0, 0, 0, day(1), 2),
    ]
