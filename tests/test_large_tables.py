"""Check that large tables give the same results as small ones, with bounded shuffles and tasks."""

import gzip
import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from candlemill.jobs.daily import resume_incomplete_batches
from candlemill.operators.bars import get_current_bars
from candlemill.operators.features import build_features
from candlemill.plans import sql
from candlemill.plans.catalog import QUERIES
from candlemill.runtime import session_setting
from candlemill.schemas import BARS, FEATURES
from candlemill.sources.feeds import MarketData
from candlemill.sources.layout import Layout
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable
from tests.awkward_market import write_market_data
from tests.builders import (
    make_bars_df,
    column,
    make_delivery,
    evening_timestamp,
    random_walk,
)
from tests.compare import assert_same_rows, run_sql
from tests.traffic import row_traffic

TICKERS = [f"T{i}" for i in range(40)]
DAYS = [date(2024, 1, 1) + timedelta(days=i) for i in range(680)]
BAR_COUNT = len(TICKERS) * len(DAYS)

SERIES_QUERIES = [
    "incremental_drift_audit",
    "macd_crossovers",
    "arima_order_search",
    "stale_price_runs",
    "arima_holdout_accuracy",
]
# Upper bound on shuffled rows per input bar for each query.
SHUFFLES_PER_BAR = {
    "ticker_run_log": 3.0,
    "daily_run_history": 3.0,
    "incremental_run_load": 1.8,
    "first_run_load": 1.2,
    "feature_build": 1.2,
    "per_ticker_mark_run": 1.9,
}


@pytest.fixture(scope="module")
def large_market(spark, tmp_path_factory):
    """Synthetic data with a correction, a late bar and a split. All tables are treated as large."""
    feed = [
        make_delivery(ticker, bar_date, close)
        for seed, ticker in enumerate(TICKERS)
        for bar_date, close in zip(DAYS, random_walk(len(DAYS), seed))
    ]
    feed[600]["fetched_at"] = evening_timestamp(DAYS[-1])
    feed.append(
        make_delivery(
            "T1", DAYS[300], 77, fetched_at=evening_timestamp(date(2025, 12, 1))
        )
    )
    feed += [make_delivery("T2", DAYS[5], 100 + i % 7) for i in range(2000)]
    feed += [
        make_delivery("T3", bar_date, 90 + i // 5)
        for i, bar_date in enumerate(DAYS[20:34])
    ]
    tables = {
        "daily_bars": feed,
        "listings": [{"ticker": ticker} for ticker in TICKERS],
        "watchlists": [(1, "T0", 1), (1, "T1", 1)],
        "corporate_actions": [(1, "T1", DAYS[-1], "split", 2.0)],
    }
    with (
        session_setting(spark, "spark.candlemill.largeSourceBytes", "0"),
        session_setting(spark, "spark.candlemill.rowsPerKey", "1500"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield write_market_data(tmp_path_factory.mktemp("large"), tables)


@pytest.mark.parametrize("name", SHUFFLES_PER_BAR)
def test_large_table_query_matches_sql_within_shuffle_limit(spark, large_market, name):
    with row_traffic(spark) as metrics:
        result = QUERIES[name](spark, large_market).toArrow()
    assert_same_rows(result, run_sql(sql.load_statement(name), large_market))
    assert metrics.shuffled / BAR_COUNT < SHUFFLES_PER_BAR[name]


def test_bucketing_is_preserved_when_layout_metadata_omits_hash_function(
    spark, tmp_path
):
    table = ParquetTable(
        spark, str(tmp_path), BARS, layout=Layout(buckets=4, hashing="xxhash64")
    )
    layout_metadata = {"period": "year", "time_column": "date", "buckets": 4}
    (tmp_path / "_layout.json").write_text(json.dumps(layout_metadata))
    table.append(make_bars_df(spark, **{ticker: [1] for ticker in "ABCD"}))
    reopened = ParquetTable(spark, str(tmp_path), BARS)
    for ticker in "ABCD":
        assert column(reopened.read(tickers=[ticker]), "ticker") == [ticker]


def test_large_csv_batch_is_gzipped_and_round_trips(spark, large_market, tmp_path):
    features = build_features(
        get_current_bars(MarketData(spark, large_market).daily_bars)
    )
    staging = StagingArea(spark, str(tmp_path))
    path = staging.write(features, DAYS[-1])
    part_contents = (
        gzip.decompress(part.read_bytes()).decode()
        for part in Path(path).glob("part-*")
    )
    assert {text.partition("\n")[0] for text in part_contents} == {
        ",".join(FEATURES.names)
    }
    assert_same_rows(staging.read(path), features)


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_rows_per_task_are_bounded_for_large_feed(spark, large_market, name):
    with (
        session_setting(spark, "spark.candlemill.sourceBytesPerTask", "50000"),
        session_setting(spark, "spark.sql.shuffle.partitions", "1"),
        row_traffic(spark) as metrics,
    ):
        result = QUERIES[name](spark, large_market).toArrow()
    assert len(result) > 0
    if sql.has_statement(name):
        assert_same_rows(result, run_sql(sql.load_statement(name), large_market))
    assert metrics.most_in_a_task < BAR_COUNT / 4


def test_resuming_load_shuffles_only_existing_keys_near_batch_dates(
    spark, large_market, tmp_path
):
    bars = get_current_bars(MarketData(spark, large_market).daily_bars)
    table = ParquetTable(spark, str(tmp_path / "bars"), BARS)
    staging = StagingArea(spark, str(tmp_path / "staging"))
    table.append(bars.filter(bars.date != DAYS[-2]))
    path = staging.write(bars.filter(bars.date >= DAYS[-2]), DAYS[-1])
    with pytest.raises(ConnectionError), staging.loading(path):
        raise ConnectionError
    with row_traffic(spark) as metrics:
        assert resume_incomplete_batches(staging, table) == len(TICKERS)
    assert_same_rows(table.read(), bars)
    assert metrics.shuffled < BAR_COUNT / 10
