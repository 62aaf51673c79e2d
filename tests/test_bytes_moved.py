"""Tests that shuffle and storage size optimizations for large feeds are effective and lossless."""

import gzip
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.jobs.daily import stage_new_rows
from candlemill.operators.bars import get_current_bars, latest_by_ticker
from candlemill.operators.features import build_features
from candlemill.operators.shuffles import LARGE_BYTES_SETTING, by_ticker
from candlemill.runtime import session_setting
from candlemill.schemas import FEATURE_PARQUET_OPTIONS, FEATURES, PRICES
from candlemill.sources.feeds import MarketData
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable
from tests.awkward_market import write_market_data
from tests.builders import day, make_delivery, random_walk
from tests.compare import assert_same_rows
from tests.traffic import row_traffic

TICKERS = [f"T{number}" for number in range(40)]
BARS_EACH = 300
MARK, RUN_DAY = day(BARS_EACH - 3), day(BARS_EACH)


@pytest.fixture(autouse=True)
def all_tables_are_large(spark):
    with session_setting(spark, LARGE_BYTES_SETTING, "0"):
        yield


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_and_read_feed(rows: list[dict]) -> DataFrame:
        feed_dir = write_market_data(
            tmp_path_factory.mktemp("feed"), {"daily_bars": rows}
        )
        return MarketData(spark, feed_dir).daily_bars

    return write_and_read_feed


def generate_market_rows(
    decimals: int = 2, spread: float = 2.0, tickers=TICKERS
) -> list[dict]:
    """Generate synthetic feed rows with open, high and low within ``spread`` of the close."""
    rng, rows = np.random.default_rng(0), []
    for seed, ticker in enumerate(tickers):
        closes = random_walk(BARS_EACH, seed)
        other_prices = closes[:, None] + spread * np.sort(
            rng.uniform(-1, 1, (BARS_EACH, 3))
        )
        for i, (low, open_price, high) in enumerate(
            other_prices.round(decimals).tolist()
        ):
            values = {
                "open": open_price,
                "high": high,
                "low": low,
                "volume": rng.integers(10**4),
            }
            rows.append(make_delivery(ticker, day(i + 1), closes[i], **values))
    return rows


def test_incremental_run_shuffles_only_close_price_for_lookback_rows(stored, tmp_path):
    shuffle_sizes = []
    for spread in (0.0, 2.0):
        feed = stored(generate_market_rows(decimals=12, spread=spread))
        with row_traffic(feed.sparkSession) as metrics:
            staging = StagingArea(feed.sparkSession, str(tmp_path))
            stage_new_rows(feed, TICKERS, staging, RUN_DAY, MARK)
        shuffle_sizes.append(metrics.bytes_shuffled)
    assert shuffle_sizes[1] < 1.1 * shuffle_sizes[0]


@pytest.mark.parametrize("optional", [[], ["atr_14"]])
def test_incremental_run_matches_full_build(spark, stored, tmp_path, optional):
    incomplete_rows = [
        make_delivery("T0", MARK, 5, open=None),
        make_delivery("T1", MARK, 5, high=math.inf),
    ]
    feed = stored(
        [*generate_market_rows(), *incomplete_rows, make_delivery("T2", MARK, 5)]
    )
    staging = StagingArea(spark, str(tmp_path))
    columns = [*FEATURES.names, *optional]
    path = stage_new_rows(feed, TICKERS, staging, RUN_DAY, MARK, columns=columns)
    expected = build_features(get_current_bars(feed), columns).filter(
        col("date") > MARK
    )
    assert_same_rows(staging.read(path), expected)


def bytes_shuffled(df: DataFrame) -> int:
    with row_traffic(df.sparkSession) as metrics:
        df.write.save(format="noop", mode="append")
    return metrics.bytes_shuffled


def collect_as_strings(df: DataFrame) -> list:
    return (
        df.orderBy("bar_id")
        .select([df[c].cast("string") for c in df.columns])
        .collect()
    )


def test_cent_prices_shuffle_fewer_bytes_than_doubles(stored):
    feed = stored(generate_market_rows()).drop("fetched_at")
    baseline_bytes = bytes_shuffled(by_ticker(feed))
    assert bytes_shuffled(get_current_bars(feed, ["bar_id"])) < 0.8 * baseline_bytes


def test_shuffle_preserves_prices_exactly(stored):
    special_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -3.25,
        5e-324,
        1e308,
        0.1 + 0.2,
        0.0477,
    ]
    boundary_values = [
        0.01,
        59.04,
        59.05,
        140.95,
        140.96,
        167_772.15,
        167_772.16,
        math.nextafter(100, 101),
    ]
    column_groups = [PRICES, *([name] for name in PRICES)]
    overrides = [
        dict.fromkeys(names, price)
        for price in special_values + boundary_values
        for names in column_groups
    ]
    rows = [
        make_delivery("ODD", day(day_number), 100, **override)
        for day_number, override in enumerate(overrides)
    ]
    feed = stored(rows + generate_market_rows(tickers=["A"]))
    assert collect_as_strings(latest_by_ticker(feed)) == collect_as_strings(feed)


def test_regular_fetch_timestamps_add_little_shuffle_overhead(stored):
    feed = stored(generate_market_rows())
    bytes_without_timestamps = bytes_shuffled(get_current_bars(feed, ["bar_id"]))
    assert bytes_shuffled(get_current_bars(feed)) < 1.1 * bytes_without_timestamps


def test_shuffle_preserves_fetch_timestamps(spark, stored):
    bar_dates = [
        None,
        date.min,
        date(1900, 1, 1),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date.max,
    ]
    timestamps = [None, datetime.min, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max]
    rows = [
        make_delivery(str(ts), MARK, 1, date=bar_date, fetched_at=ts)
        for bar_date in bar_dates
        for ts in timestamps
    ]
    feed = stored(rows)
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert collect_as_strings(latest_by_ticker(feed)) == collect_as_strings(feed)


def test_staged_batch_is_smaller_than_with_default_gzip(spark, stored, tmp_path):
    features = build_features(get_current_bars(stored(generate_market_rows())))
    path = StagingArea(spark, str(tmp_path)).write(features, RUN_DAY)
    parts = [part.read_bytes() for part in Path(path).glob("part-*")]
    baseline_parts = [gzip.compress(gzip.decompress(part)) for part in parts]
    assert sum(map(len, parts)) < sum(map(len, baseline_parts))


def test_feature_table_is_smaller_than_with_default_parquet_options(
    spark, stored, tmp_path
):
    feed = stored(generate_market_rows(tickers=[f"T{number}" for number in range(300)]))
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.overwrite(build_features(get_current_bars(feed)).coalesce(1))
    default_options = {
        "parquet.compression.codec.zstd.level": "3",
        "parquet.page.row.count.limit": "20000",
    }
    writer = (
        table.read()
        .coalesce(1)
        .write.options(**FEATURE_PARQUET_OPTIONS | default_options)
    )
    writer.parquet(str(tmp_path / "usual"))
    tuned_size, default_size = (
        sum(part.stat().st_size for part in (tmp_path / name).rglob("part-*"))
        for name in ("table", "usual")
    )
    assert tuned_size < 0.98 * default_size
