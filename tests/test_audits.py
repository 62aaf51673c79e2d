"""Tests for the audits against hand-calculated results. The malformed files are synthetic."""

from datetime import date

from candlemill.analytics import feed_audits, load_audits, reconciliation, series_audits
from candlemill.runtime import create_local_dataframe
from candlemill.schemas import FEED_FILES, LISTINGS, TRADE_TICKS
from tests.builders import (
    make_bars_df,
    make_calendar_df,
    day,
    make_deliveries,
    make_delivery,
    evening_timestamp,
    make_feed_df,
    make_df,
    make_tickers_df,
    collect_sorted_tuples,
)

HEADER = "Date,Open,High,Low,Close,Volume\n"
LINE = "2024-01-02,1,2,1,2,30\n"


def test_download_report_counts_all_skipped_lines(spark):
    expected_by_body = {
        HEADER + LINE + "\n \r\n": (1, 1, "complete"),
        "Price,Close,High,Low,Open,Volume\nTicker,A,A,A,A,A\nDate,,,,,\n"
        + LINE: (1, 1, "complete"),
        HEADER + LINE + ",1,2,1,2,30": (2, 1, "lines_skipped"),
        HEADER + "null,1,2,1,2,30\ninf,1,2,1,2,30\n" + LINE: (3, 1, "lines_skipped"),
        HEADER + '"2024-01-02",1,2,1,2,30': (1, 0, "no_bars"),
        HEADER: (0, 0, "no_bars"),
        "Date,Close\n2024-01-02,2": (1, 0, "bad_header"),
        " \n": (0, 0, "empty"),
        None: (0, 0, "empty"),
    }
    files = [
        (n, "in/A.csv", evening_timestamp(day(2)), body)
        for n, body in enumerate(expected_by_body)
    ]
    result = feed_audits.build_download_report(make_df(spark, FEED_FILES, files))
    assert [row[3:] for row in collect_sorted_tuples(result)] == list(
        expected_by_body.values()
    )


def test_report_counts_failures_per_expectation(spark):
    overrides = [
        {},
        {"date": day(1)},
        {"date": None},
        {"low": None},
        {"close": 0.0},
        {"high": 1.0},
    ]
    rows = [
        make_delivery("A", day(n), 5, bar_id=n, **override)
        for n, override in enumerate(overrides, 1)
    ]
    report = feed_audits.build_expectation_report(make_feed_df(spark, rows))
    assert [row[1:] for row in collect_sorted_tuples(report)] == [
        ("close_positive", 6, 1, 5, False),
        ("date_present", 6, 1, 3, False),
        ("high_not_below_low", 6, 1, 6, False),
        ("key_unique", 6, 1, 2, False),
        ("values_present", 6, 1, 4, False),
        ("volume_not_negative", 6, 0, None, True),
    ]


def test_distinguishes_exact_duplicates_from_conflicts(spark):
    feed = make_feed_df(
        spark, make_deliveries("A", [1, 2, 3]) + make_deliveries("A", [1, 9]) * 2
    )
    result = collect_sorted_tuples(
        feed_audits.find_duplicate_keys(feed),
        "date",
        "deliveries",
        "variants",
        "conflicting",
    )
    assert result == [(day(1), 3, 1, False), (day(2), 3, 2, True)]


def test_new_row_counts_are_deduplicated_and_include_tickers_without_new_rows(spark):
    rows = (
        make_deliveries("A", [1] * 4) * 2
        + make_deliveries("OLD", [1] * 2)
        + make_deliveries("OTHER", [1] * 9)
    )
    result = load_audits.count_new_rows(
        make_feed_df(spark, rows), make_tickers_df(spark, "A", "OLD"), day(2)
    )
    assert collect_sorted_tuples(result) == [
        ("A", 2, day(3), day(4), False, 2),
        ("OLD", 0, None, None, True, 2),
    ]


def test_freshness_lag_is_measured_in_trading_sessions(spark):
    feed = make_feed_df(
        spark,
        make_deliveries("A", [1], 8)
        + make_deliveries("B", [1], 4)
        + make_deliveries("C", [1]),
    )
    listings = [
        {"ticker": "B"},
        {"ticker": "C", "delisted_on": day(1)},
        {"ticker": "D"},
    ]
    result = load_audits.check_freshness(
        feed,
        create_local_dataframe(spark, listings, LISTINGS),
        make_calendar_df(spark, 9),
    )
    assert collect_sorted_tuples(
        result, "ticker", "in_universe", "sessions_behind", "status"
    ) == [
        ("A", False, 0, "current"),
        ("B", True, 2, "lagging"),
        ("C", True, 5, "delisted"),
        ("D", True, None, "no_data"),
    ]


def test_bar_dated_at_or_before_watermark_is_late(spark):
    rows = make_deliveries("A", [1, 1]) + make_deliveries(
        "B", [1, 1], first=2, fetched_at=evening_timestamp(day(5))
    )
    result = load_audits.find_late_arriving_bars(make_feed_df(spark, rows))
    assert collect_sorted_tuples(result) == [
        ("B", day(2), evening_timestamp(day(5)), day(2), 3)
    ]


def test_short_lookback_misses_long_moving_average_and_crossover(spark):
    bars = make_bars_df(spark, A=[10] * 200 + [11], B=[10] * 190 + [20] * 11)
    result = load_audits.measure_lookback_drift(bars, mark=day(200), lookback_days=4)
    assert collect_sorted_tuples(result) == [("A", 1, 5, 1, 0, 1), ("B", 1, 5, 1, 1, 0)]


def test_correction_restates_golden_cross_as_death_cross(spark):
    correction = make_deliveries(
        "A", [9], first=201, fetched_at=evening_timestamp(day(300))
    )
    feed = make_feed_df(spark, make_deliveries("A", [10] * 200 + [11]) + correction)
    assert collect_sorted_tuples(load_audits.find_restated_signals(feed, day(201))) == [
        ("A", day(201), "death", "missed"),
        ("A", day(201), "golden", "withdrawn"),
    ]


def test_session_gap_spans_weekend(spark):
    bars = make_feed_df(
        spark, [make_delivery("A", day(n), 1) for n in (1, 3, 4, 10, 11, 12, 15)]
    )
    assert collect_sorted_tuples(
        series_audits.find_session_gaps(bars, make_calendar_df(spark, 20))
    ) == [
        ("A", day(2), day(2), 1),
        ("A", date(2024, 1, 5), date(2024, 1, 9), 3),
    ]


def test_stale_price_run_requires_five_equal_closes(spark):
    bars = make_bars_df(spark, A=[1] * 4 + [2] * 5 + [1])
    assert collect_sorted_tuples(series_audits.find_stale_price_runs(bars)) == [
        ("A", day(5), day(9), 5, 2, 5000)
    ]


def test_price_spike_differs_from_median_by_more_than_factor_of_two(spark):
    bars = make_bars_df(spark, A=[10, 10, 100, 10, 20, 10, 4])
    assert collect_sorted_tuples(series_audits.find_price_spikes(bars)) == [
        ("A", day(3), 100, 10, 10),
        ("A", day(7), 4, 10, 0.4),
    ]


def test_reconciles_trades_against_daily_bars(spark):
    prices = [(1, 10.9), (1, 10.05), (2, 11.5), (3, 10.5), (4, 10.0)]
    ticks = [
        (n, "A", evening_timestamp(day(day_number)), price, 1)
        for n, (day_number, price) in enumerate(prices)
    ]
    bars = make_bars_df(spark, A=[10] * 3)
    result = reconciliation.reconcile_trades(
        make_df(spark, TRADE_TICKS, ticks + ticks[:1]), bars
    )
    assert [row[2:] for row in collect_sorted_tuples(result)] == [
        (2, 10.05, 10, 0, "agrees"),
        (1, 11.5, 10, 1, "outside_range"),
        (1, 10.5, 10, 0, "close_differs"),
        (1, 10.0, None, None, "no_bar"),
    ]


def test_unadjusted_feed_differs_before_split(spark):
    other_feeds = {"files": make_bars_df(spark, A=[200, 200, 101, 100])}
    result = reconciliation.reconcile_feeds(
        make_bars_df(spark, A=[100] * 3), other_feeds
    )
    assert collect_sorted_tuples(result) == [("A", "files", 4, 1, 2, day(1), day(2))]
