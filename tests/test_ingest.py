"""Ingestion tests. The malformed numbers, dates and files are synthetic."""

import math
from datetime import date, datetime

import pytest

from candlemill.functions.parsing import parse_date, parse_number, parse_whole_number
from candlemill.operators import bars
from candlemill.operators.adjustment import (
    adjust_by_actions,
    adjust_by_provider,
    adjust_feed_as_of,
)
from candlemill.operators.ingest import flatten_frames, parse_downloads, union_all_feeds
from candlemill.operators.revisions import build_bar_versions, get_bars_as_of
from candlemill.operators.skew import BROADCAST_BYTES_SETTING
from candlemill.runtime import create_local_dataframe, session_setting
from candlemill.schemas import (
    CORPORATE_ACTIONS,
    FEED_FILES,
    FEED_FRAMES,
    STRING,
    UNADJUSTED_BARS,
    schema,
)
from candlemill.sources.feeds import read_download_folder
from tests.builders import (
    column,
    day,
    make_deliveries,
    make_delivery,
    evening_timestamp,
    make_feed_df,
    make_df,
    make_tickers_df,
    collect_sorted_tuples,
)

NUMBER_PARSING_CASES = {
    "+5": 5,
    "5.": 5,
    ".5": 0.5,
    "5e-1": 0.5,
    " -7 ": -7,
} | dict.fromkeys(
    [
        "",
        ".",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "1,204.50",
        "12.5d",
        "0x1p3",
        "１２",
        "\t5",
        "5\n",
        None,
    ]
)
INTEGER_PARSING_CASES = {
    "100.0": 100,
    "1.25e6": 1_250_000,
    "1500e-2": 15,
    "0e999999999999": 0,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9.223372036854775808e18": -(2**63),
} | dict.fromkeys(
    ["310.5", "1e-400", "1.00000000000000000001", "9223372036854775808", "1e99", "x"]
)
DATE_PARSING_CASES = {
    "2024-02-29": date(2024, 2, 29),
    " 2025-03-09T23:30:00-08:00": date(2025, 3, 9),
} | dict.fromkeys(
    ["2025-02-30", "2025-3-9", "2025", "09/03/2025", "0000-01-01", "NaT", "", None]
)


@pytest.mark.parametrize(
    "parse, expected",
    [
        (parse_number, NUMBER_PARSING_CASES),
        (parse_whole_number, INTEGER_PARSING_CASES),
        (parse_date, DATE_PARSING_CASES),
    ],
)
def test_text_is_parsed_strictly(spark, parse, expected):
    input_df = make_df(spark, schema(text=STRING), [(text,) for text in expected])
    assert dict(input_df.select("text", parse("text")).collect()) == expected


def test_parse_downloads_handles_varied_layouts_and_skips_malformed_lines(spark):
    bodies = [
        "Date,Open,High,Low,Close,Volume\n2024-01-01,1,2,3,4,5\n2024-01-02,1,2,,4,5\n2024-01-0",
        "Price,CLOSE,High,Low, Open ,Volume\r\nTicker,X,X,X,X,X\r\nDate,,,,,\r\n"
        + "2024-01-01,4,2,3,1,5.0\r\n",
        "Date,Open,High,Low,Close\n2024-01-01,1,2,3,4,5",
        "rate limit exceeded",
        None,
    ]
    files = [
        (n, "in/007.NV.csv", evening_timestamp(day(1)), body)
        for n, body in enumerate(bodies)
    ]
    parsed = parse_downloads(make_df(spark, FEED_FILES, files)).drop("fetched_at")
    bar = ("007.NV", day(1), 1, 2, 3, 4, 5)
    assert collect_sorted_tuples(parsed) == [(0, 2, *bar), (1, 4, *bar)]


def test_download_folder_infers_fetch_date_from_subfolder_and_skips_corrupt_files(
    spark, tmp_path
):
    folder = tmp_path / "2024-03-01"
    folder.mkdir()
    (folder / "A B%.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-01,1,2,3,4,5"
    )
    (folder / "JUNK.csv").write_bytes(b"\xff\xfe,\x00\n\x80")
    (folder / "notes.txt").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-01,1,2,3,4,5"
    )
    parsed = parse_downloads(read_download_folder(spark, str(tmp_path)))
    assert collect_sorted_tuples(parsed, "ticker", "fetched_at") == [
        ("A B%", datetime(2024, 3, 1))
    ]


def test_deduplication_keeps_latest_complete_delivery(spark):
    later_timestamp = evening_timestamp(day(9))
    feed = make_feed_df(
        spark,
        [
            make_delivery("A", day(1), 2, fetched_at=later_timestamp),
            make_delivery("A", day(1), 3, fetched_at=later_timestamp),
            make_delivery("A", day(1), 1),
            make_delivery("A", day(1), 4, fetched_at=later_timestamp, open=math.nan),
            make_delivery("A", day(1), 5, date=None),
            make_delivery("A", day(2), 6),
            make_delivery("A", day(2), 0, fetched_at=later_timestamp),
        ],
    )
    assert column(bars.get_current_bars(feed), "close") == [3, 0]
    assert column(bars.get_priced_bars(feed), "close") == [3, 6]


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000", "100", "0"], ids=["all", "distinct", "none"]
)
def test_ticker_filter_matches_exactly_without_duplicates(spark, broadcast_bytes):
    feed = make_feed_df(
        spark, [make_delivery(ticker, day(1), 1) for ticker in ("A", "a", "A ", "B")]
    )
    with session_setting(spark, BROADCAST_BYTES_SETTING, broadcast_bytes):
        for tickers in (["A", "A", "Z"], make_tickers_df(spark, "A", "A", "Z")):
            assert column(bars.filter_by_tickers(feed, tickers), "ticker") == ["A"]
            assert column(
                bars.get_current_bars_for_tickers(feed.union(feed), tickers), "ticker"
            ) == ["A"]


def test_provider_adjustment_scales_prices_but_not_volume(spark):
    rows = [
        make_delivery("A", day(1), 10, adj_close=5.0),
        make_delivery("A", day(2), 0, adj_close=5.0),
        make_delivery("A", day(3), 10, adj_close=math.nan),
    ]
    adjusted = adjust_by_provider(create_local_dataframe(spark, rows, UNADJUSTED_BARS))
    assert collect_sorted_tuples(adjusted) == [("A", day(1), 5, 5.5, 4.5, 5, 1000, 0.5)]


def test_feed_is_adjusted_for_actions_between_fetch_and_as_of_date(spark):
    rows = [
        make_delivery("A", day(1), 100, adj_close=100.0),
        make_delivery(
            "A", day(2), 100, adj_close=50.0, fetched_at=evening_timestamp(day(3))
        ),
        make_delivery("A", day(3), 50, adj_close=50.0),
        make_delivery("A", day(5), 1, adj_close=1.0),
    ]
    split = (1, "A", day(3), "split", 2.0)
    dividend = (2, "A", day(4), "dividend", 12.5)
    actions = make_df(
        spark,
        CORPORATE_ACTIONS,
        [split, split, dividend, (3, "A", day(5), "split", 9.0)],
    )
    feed = adjust_feed_as_of(
        create_local_dataframe(spark, rows, UNADJUSTED_BARS), actions, as_of=day(4)
    )
    assert column(feed, "close") == [37.5, 37.5, 37.5]


def test_two_level_header_flattens_to_one_bar_per_ticker(spark):
    fields = {
        "Open": 1.0,
        "HIGH": 4.0,
        "low": 0.5,
        "Close": 2.0,
        "Volume": 70.0,
        "Other": 9.0,
    }
    cells = [(field, "A", value) for field, value in fields.items()]
    cells += [
        ("Close", "A", 3.0),
        ("Close", "B", math.nan),
        ("Open", "B", 8.0),
        ("Open", None, 1.0),
    ]
    flattened = flatten_frames(
        make_df(
            spark, FEED_FRAMES, [(1, evening_timestamp(day(1)), cells), (2, None, None)]
        )
    )
    assert collect_sorted_tuples(flattened) == [
        (1, "A", day(1), 1, 4, 0.5, 3, 70, True),
        (1, "B", day(1), 8, None, None, None, None, False),
    ]


def test_union_all_feeds_preserves_duplicates(spark):
    feed = make_feed_df(spark, make_deliveries("A", [1]) * 2)
    reordered_feed = feed.select(*reversed(feed.columns)).limit(1)
    union_df = union_all_feeds({"one": feed, "other": reordered_feed})
    assert collect_sorted_tuples(union_df) == [
        (name, "A", day(1), 1, 2, 0, 1, 1000) for name in ("one", "one", "other")
    ]


def test_corporate_actions_adjust_only_bars_before_ex_date(spark):
    split = (1, "A", day(3), "split", 2.0)
    dividend = (2, "A", day(2), "dividend", 10.0)
    dividend_without_prior_close = (3, "A", day(1), "dividend", 1.0)
    actions = make_df(
        spark, CORPORATE_ACTIONS, [split, split, dividend, dividend_without_prior_close]
    )
    adjusted = adjust_by_actions(
        make_feed_df(spark, make_deliveries("A", [100, 90, 45])), actions
    )
    assert column(adjusted, "adjusted_close") == [45, 45, 45]


def test_bar_versions_support_point_in_time_queries(spark):
    closes = {
        evening_timestamp(day(n)): close for n, close in enumerate([10, 10, 11, 10], 1)
    }
    rows = [
        make_delivery("A", day(1), close, fetched_at=fetched_at)
        for fetched_at, close in closes.items()
    ]
    versions = build_bar_versions(make_feed_df(spark, rows))
    assert column(versions, "close", ["version"]) == [10, 11, 10]
    as_of_closes = [
        column(get_bars_as_of(versions, evening_timestamp(day(n))), "close")
        for n in (0, 2, 3, 9)
    ]
    assert as_of_closes == [[], [10], [11], [10]]
