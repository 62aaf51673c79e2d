"""A small market dataset covering every edge case the input tables allow.

All data here, including the deliberately malformed text, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill import schemas
from candlemill.plans.setting import MARKET_TICKER
from tests.builders import make_delivery, evening_timestamp

EDGE_CASE_TICKERS = [
    "",
    "A",
    "A ",
    " A",
    "a",
    "007",
    'Q"x,\\y',
    "two\r\nlines",
    "#1",
    "ｚ",
    "😀",
    "null",
]
TICKERS = [
    MARKET_TICKER,
    *EDGE_CASE_TICKERS,
    "FLAT",
    "STEADY",
    "HALTED",
    "ONCE",
    "SPARSE",
    "UNLISTED",
]
NUMBER_TEXTS = [
    *(
        "+5",
        "5.",
        ".5",
        "5e-1",
        " 7 ",
        "1.25e6",
        "100.0",
        "9223372036854775807",
        "-3",
        "-0.0",
    ),
    *(
        "",
        "NaN",
        "inf",
        "1e999",
        "1,204.50",
        "12.5d",
        "0x10",
        "１２",
        "1_0",
        ".",
        "e5",
        "5\n",
        None,
    ),
]
DATE_TEXTS = ["2025-02-30", "2025-1-5", "03/04/2025", "", "NaT", "0000-01-01", None]

CALENDAR = [date(2024, 6, 3) + timedelta(days=n) for n in range(570)]
SESSIONS = [
    day for day in CALENDAR if day.weekday() < 5 and (day.month, day.day) != (7, 4)
]
NON_TRADING_DAYS = [
    date(2021, 5, 3),
    date(2024, 5, 20),
    date(2025, 3, 8),
    date(2026, 1, 9),
]
BAR_DAYS = sorted(SESSIONS + NON_TRADING_DAYS)

SCHEMAS = {
    "daily_bars": schemas.DAILY_BARS,
    "unadjusted_bars": schemas.UNADJUSTED_BARS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "feed_files": schemas.FEED_FILES,
    "feed_frames": schemas.FEED_FRAMES,
    "staged_bars": schemas.STAGED_BARS,
    "trade_ticks": schemas.TRADE_TICKS,
    "listings": schemas.LISTINGS,
    "watchlists": schemas.WATCHLISTS,
    "market_calendar": schemas.MARKET_CALENDAR,
}


def write_market_data(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet; omitted tables are empty. Rows are dicts or tuples."""
    for name, table_schema in SCHEMAS.items():
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(table_schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(table_schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    bars = _make_daily_bars(rng)
    return {
        "daily_bars": bars,
        "unadjusted_bars": [
            _with_adjusted_close(row, rng) for row in rng.sample(bars, 1500)
        ],
        "corporate_actions": _make_corporate_actions(rng),
        "feed_files": _make_feed_files(rng),
        "feed_frames": _make_feed_frames(rng),
        "staged_bars": _make_staged_bars(rng),
        "trade_ticks": _make_trade_ticks(rng),
        "listings": _make_listings(rng),
        "watchlists": _make_watchlists(rng),
        "market_calendar": [
            (day, day in SESSIONS) for day in CALENDAR if day != date(2025, 2, 4)
        ],
    }


def _make_closes(
    ticker: str, market_returns: list[float], rng: random.Random
) -> dict[date, float]:
    if ticker == "FLAT":
        return dict.fromkeys(BAR_DAYS, 12.34)
    if ticker == "STEADY":
        return {day: 10 * 1.001**n for n, day in enumerate(BAR_DAYS)}
    if ticker == "ONCE":
        return {date(2025, 10, 1): 5.0}
    close = 50.0
    volatility = rng.uniform(0.005, 0.025)
    closes = {}
    for day, market_return in zip(BAR_DAYS, market_returns):
        if ticker != "HALTED" or day < date(2025, 1, 1):
            close *= 1 + market_return + rng.gauss(0, volatility)
        if rng.random() > (0.7 if ticker == "SPARSE" else 0.02):
            closes[day] = round(close, 2)
    return closes


def _make_daily_bars(rng: random.Random) -> list[dict]:
    market_returns, rows = [rng.gauss(0, 0.015) for _ in BAR_DAYS], []
    for ticker in TICKERS:
        for day, close in _make_closes(ticker, market_returns, rng).items():
            volume = rng.choice([-1, 0, 2**40, *range(1000, 3000, 50)])
            fetched_at = evening_timestamp(
                day + timedelta(days=rng.choice([0] * 20 + [-2, 1, 3, 90]))
            )
            rows.append(
                make_delivery(ticker, day, close, volume=volume, fetched_at=fetched_at)
            )

    def make_redelivery(row: dict, **overrides) -> dict:
        refetched_at = row["fetched_at"] + timedelta(days=rng.choice([0, 0, 1, 200]))
        fields = {"volume": row["volume"], "fetched_at": refetched_at, **overrides}
        return make_delivery(row["ticker"], row["date"], row["close"], **fields)

    edge_case_rows = [row for row in rows if row["ticker"] in EDGE_CASE_TICKERS]
    faults = [
        {},
        {"date": None},
        {"volume": None},
        {"open": math.nan},
        {"high": math.inf},
    ]
    faults += [{"close": None}, {"close": -math.inf}, {"high": 0.5}, {"volume": 7}]
    rows += [
        make_redelivery(row, **rng.choice(faults))
        for row in rng.sample(edge_case_rows, 600)
    ]
    for row in rng.sample(edge_case_rows, 30):
        rows.append(make_redelivery(row, close=row["close"] * rng.choice([10, 0.1])))
    out_of_range_rows = [
        row
        for row in edge_case_rows
        if not date(2023, 1, 1) < row["date"] < date(2025, 12, 1)
    ]
    for row in rng.sample(out_of_range_rows, 6):
        rows.append(make_redelivery(row, close=rng.choice([0.0, -0.0, -4.0])))
    rows += [
        make_redelivery(rows[300], volume=rng.choice([1, 1, 2]))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _with_adjusted_close(row: dict, rng: random.Random) -> dict:
    """Add ``adj_close``. Zeros occur only in the final weeks, so one run loads and one does not."""
    min_price = 0.0 if row["fetched_at"].date() >= date(2025, 11, 1) else 0.01
    return {
        **row,
        "adj_close": rng.choice([row["close"], 40.0, min_price, None, math.nan]),
    }


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    ex_dates = [None, *CALENDAR[::9]]
    action_types = ["split", "dividend", "Split", "merger"]
    amounts = [2.0, 0.5, 0.0, -1.0, 99.0, math.nan, None]
    actions = [
        (n, *map(rng.choice, (TICKERS, ex_dates, action_types, amounts)))
        for n in range(150)
    ]
    hot_key_actions = [
        (200 + n, "A", date(2025, 5, 5), "dividend", 0.01) for n in range(80)
    ]
    return actions + actions[:30] + hot_key_actions


def _make_feed_files(rng: random.Random) -> list[tuple]:
    headers = [
        "Date,Open,High,Low,Close,Volume",
        "\ufeffdate, CLOSE ,low,high,open,volume,close",
        "Price,Close,High,Low,Open,Volume\nTicker,X,X,X,X,X\nDate,,,,,",
        "Open,Open,High,Low,Close,Volume",
        "Date,Open,High,Low,Close",
    ]

    def make_csv_line(day: date) -> str:
        fields = [f"{rng.uniform(20, 30):.2f}" for _ in range(4)] + ["1200.0", "1"]
        if rng.random() < 0.2:
            fields[rng.randrange(5)] = rng.choice(
                [t for t in NUMBER_TEXTS if t and "-" not in t]
            )
        return ",".join(
            [rng.choice([f"{day}", f" {day} 00:00:00-04:00", f"{day:%x}"]), *fields]
        )

    bodies = [None, "", "Too many requests"]
    for _ in range(40):
        lines = [
            rng.choice(headers),
            *map(make_csv_line, rng.choices(SESSIONS[:90], k=30)),
            "",
            "2024-0",
        ]
        bodies.append(rng.choice(["\n", "\r\n"]).join(lines))
    paths = [
        "landing/2025-01-02/007.csv",
        "B.NV.csv",
        "x/C.csv.csv",
        "x/D.CSV",
        "x/.csv",
    ]
    return [
        (n, rng.choice(paths), evening_timestamp(rng.choice(SESSIONS[300::30])), body)
        for n, body in enumerate(bodies)
    ]


def _make_feed_frames(rng: random.Random) -> list[tuple]:
    fields = ["Open", "high", "LOW", "Close", "Volume", " Close", "Adj Close", None]
    amounts = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, -7.0, 0.5, 2.0**63, -(2.0**63)]
    amounts += [math.inf, math.nan, None]
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 23, 59), None]

    def make_cells() -> list[tuple]:
        return [
            tuple(map(rng.choice, (fields, ["A", "a", None], amounts)))
            for _ in range(70)
        ]

    return [
        (n, rng.choice(timestamps), cells) for n, cells in enumerate([None, [], [None]])
    ] + [(n, rng.choice(timestamps), make_cells()) for n in range(3, 60)]


def _make_staged_bars(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(-3, 40):
        for day in rng.choices(SESSIONS[:6], k=4):
            date_text = rng.choice(DATE_TEXTS + [f"{day}", f" {day}T09:30:00Z"] * 30)
            ticker = rng.choice(["A", "A ", "", None])
            rows.append((batch_id, ticker, date_text, *rng.choices(NUMBER_TEXTS, k=5)))
    rows += [(50, "A", f"{day}", "1", "2", "3", "4", "5") for day in SESSIONS[:100]]
    return [(n, *row) for n, row in enumerate(rows)]


def _make_trade_ticks(rng: random.Random) -> list[tuple]:
    market_open = datetime(2025, 12, 15, 14, 30)
    timestamps = [market_open] * 200 + [
        market_open + timedelta(seconds=n * 750) for n in range(200)
    ]
    timestamps += [
        datetime(2025, 3, 9, 2, 34),
        datetime(2020, 1, 1),
        datetime(2025, 12, 13, 23, 59),
    ]
    ticks = []
    for tick_id in range(4000):
        ticker = MARKET_TICKER if tick_id % 8 else rng.choice([*TICKERS, "NO_BARS"])
        price = rng.choice(
            [round(rng.uniform(20, 90), 2)] * 40 + [0.0, math.inf, math.nan, None]
        )
        shares = rng.choice([100, 7] * 20 + [0, None])
        ticks.append((tick_id, ticker, rng.choice(timestamps), price, shares))
    return ticks + ticks[::10] + [ticks[1]] * 500


def _make_listings(rng: random.Random) -> list[dict]:
    return [
        {
            "ticker": ticker,
            "venue": rng.choice(["North", "All", None]),
            "sector": rng.choice(["Energy", "energy", "Unknown", "All", None]),
            "peer_group_id": rng.choice([1, 1, 1, 1, 2, None]),
            "delisted_on": rng.choice([None, date(2025, 6, 1), date(2030, 1, 1)]),
        }
        for ticker in [*TICKERS[:-1], "NO_BARS"]
    ]


def _make_watchlists(rng: random.Random) -> list[tuple]:
    symbols = [*TICKERS, " flat ", "\tA", "ß", "  ", "unknown", None] + [
        " zzindex"
    ] * 12
    watchlist_ids = [1] * 20 + [*range(60)]
    holdings = [None, 0, -5, 100]
    return [
        tuple(map(rng.choice, (watchlist_ids, symbols, holdings))) for _ in range(250)
    ]
