"""Builders for small test inputs. All tickers and prices are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.runtime import create_local_dataframe
from candlemill.schemas import BARS, DAILY_BARS, MARKET_CALENDAR, STRING, schema

START_DATE = date(2024, 1, 1)

_bar_ids = count(1)


def day(number: int) -> date:
    """Return the date of bar ``number`` (1-based) in a series."""
    return START_DATE + timedelta(days=number - 1)


def evening_timestamp(calendar_date: date) -> datetime:
    return datetime.combine(calendar_date, time(22))


def make_delivery(ticker: str, bar_date: date, close: float, /, **overrides) -> dict:
    """Build a complete delivery fetched on the evening of its date, then apply ``overrides``."""
    return {
        "bar_id": next(_bar_ids),
        "ticker": ticker,
        "date": bar_date,
        "open": float(close),
        "high": close + 1.0,
        "low": close - 1.0,
        "close": float(close),
        "volume": 1000,
        "fetched_at": evening_timestamp(bar_date),
        **overrides,
    }


def make_deliveries(
    ticker: str, closes: Iterable[float], first: int = 1, **overrides
) -> list[dict]:
    return [
        make_delivery(ticker, day(n), close, **overrides)
        for n, close in enumerate(closes, first)
    ]


def make_feed_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, DAILY_BARS)


def make_bars_df(spark: SparkSession, **closes_by_ticker: Iterable[float]) -> DataFrame:
    """Build a series of bars on consecutive days for each ``ticker=closes`` argument."""
    rows = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_deliveries(ticker, closes)
    ]
    return create_local_dataframe(spark, rows, BARS)


def make_tickers_df(spark: SparkSession, *tickers: str) -> DataFrame:
    return make_df(spark, schema(ticker=STRING), [(ticker,) for ticker in tickers])


def make_calendar_df(spark: SparkSession, num_days: int) -> DataFrame:
    """Build a market calendar of ``num_days`` days, starting on a Monday and closed on weekends."""
    return make_df(
        spark,
        MARKET_CALENDAR,
        [(day(n), day(n).weekday() < 5) for n in range(1, num_days + 1)],
    )


def make_df(
    spark: SparkSession, df_schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_dataframe(
        spark, [dict(zip(df_schema.names, row)) for row in rows], df_schema
    )


def closes_from_returns(returns: np.ndarray) -> np.ndarray:
    """Compound ``returns`` into closing prices, starting at 100."""
    return 100 * np.cumprod(np.concatenate([[1.0], 1 + returns]))


def random_walk(length: int, seed: int = 0) -> np.ndarray:
    return closes_from_returns(
        np.random.default_rng(seed).normal(0, 0.02, length - 1)
    ).round(2)


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("ticker", "date")
) -> list:
    return df.orderBy(*order_by).select(name).toArrow()[name].to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
