"""Watchlist reports. Popular tickers can be on most lists, so ticker joins are salted for skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    flatten,
    get,
    isnotnull,
    lead,
    lit,
    max_by,
    nvl2,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from candlemill.functions.parsing import ascii_upper
from candlemill.functions.windows import DAILY_SERIES
from candlemill.operators.bars import filter_by_tickers
from candlemill.operators.sessions import get_trading_days, with_session
from candlemill.operators.signals import SIGNAL_FLAGS, explode_signal_events
from candlemill.operators.skew import find_hot_keys, salted_join

_TYPICAL_SIGNALS_PER_TICKER = 50


def normalize_entries(watchlists: DataFrame) -> DataFrame:
    """Add ``ticker`` as the trimmed, uppercased symbol and drop null or blank entries."""
    return watchlists.withColumn("ticker", ascii_upper(trim("symbol"))).filter(
        "ticker != ''"
    )


def get_watchlist_ticker_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``(list_id, ticker)`` pairs."""
    return normalize_entries(watchlists).select("list_id", "ticker").distinct()


def get_watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return each watched ticker with ``list_count``, the number of lists that contain it."""
    return (
        get_watchlist_ticker_pairs(watchlists)
        .groupBy("ticker")
        .agg(count("*").alias("list_count"))
    )


def screen_watchlists(watchlists: DataFrame, features: DataFrame) -> DataFrame:
    """Return the latest indicators and the last date of each signal per watchlist and ticker.

    Tickers with no bars are kept, with null values.
    """
    latest = (
        max_by(name, "date").alias(name) for name in ("close", "sma_200", "rsi", "macd")
    )
    signal_dates = (
        F.max(when(col(flag), col("date"))).alias(f"last_{signal}")
        for signal, flag in SIGNAL_FLAGS.items()
    )
    summary = features.groupBy("ticker").agg(
        F.max("date").alias("date"), *latest, *signal_dates
    )
    hot_keys = find_hot_keys(normalize_entries(watchlists), ["ticker"])
    screened = salted_join(
        get_watchlist_ticker_pairs(watchlists),
        summary,
        ["ticker"],
        hot_keys,
        "list_id",
        "left",
    )
    return screened.select("list_id", *summary.columns)


def build_signal_alerts(watchlists: DataFrame, flags: DataFrame) -> DataFrame:
    """Build one alert for each signal in ``flags`` and each watchlist containing its ticker."""
    events = explode_signal_events(flags).select("ticker", "date", "signal", "close")
    hot_keys = find_hot_keys(
        normalize_entries(watchlists), ["ticker"], fan_out=_TYPICAL_SIGNALS_PER_TICKER
    )
    alerts = salted_join(
        get_watchlist_ticker_pairs(watchlists), events, ["ticker"], hot_keys, "list_id"
    )
    return alerts.select("list_id", *events.columns)


def compute_holdings_value(
    watchlists: DataFrame, bars: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each watchlist's market value per session, using the latest close as of that session.

    ``priced`` and ``unpriced`` count the holdings with and without such a close. Each ticker's
    prices are joined as a single array and expanded into rows only after repartitioning by
    ``list_id``, which avoids shuffling one row per holding and session.
    """
    session_count = get_trading_days(calendar).count()
    holdings = normalize_entries(watchlists).filter(isnotnull("shares"))
    positions = holdings.groupBy("list_id", "ticker").agg(
        count("*").alias("entries"), F.sum(col("shares").cast("double")).alias("shares")
    )
    held_bars = filter_by_tickers(bars, holdings.select("ticker").distinct())
    prices = _forward_fill_session_prices(held_bars, calendar, session_count)
    hot_keys = find_hot_keys(holdings, ["ticker"], fan_out=max(1, session_count // 10))

    trading_days = (
        get_trading_days(calendar).agg(sort_array(collect_list("date"))).scalar()
    )
    price = get("prices", col("session") - col("first_session"))
    return (
        salted_join(positions, prices, ["ticker"], hot_keys, "list_id", "left")
        .hint("rebalance", "list_id")
        .withColumn("session", explode(sequence(lit(0), lit(session_count))))
        .filter(col("session") < session_count)
        .groupBy("list_id", "session")
        .agg(
            F.sum(nvl2(price, col("entries"), lit(0))).alias("priced"),
            F.sum(nvl2(price, lit(0), col("entries"))).alias("unpriced"),
            zeroifnull(F.sum(col("shares") * price)).alias("market_value"),
        )
        .withColumn("date", get(trading_days, "session"))
        .select("list_id", "date", "priced", "unpriced", "market_value")
    )


def _forward_fill_session_prices(
    bars: DataFrame, calendar: DataFrame, session_count: int
) -> DataFrame:
    """Return each ticker's forward-filled session ``prices`` from ``first_session`` (0-based)."""
    start = col("first_session")
    fill_count = lead(start, default=session_count).over(DAILY_SERIES.window()) - start
    segment = struct(start, array_repeat("close", fill_count).alias("prices"))
    return (
        with_session(bars, "eve", date_sub("date", 1), calendar)
        .withColumn("first_session", col("eve.number").cast("int"))
        .withColumn("stretch", segment)
        .groupBy("ticker")
        .agg(
            F.min(start).alias("first_session"),
            flatten(sort_array(collect_list("stretch"))["prices"]).alias("prices"),
        )
    )
