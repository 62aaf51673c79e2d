"""Deduplication of raw deliveries into one current bar per ticker and date."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    octet_length,
    row_number,
)

from candlemill.functions.compare import all_of, null_to_false, is_finite
from candlemill.operators.packing import shuffle_packed
from candlemill.operators.shuffles import by_ticker, is_large
from candlemill.operators.skew import fits_broadcast, find_hot_keys, split_by_hot_keys
from candlemill.schemas import BAR_KEY, BARS, DELIVERY_ORDER, PRICES

Tickers = DataFrame | Sequence[str]


def has_all_values() -> Column:
    """Check that all four prices are finite and the volume is not null."""
    return null_to_false(all_of(map(is_finite, PRICES))) & isnotnull("volume")


def arrived_by(as_of: date) -> Column:
    """Check that the delivery was fetched by the end of the ``as_of`` date."""
    return col("fetched_at") < lit(as_of + timedelta(days=1)).cast("timestamp_ntz")


def filter_complete_rows(feed: DataFrame) -> DataFrame:
    """Keep the rows that have a date, finite prices and a volume."""
    return feed.filter(isnotnull("date") & has_all_values())


def get_distinct_tickers(feed: DataFrame) -> DataFrame:
    """Return the distinct tickers that have at least one complete row."""
    return filter_complete_rows(feed).select("ticker").distinct()


def keep_first_per_key(
    df: DataFrame, order: Iterable[Column | str], keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts first by ``order``.

    Spark runs the rank filter as a window group limit on both sides of the shuffle, so each task
    shuffles one row per key regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_rows(
    deliveries: DataFrame, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest delivery for each ticker and date, according to ``order``."""
    return keep_first_per_key(deliveries, map(desc, order))


def latest_by_ticker(
    deliveries: DataFrame, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Apply :func:`latest_rows` to stored deliveries, optimized for per-ticker work downstream.

    A large feed is shuffled only once, by ticker. Hot tickers, which have too many deliveries for
    one task, are deduplicated in a separate shuffle first.
    """
    if not is_large(deliveries):
        return latest_rows(deliveries, order)
    if (hot_keys := find_hot_keys(deliveries, ["ticker"])) is not None:
        regular_rows, hot_rows = split_by_hot_keys(deliveries, ["ticker"], hot_keys)
        deliveries = regular_rows.unionByName(latest_rows(hot_rows, order)).select(
            *deliveries.columns
        )
    return latest_rows(shuffle_packed(deliveries, by_ticker), order)


def get_current_bars(
    feed: DataFrame, order: Sequence[str] = DELIVERY_ORDER, read_once: bool = False
) -> DataFrame:
    """Return the latest complete delivery of each bar, ignoring incomplete redeliveries.

    Set ``read_once`` if the feed costs more to recompute than to shuffle, such as parsed text.
    """
    deduplicate = latest_rows if read_once else latest_by_ticker
    return deduplicate(filter_complete_rows(feed), order).select(*BARS.names)


def get_priced_bars(feed: DataFrame) -> DataFrame:
    """Apply :func:`get_current_bars` to only the deliveries with a positive close."""
    return get_current_bars(feed.filter(col("close") > 0))


def get_current_bars_for_tickers(feed: DataFrame, tickers: Tickers) -> DataFrame:
    """Return the current bars for ``tickers``, a list or a DataFrame with a ``ticker`` column.

    A small ticker set filters the feed before any shuffle. One too large to broadcast is joined
    after deduplication has removed the skew, reusing the shuffle that window functions need anyway.
    """
    filtered = _try_filter_without_shuffle(feed, tickers)
    if filtered is None:
        return _join_tickers(get_current_bars(feed), tickers)
    return get_current_bars(filtered)


def filter_by_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Keep the rows of the given tickers. Duplicates in ``tickers`` do not duplicate rows."""
    filtered = _try_filter_without_shuffle(df, tickers)
    return _join_tickers(df, tickers) if filtered is None else filtered


def _try_filter_without_shuffle(df: DataFrame, tickers: Tickers) -> DataFrame | None:
    """Filter by ticker, or return None if even the distinct tickers are too large to broadcast."""
    if not isinstance(tickers, DataFrame):
        return df.filter(col("ticker").isin(list(tickers)))
    ticker_keys = tickers.select("ticker")
    for candidate in (ticker_keys, ticker_keys.distinct()):
        if fits_broadcast(candidate, octet_length("ticker")):
            return df.join(broadcast(candidate), "ticker", "left_semi")
    return None


def _join_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    return df.join(tickers.select("ticker").distinct(), "ticker")
