"""Incremental load audits: new rows, freshness, and the effects of watermarks and lookbacks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from candlemill.functions.windows import preceding_agg
from candlemill.operators.bars import arrived_by, filter_complete_rows, get_current_bars
from candlemill.operators.features import with_signals
from candlemill.operators.indicators import with_macd
from candlemill.operators.sessions import with_session
from candlemill.operators.signals import SIGNAL_FLAGS, explode_signal_events
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY


def count_new_rows(feed: DataFrame, tickers: DataFrame, mark: date) -> DataFrame:
    """Count bars after the watermark ``mark``, per ticker (including zero counts) and in total."""
    counts = (
        filter_complete_rows(feed)
        .filter(col("date") > mark)
        .groupBy("ticker")
        .agg(
            count_distinct("date").alias("new_rows"),
            F.min("date").alias("first_new_date"),
            F.max("date").alias("last_new_date"),
        )
    )
    per_ticker = materialize(
        tickers.select("ticker").join(counts, "ticker", "left").fillna(0, "new_rows")
    )
    batch_rows = per_ticker.agg(F.sum("new_rows")).scalar()
    return per_ticker.withColumns(
        {"skipped": col("new_rows") == 0, "batch_rows": batch_rows}
    )


def check_freshness(
    feed: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Report how many sessions each listed or delivered ticker lags behind the global watermark.

    ``status`` is the first match among no_data, current, delisted and lagging.
    """
    watermarks = materialize(
        filter_complete_rows(feed)
        .groupBy("ticker")
        .agg(F.max("date").alias("ticker_mark"))
    )
    (latest_date,) = watermarks.agg(F.max("ticker_mark")).first()
    global_watermark = lit(latest_date).cast("date")
    ticker_watermark = col("ticker_mark")
    listed = listings.select("ticker", "delisted_on", lit(True).alias("is_listed"))
    sessions_behind = zeroifnull(col("global.number") - col("own.number"))
    return (
        watermarks.join(listed, "ticker", "full")
        .transform(with_session, "own", ticker_watermark, calendar)
        .transform(with_session, "global", global_watermark, calendar)
        .select(
            "ticker",
            isnotnull("is_listed").alias("in_universe"),
            ticker_watermark,
            global_watermark.alias("global_mark"),
            when(ticker_watermark.isNotNull(), sessions_behind).alias(
                "sessions_behind"
            ),
            when(ticker_watermark.isNull(), "no_data")
            .when(sessions_behind == 0, "current")
            .when(col("delisted_on") <= global_watermark, "delisted")
            .otherwise("lagging")
            .alias("status"),
        )
    )


def find_late_arriving_bars(feed: DataFrame) -> DataFrame:
    """Find bars that first arrived after a nightly job's global watermark had reached their date.

    There is one watermark row per fetch day, which bounds the unpartitioned window and broadcast.
    """
    complete_rows = filter_complete_rows(feed)
    watermarks = (
        complete_rows.groupBy(to_date("fetched_at").alias("fetch_day"))
        .agg(F.max("date").alias("newest"))
        .select(
            "fetch_day",
            preceding_agg(F.max("newest"), Window.orderBy("fetch_day")).alias("mark"),
        )
    )
    return (
        complete_rows.groupBy(*BAR_KEY)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .join(broadcast(watermarks), to_date("first_fetched_at") == col("fetch_day"))
        .filter("date <= mark")
        .withColumn("days_late", datediff("fetch_day", "date"))
        .drop("fetch_day")
    )


def measure_lookback_drift(
    bars: DataFrame, mark: date, lookback_days: int, macd_tolerance: float = 1e-6
) -> DataFrame:
    """For each ticker with bars after the watermark ``mark``, count the new bars whose features
    differ between an incremental run over the lookback window and a full rebuild.

    The full results are kept in a struct column during the lookback computation to avoid a join.
    """

    def pack_features(name: str) -> Column:
        flags = struct(*SIGNAL_FLAGS.values()).alias("flags")
        return struct("sma_200", "macd", flags).alias(name)

    full_history = with_macd(with_signals(bars)).select(
        *bars.columns, pack_features("full")
    )
    lookback = full_history.filter(col("date") >= mark - timedelta(days=lookback_days))
    comparison = with_macd(with_signals(lookback)).select(
        *BAR_KEY, "full", pack_features("short")
    )

    is_new = col("date") > mark
    sma_missing = isnotnull("full.sma_200") & isnull("short.sma_200")
    macd_differs = F.abs(col("full.macd") - col("short.macd")) > macd_tolerance
    flags_differ = col("full.flags") != col("short.flags")
    return (
        comparison.groupBy("ticker")
        .agg(
            count_if(is_new).alias("new_rows"),
            count_if(~is_new).alias("lookback_bars"),
            count_if(is_new & sma_missing).alias("lost_sma_200"),
            count_if(is_new & macd_differs).alias("macd_drift_rows"),
            count_if(is_new & flags_differ).alias("flag_drift_rows"),
        )
        .filter("new_rows > 0")
    )


def find_restated_signals(feed: DataFrame, as_of: date) -> DataFrame:
    """Find signals up to ``as_of`` that differ between point-in-time bars and current bars.

    ``change`` is withdrawn if later deliveries invalidated the signal, and missed if it appears
    only with them. A backtest over current bars trades on missed signals, causing look-ahead bias.
    """

    def compute_signals(deliveries: DataFrame, marker_col: str) -> DataFrame:
        events = explode_signal_events(with_signals(get_current_bars(deliveries)))
        return events.select(*BAR_KEY, "signal", lit(True).alias(marker_col))

    history = feed.filter(col("date") <= as_of)
    original = compute_signals(history.filter(arrived_by(as_of)), "was_set")
    current = compute_signals(history, "is_set")
    change = when(isnull("is_set"), "withdrawn").when(isnull("was_set"), "missed")
    comparison = original.join(current, [*BAR_KEY, "signal"], "full")
    return comparison.select(*BAR_KEY, "signal", change.alias("change")).dropna()
