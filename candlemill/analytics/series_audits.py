"""Audits of individual price series for anomalies that pass validation but distort indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    floor,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from candlemill.functions.compare import above, is_below
from candlemill.functions.windows import DAILY_SERIES, preceding_agg, cumulative_agg
from candlemill.operators.sessions import with_session


def find_session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of trading sessions with no bar between each ticker's first and last bar.

    A bar on a non-trading day does not end a gap. The gaps on either side of it are preceded by the
    same number of sessions with a bar, so grouping by that count merges them.
    """
    window = DAILY_SERIES.window()
    gaps = (
        bars.select("ticker", "date", lag("date").over(window).alias("previous"))
        .filter(datediff("date", "previous") > 1)
        .transform(with_session, "start", col("previous"), calendar)
        .transform(with_session, "end", date_sub("date", 1), calendar)
        .withColumn("missed", col("end.number") - col("start.number"))
        .filter("missed > 0")
    )
    gap_key = col("start.number") - zeroifnull(preceding_agg(F.sum("missed"), window))
    return (
        gaps.withColumn("attended", gap_key)
        .groupBy("ticker", "attended")
        .agg(
            F.min("start.next").alias("gap_start"),
            F.max("end.latest").alias("gap_end"),
            F.sum("missed").alias("missing_sessions"),
        )
        .drop("attended")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with exactly the same close."""
    window = DAILY_SERIES.window()
    changed = ~col("close").eqNullSafe(lag("close").over(window))
    matches_next = col("close").eqNullSafe(lead("close").over(window))
    # Most runs are a single bar, so filter them out early to avoid creating a group for each.
    is_candidate = ~changed | matches_next | lit(min_bars <= 1)
    return (
        bars.withColumns(
            {"moved_on": when(changed, col("date")), "may_count": is_candidate}
        )
        .filter("may_count")
        .withColumn("run_start", cumulative_agg(F.max("moved_on"), window))
        .groupBy("ticker", "run_start")
        .agg(
            F.max("date").alias("run_end"),
            count("*").alias("bar_count"),
            F.max("close").alias("close"),
            F.sum("volume").alias("total_volume"),
        )
        .filter(col("bar_count") >= min_bars)
    )


def find_price_spikes(
    bars: DataFrame, half_window: int = 10, factor: float = 2.0
) -> DataFrame:
    """Find bars whose close deviates by more than a factor of ``factor`` from the centred rolling
    median over ``half_window`` bars on either side. Closes must be positive.

    Every spike has a neighbour beyond that factor, so a cheap rolling minimum and maximum identify
    the candidates. Closes are collected and sorted only around those few candidates.
    """
    close = col("close")
    window = DAILY_SERIES.window()
    rolling_window = window.rowsBetween(-half_window, half_window)
    min_close = F.min(close).over(rolling_window)
    max_close = F.max(close).over(rolling_window)
    is_candidate = (close > min_close * factor) | (close < max_close / factor)
    nearby_bars = (
        bars.withColumn("is_suspect", is_candidate)
        .withColumn("is_needed", F.max("is_suspect").over(rolling_window))
        .filter("is_needed")
    )
    last_idx = size("closes") - 1
    middle_closes = (
        get("closes", round_fn(last_idx / 2).cast("int")) for round_fn in (floor, ceil)
    )
    ratio = col("ratio")
    return (
        nearby_bars.withColumn(
            "closes", sort_array(collect_list(close).over(rolling_window))
        )
        .filter("is_suspect")
        .select(
            "ticker", "date", "close", (sum(middle_closes) / 2).alias("median_close")
        )
        .withColumn("ratio", close / col("median_close"))
        .filter(above(ratio, factor) | is_below(ratio, 1 / factor))
    )
