"""Streaming jobs for the live trade feed, which can contain duplicate and late-arriving trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, to_date
from pyspark.sql.streaming import DataStreamWriter

from candlemill.operators.skew import lookup_join
from candlemill.operators.trades import (
    BAR_MINUTES,
    find_band_breaches,
    get_daily_limits,
    aggregate_interval_bars,
    interval_start,
    filter_valid_ticks,
)
from candlemill.runtime import materialize, scratch_scope
from candlemill.schemas import DATE, DOUBLE, LONG, PRICES, STRING, TIMESTAMP, schema
from candlemill.sources.table import ParquetTable

INTERVAL_BARS = schema(
    ticker=STRING,
    bar_start=TIMESTAMP,
    **dict.fromkeys(PRICES, DOUBLE),
    volume=LONG,
    vwap=DOUBLE,
    trade_count=LONG,
)
INTERVAL_KEY = ("ticker", "bar_start")
DAILY_LIMITS = schema(
    ticker=STRING, date=DATE, band_date=DATE, upper=DOUBLE, lower=DOUBLE
)
BREACHES = schema(
    tick_id=LONG,
    ticker=STRING,
    traded_at=TIMESTAMP,
    price=DOUBLE,
    band_date=DATE,
    side=STRING,
    band=DOUBLE,
)


def build_interval_bars(
    ticks_df: DataFrame,
    archive: ParquetTable,
    bars: ParquetTable,
    minutes: int = BAR_MINUTES,
) -> DataStreamWriter:
    """Maintain one price bar per ticker and interval in ``bars``.

    Each micro-batch is archived, then its intervals are recomputed from the matching archive
    partitions, so duplicate trades count once however late they arrive. With hourly partitions,
    the data read per batch does not grow over the day. Only the affected bars are upserted.
    """

    @scratch_scope()
    def upsert_bars(batch_df: DataFrame, _batch_id: int) -> None:
        archive.append(batch_df)
        bar_start = interval_start(minutes)
        keys_df = materialize(
            batch_df.select("ticker", bar_start.alias("bar_start")).distinct()
        )
        archived_df = archive.read_around(batch_df).withColumn("bar_start", bar_start)
        key_bytes = octet_length("ticker") + 8
        affected_df = lookup_join(
            archived_df, keys_df, INTERVAL_KEY, key_bytes, "tick_id", "inner"
        )
        bars.upsert(aggregate_interval_bars(affected_df.drop("bar_start"), minutes))

    return filter_valid_ticks(ticks_df).writeStream.foreachBatch(upsert_bars)


def flag_band_breaches(
    ticks_df: DataFrame,
    bands_df: DataFrame,
    limits: ParquetTable,
    breaches: ParquetTable,
) -> DataStreamWriter:
    """Append trades priced outside the bands of their ticker's previous bar, without duplicates.

    ``bands_df``, such as the feature table, is read once per trading day. The bands in effect that
    day are cached for later batches in ``limits``, a table partitioned by day.
    """

    @scratch_scope()
    def append_breaches(batch_df: DataFrame, _batch_id: int) -> None:
        days = [
            day for (day,) in batch_df.select(to_date("traded_at")).distinct().collect()
        ]
        if not days:
            return
        limits.recover()
        if new_days := sorted(set(days).difference(limits.periods())):
            limits.upsert(get_daily_limits(bands_df, new_days))
        limits_df = limits.read(min(days), max(days))
        breaches.append_new(materialize(find_band_breaches(batch_df, limits_df)))

    return filter_valid_ticks(ticks_df).writeStream.foreachBatch(append_breaches)
