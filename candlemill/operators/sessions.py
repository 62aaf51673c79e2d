"""Date arithmetic on trading sessions (the open days of the market calendar).

The calendar has one row per date, so it stays small regardless of the number of tickers. This makes
the unpartitioned windows and broadcasts in this module safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    explode,
    sequence,
    struct,
    when,
)

from candlemill.functions.windows import cumulative_agg


def get_trading_days(calendar: DataFrame) -> DataFrame:
    return calendar.filter("is_open").select("date")


def build_session_lookup(calendar: DataFrame) -> DataFrame:
    """Build a lookup table that maps each ``_day`` to a ``_session`` struct.

    The table covers the day before the first session through the last session. The struct holds the
    ``number`` and date (``latest``) of the last session on or before that day, and the date of the
    ``next`` session.
    """
    sessions = get_trading_days(calendar)
    date_range = sessions.agg(
        sequence(date_sub(F.min("date"), 1), F.max("date")).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("_day"))
    window = Window.orderBy("_day")
    session = struct(
        cumulative_agg(count("date"), window).alias("number"),
        cumulative_agg(F.max("date"), window).alias("latest"),
        F.min("date")
        .over(Window.orderBy(desc("_day")).rowsBetween(Window.unboundedPreceding, -1))
        .alias("next"),
    )
    joined_df = date_spine.join(broadcast(sessions), col("_day") == col("date"), "left")
    return joined_df.select("_day", session.alias("_session"))


def with_session(
    rows: DataFrame, name: str, day: Column, calendar: DataFrame
) -> DataFrame:
    """Add the session struct for ``day`` as column ``name``; see :func:`build_session_lookup`.

    Dates outside the calendar are treated as non-trading days. The struct is null if ``day`` is
    null or the calendar has no trading days.
    """
    sessions = get_trading_days(calendar)
    min_day = sessions.agg(date_sub(F.min("date"), 1)).scalar()
    max_day = sessions.agg(F.max("date")).scalar()
    clamped_day = (
        when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)
    )
    return (
        rows.withColumn("_day", clamped_day)
        .join(broadcast(build_session_lookup(calendar)), "_day", "left")
        .withColumnRenamed("_session", name)
        .drop("_day")
    )
