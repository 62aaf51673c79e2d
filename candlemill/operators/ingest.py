"""Parsing of bar source formats into typed rows with a common schema."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    to_date,
    transform,
    trim,
    when,
)

from candlemill.functions.compare import all_of, finite_or_null
from candlemill.functions.parsing import (
    ascii_lower,
    parse_date,
    parse_number,
    parse_whole_number,
    to_long_or_null,
)
from candlemill.operators.bars import has_all_values
from candlemill.schemas import BAR_VALUES, BARS, DOWNLOADED_BARS, PRICES

_PARSERS = {
    "date": parse_date,
    **dict.fromkeys(PRICES, parse_number),
    "volume": parse_whole_number,
}


def coerce_bar_text(raw_bars: DataFrame) -> DataFrame:
    """Parse the date and OHLCV string columns. Unparseable values become null.

    Adds ``failed_fields``, the number of non-null fields that failed to parse.
    """

    def count_non_null_fields() -> Column:
        return reduce(operator.add, (isnotnull(name).cast("int") for name in _PARSERS))

    return (
        raw_bars.withColumn("failed_fields", count_non_null_fields())
        .withColumns({name: parse(name) for name, parse in _PARSERS.items()})
        .withColumn("failed_fields", col("failed_fields") - count_non_null_fields())
    )


def split_downloads(files: DataFrame) -> DataFrame:
    """Add ``ticker`` (from the file name), ``lines`` and ``layout`` to per-ticker CSV downloads.
    ``layout`` holds the column index of each bar field, or is null if any field is missing.

    The date must be the first column. The header names the other fields, in any case and order.
    """
    header = split(ascii_lower(get("lines", 0)), ",")
    column_names = transform(header, lambda name, index: when(index > 0, trim(name)))
    positions = (
        (array_position("_names", name) - 1).cast("int").alias(name)
        for name in BAR_VALUES
    )
    has_all_fields = all_of(array_contains("_names", name) for name in BAR_VALUES)
    return (
        files.withColumn("ticker", regexp_replace("file_path", r"(?s)^.*/|\.csv\z", ""))
        .withColumn("lines", split("body", r"\r?\n"))
        .withColumn("_names", column_names)
        .withColumn(
            "layout", when(has_all_fields, struct(lit(0).alias("date"), *positions))
        )
        .drop("_names")
    )


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse per-ticker CSV downloads into one bar per valid line; see :func:`split_downloads`.

    Lines without six valid values are dropped. This covers the extra lines of a three-line
    header, blank or truncated lines, error pages and files with a missing column.
    """
    return (
        explode_download_lines(files)
        .filter(is_valid_bar_line())
        .select(*DOWNLOADED_BARS.names)
    )


def explode_download_lines(files: DataFrame) -> DataFrame:
    """Explode downloads into one row per ``line``, with its ``line_no`` and parsed bar fields."""
    lines = (
        split_downloads(files)
        .select("*", posexplode("lines").alias("index", "line"))
        .withColumns({"line_no": col("index") + 1, "fields": split("line", ",")})
    )
    bar = struct(
        *(
            parse(get("fields", f"layout.{name}")).alias(name)
            for name, parse in _PARSERS.items()
        )
    )
    # Emitting the values through a generator keeps Catalyst from parsing them again in a filter.
    passthrough_columns = (
        "file_id",
        "fetched_at",
        "ticker",
        "layout",
        "line_no",
        "line",
    )
    return lines.select(*passthrough_columns, inline(array(bar)))


def is_valid_bar_line() -> Column:
    """Check that an :func:`explode_download_lines` row is not the header and has all six values."""
    return (col("line_no") > 1) & all_of(map(isnotnull, _PARSERS))


def downloads_to_feed(files: DataFrame) -> DataFrame:
    """Convert downloads to a feed for the daily load, with file ID and line number as ``bar_id``."""
    return parse_downloads(files).withColumn("bar_id", struct("file_id", "line_no"))


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Pivot downloads with a two-level (field, ticker) header to one bar per ``row_id`` and ticker.

    For duplicate cells, the last value is kept. Missing or non-finite values become null, and
    ``complete`` indicates whether the bar has a date and all five OHLCV values.
    """
    cells = (
        frames.select("row_id", "bar_time", posexplode("cells").alias("index", "cell"))
        .select("row_id", to_date("bar_time").alias("date"), "index", "cell.*")
        .withColumn("field", ascii_lower("field"))
        .filter(isnotnull("ticker") & col("field").isin(*BAR_VALUES))
    )
    amount = finite_or_null(col("amount"))
    last_values = (
        max_by(amount, when(col("field") == name, col("index"))).alias(name)
        for name in BAR_VALUES
    )
    return (
        cells.groupBy("row_id", "ticker", "date")
        .agg(*last_values)
        .withColumn("volume", to_long_or_null(col("volume")))
        .withColumn("complete", isnotnull("date") & has_all_values())
    )


def union_all_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds without deduplicating, tagging each bar with its feed name as ``source``."""
    tagged_feeds = (
        bars.select(lit(name).alias("source"), *BARS.names)
        for name, bars in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)
