"""Delivery outcomes and bar version history (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lag, lead, lit, row_number, struct, when

from candlemill.functions.windows import SeriesSpec
from candlemill.operators.bars import filter_complete_rows, has_all_values, latest_rows
from candlemill.operators.long_series import (
    split_into_overlapping_chunks,
    with_row_number,
)
from candlemill.operators.skew import find_hot_keys, split_by_hot_keys
from candlemill.schemas import BAR_KEY, BAR_VALUES, DELIVERY_ORDER

CLEAN, SUPERSEDED = "clean", "superseded"

_DELIVERY_SERIES = SeriesSpec(keys=BAR_KEY, order=DELIVERY_ORDER)


def with_outcome(feed: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each delivery: the first match among null_date, incomplete, superseded,
    invalid_close and clean.

    The latest deliveries are joined back on their unique id, which avoids sorting all deliveries of
    a hot key in a single task.
    """
    latest_ids = latest_rows(filter_complete_rows(feed)).select(
        "bar_id", lit(True).alias("_is_latest")
    )
    outcome = (
        when(isnull("date"), "null_date")
        .when(~has_all_values(), "incomplete")
        .when(isnull("_is_latest"), SUPERSEDED)
        .when(col("close") <= 0, "invalid_close")
        .otherwise(CLEAN)
    )
    return (
        feed.join(latest_ids, "bar_id", "left")
        .withColumn("outcome", outcome)
        .drop("_is_latest")
    )


def build_bar_versions(feed: DataFrame) -> DataFrame:
    """Return one row per bar ``version``, valid from ``valid_from`` until ``valid_to``.

    A complete delivery starts a new version if its values differ from the previous one.
    ``valid_to`` is null for the current version.
    """
    deliveries = filter_complete_rows(feed)
    hot_keys = find_hot_keys(deliveries, BAR_KEY)
    if hot_keys is None:
        versions = _build_versions_by_window(deliveries)
    else:
        non_hot_df, hot_df = split_by_hot_keys(deliveries, BAR_KEY, hot_keys)
        versions = _build_versions_by_window(non_hot_df).unionByName(
            _build_versions_by_chunks(hot_df, hot_keys)
        )
    valid_from = col("fetched_at").alias("valid_from")
    return versions.select(*BAR_KEY, "version", *BAR_VALUES, valid_from, "valid_to")


def get_bars_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the bars at ``as_of``, for reproducing a past run."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    still_valid = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return versions.filter((col("valid_from") <= as_of_ts) & still_valid).select(
        *BAR_KEY, *BAR_VALUES
    )


def _drop_unchanged_deliveries(deliveries: DataFrame, series: SeriesSpec) -> DataFrame:
    values = struct(*BAR_VALUES)
    is_unchanged = values.eqNullSafe(lag(values).over(series.window()))
    return (
        deliveries.withColumn("_is_repeat", is_unchanged)
        .filter("NOT _is_repeat")
        .drop("_is_repeat")
    )


def _build_versions_by_window(deliveries: DataFrame) -> DataFrame:
    window = _DELIVERY_SERIES.window()
    return _drop_unchanged_deliveries(deliveries, _DELIVERY_SERIES).withColumns(
        {
            "version": row_number().over(window).cast("long"),
            "valid_to": lead("fetched_at").over(window),
        }
    )


def _build_versions_by_chunks(deliveries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Build versions in chunks for bars with too many deliveries to sort in a single task."""
    chunks, series = split_into_overlapping_chunks(
        deliveries, _DELIVERY_SERIES, 1, hot_keys
    )
    changes = (
        _drop_unchanged_deliveries(chunks, series)
        .filter("NOT is_warm_up")
        .select(*deliveries.columns)
    )
    versions = with_row_number(changes, _DELIVERY_SERIES, "version")
    end_times = versions.select(
        *BAR_KEY,
        (col("version") - 1).alias("version"),
        col("fetched_at").alias("valid_to")
    )
    return versions.join(end_times, [*BAR_KEY, "version"], "left")
