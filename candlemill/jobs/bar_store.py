"""Jobs that write the clean, quarantine and current bar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from candlemill.operators.bars import filter_complete_rows, latest_by_ticker
from candlemill.operators.revisions import CLEAN, SUPERSEDED, with_outcome
from candlemill.operators.shuffles import materialize_by_ticker, prefilter_by_keys
from candlemill.runtime import materialize
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DAILY_BARS,
    DELIVERY_ORDER,
    STRING,
    schema,
)
from candlemill.sources.table import ParquetTable

QUARANTINE_SCHEMA = schema(DAILY_BARS, reason=STRING)


def split_feed(
    feed: DataFrame, clean: ParquetTable, quarantine: ParquetTable
) -> DataFrame:
    """Write valid bars to ``clean`` and invalid deliveries, with a ``reason``, to ``quarantine``.

    Superseded deliveries are written to neither table. Returns every delivery with its ``outcome``.
    """
    labelled_df = materialize(with_outcome(feed))
    outcome = col("outcome")
    clean.overwrite(labelled_df.filter(outcome == CLEAN))
    invalid_df = labelled_df.filter(~outcome.isin(CLEAN, SUPERSEDED))
    quarantine.overwrite(invalid_df.withColumnRenamed("outcome", "reason"))
    return labelled_df


def upsert_deliveries(
    table: ParquetTable,
    deliveries: DataFrame,
    order_cols: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """Upsert deliveries into the current bar table, keeping the latest per key by ``order_cols``.

    The table stores ``order_cols``, so upserts are idempotent and order-independent. Returns the
    upserted rows with a ``change`` column: inserted, updated, or unchanged if the values match the
    existing row.
    """
    upserts_df = materialize_by_ticker(
        get_rows_to_upsert(table, deliveries, order_cols)
    )
    table.upsert(upserts_df)
    return upserts_df


def get_rows_to_upsert(
    table: ParquetTable,
    deliveries: DataFrame,
    order_cols: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """Return the rows :func:`upsert_deliveries` would write, reading only affected partitions."""
    table.recover()
    complete_df = filter_complete_rows(deliveries)
    version = struct(*order_cols)
    values = struct(*BAR_VALUES)
    existing_df = prefilter_by_keys(table.read_around(complete_df), complete_df).select(
        *BAR_KEY, version.alias("stored_recency"), values.alias("stored_values")
    )
    is_new = isnull("stored_recency")
    change_type = (
        when(is_new, "inserted")
        .when(values != col("stored_values"), "updated")
        .otherwise("unchanged")
    )
    return (
        latest_by_ticker(complete_df, order_cols)
        .join(existing_df, list(BAR_KEY), "left")
        .filter(is_new | (version > col("stored_recency")))
        .select(*table.schema.names, change_type.alias("change"))
    )
