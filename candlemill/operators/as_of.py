"""As-of joins against each ticker's bars."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
)

from candlemill.functions.windows import cumulative_agg
from candlemill.operators.bars import keep_first_per_key


def filter_bars_for_as_of_join(
    bars: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep only the bars that an as-of join can match for some date in the inclusive range.

    For history before the range, each task shuffles only its latest bar per ticker.
    """
    prior_bars = bars.filter(col("date") < lit(end_date))
    candidates = prior_bars.withColumn(
        "_slot", greatest(date_add("date", 1), lit(start_date))
    )
    return keep_first_per_key(candidates, [desc("date")], ["ticker", "_slot"]).drop(
        "_slot"
    )


def as_of_join_previous_bar(
    lookups: DataFrame, date_column: str, bars: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Join each distinct ticker and date in ``lookups`` to the latest bar strictly before it.

    ``columns`` maps output names to bar columns, with nulls where no bar matches. A union and a
    window replace a range join, so each ticker costs one sort rather than dates x bars comparisons.
    """
    lookup_keys = lookups.select("ticker", date_column).distinct()
    values = struct(*(col(source).alias(name) for name, source in columns.items()))
    bar_rows = bars.select(
        "ticker", col("date").alias(date_column), values.alias("_bar")
    )
    lookups_first = Window.partitionBy("ticker").orderBy(date_column, isnotnull("_bar"))
    return (
        lookup_keys.unionByName(bar_rows, allowMissingColumns=True)
        .withColumn(
            "_latest", cumulative_agg(last("_bar", ignorenulls=True), lookups_first)
        )
        .filter(isnull("_bar"))
        .select("ticker", date_column, "_latest.*")
    )
