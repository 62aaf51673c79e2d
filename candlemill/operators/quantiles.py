"""Exact medians for groups that are too large for a single task.

Spark's built-in ``median`` collects all of a group's values in one buffer. Here, each pass shuffles
only a histogram of the range containing the target value, then narrows that range to one bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    when,
    zeroifnull,
)

from candlemill.functions.windows import preceding_agg
from candlemill.runtime import materialize

HISTOGRAM_BINS = 1 << 16
_MAX_BROADCAST_SEARCHES = 100_000


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggs: Column,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute the ``median`` of ``column``, plus any ``extra_aggs``, for each non-null key.

    Values must be finite. For even-sized groups, the two middle values are averaged. ``df`` is
    scanned once per pass, typically three times.
    """
    keys = list(keys)
    values = df.select(*keys, col(column).alias("value"))
    size = col("size")
    middle_ranks = array_distinct(array(floor((size + 1) / 2), ceil((size + 1) / 2)))
    group_stats = materialize(
        df.groupBy(*keys).agg(*_range_aggregates(column), *extra_aggs)
    )
    searches = group_stats.select(
        *keys, "size", "low", "high", explode(middle_ranks).alias("rank")
    )
    searches = searches.withColumn("rank_in_range", col("rank"))
    while pending_count := (pending := searches.filter("low < high")).count():
        if pending_count <= _MAX_BROADCAST_SEARCHES:
            pending = broadcast(pending)
        narrowed = _narrow_search_ranges(values, pending, keys, bins)
        searches = materialize(
            searches.filter("low = high").unionByName(narrowed), [searches]
        )
    medians = searches.groupBy(*keys).agg(avg("low").alias("median"))
    return group_stats.drop("size", "low", "high").join(medians, keys)


def _range_aggregates(column: str) -> tuple[Column, ...]:
    return (
        count("*").alias("size"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )


def _narrow_search_ranges(
    values: DataFrame, searches: DataFrame, keys: list[str], bins: int
) -> DataFrame:
    """Narrow each search range to the histogram bin containing its target rank.

    Ranges with at most ``bins`` values use one bin per distinct value.
    """
    value, low, high, size = (col(name) for name in ("value", "low", "high", "size"))
    search_keys = [*keys, "rank", "rank_in_range"]
    bin_id = when(size <= bins, value).otherwise(
        floor((value - low) / (high - low) * bins)
    )
    in_range = values.join(searches, keys).filter(value.between(low, high))
    rank_offset = zeroifnull(
        preceding_agg(F.sum(size), Window.partitionBy(*search_keys).orderBy("bin"))
    )
    return (
        in_range.groupBy(*search_keys, bin_id.alias("bin"))
        .agg(*_range_aggregates("value"))
        .withColumn("rank_in_range", col("rank_in_range") - rank_offset)
        .filter(col("rank_in_range").between(1, size))
        .drop("bin")
    )
