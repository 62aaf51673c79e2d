"""Helpers that minimize shuffles of large tables and keep their partitions balanced.

The size thresholds here affect only how rows are processed, never the results.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
    zeroifnull,
)

from candlemill.runtime import materialize, session_setting
from candlemill.schemas import BAR_KEY, FEATURE_PARQUET_OPTIONS

LARGE_BYTES_SETTING = "spark.candlemill.largeSourceBytes"
DEFAULT_LARGE_BYTES = 4 << 20
TASK_BYTES_SETTING = "spark.candlemill.sourceBytesPerTask"
DEFAULT_TASK_BYTES = 8 << 20

_CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
_UNKNOWN_SIZE = 2**63 - 1
_KEY_SLOTS = 1 << 20


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of the largest source table of ``rows``, or zero if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def get_large_source_threshold(spark: SparkSession) -> int:
    """Return the table size in bytes above which avoiding a shuffle is worth an extra scan."""
    return int(spark.conf.get(LARGE_BYTES_SETTING, str(DEFAULT_LARGE_BYTES)))


def is_large(rows: DataFrame) -> bool:
    return estimate_source_bytes(rows) > get_large_source_threshold(rows.sparkSession)


def next_power_of_two(minimum: float) -> int:
    return 1 << max(0, math.ceil(minimum) - 1).bit_length()


def by_ticker(rows: DataFrame) -> DataFrame:
    """Repartition a large source by ticker, scaling the partition count with its size.

    Like a table's bucket count, the partition count is a power of two, so each task writes to one
    bucket. Small sources are returned unchanged.
    """
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    if source_bytes <= get_large_source_threshold(spark):
        return rows
    min_partitions = source_bytes / int(
        spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    num_partitions = next_power_of_two(
        max(min_partitions, spark.sparkContext.defaultParallelism)
    )
    return rows.repartition(num_partitions, "ticker")


def materialize_by_ticker(
    rows: DataFrame, superseded_dfs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Materialize bars or features without reshuffling join inputs already partitioned by ticker."""
    with session_setting(rows.sparkSession, _CO_PARTITION_KEYS_SETTING, "false"):
        return materialize(rows, superseded_dfs, **FEATURE_PARQUET_OPTIONS)


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Prefilter ``rows`` to those whose ``keys`` may appear in ``other_df``.

    All matching rows are kept, along with a few false positives. This is a no-op unless the source
    is large and ``keys`` includes ``ticker``.
    """
    return (
        _split_join_candidates(rows, other_df, keys)[0]
        if "ticker" in keys and is_large(rows)
        else rows
    )


def sparse_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left`` or ``left_anti`` join, shuffling only the ``rows`` that may have a match.

    Both sides must be cheap to scan twice.
    """
    if "ticker" not in keys or not is_large(rows):
        return rows.join(other_df, list(keys), how)
    candidate_df, unmatched_df = _split_join_candidates(rows, other_df, keys)
    return candidate_df.join(other_df, list(keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _split_join_candidates(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``other_df`` and those that cannot.

    Each bit in a bitmask covers 16 days of one ticker. The masks are hashed into a fixed number of
    slots to bound the broadcast size; hash collisions only add false positives.
    """
    epoch_day = zeroifnull(unix_date("date")) if "date" in keys else lit(0)
    slot = pmod(xxhash64("ticker", shiftright(epoch_day, 10)), lit(_KEY_SLOTS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), shiftright(epoch_day, 4).bitwiseAND(63)
    )
    masks = other_df.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_mask"))
    joined_df = rows.join(broadcast(masks), slot == col("_slot"), "left")
    is_candidate = zeroifnull("_mask").bitwiseAND(bit) != 0
    return joined_df.filter(is_candidate).select(*rows.columns), joined_df.filter(
        ~is_candidate
    ).select(*rows.columns)
