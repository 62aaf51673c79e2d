"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it considers only input size. These joins follow aggregations or fan out rows, so they are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_KEY_SETTING = "spark.candlemill.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 10_000
MAX_HOT_KEYS = 100_000
BROADCAST_BYTES_SETTING = "spark.candlemill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_SAMPLES_PER_SALT_BUCKET = 200
_BROADCAST_ROW_OVERHEAD = 48


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key is hot, which is also the target salt bucket size."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame | None:
    """Find the keys too large for a single task, with their salt bucket counts in ``_shares``.

    Returns None if there are no hot keys. ``fan_out`` is the number of output rows per input row.
    Key sizes are estimated from a sample; they affect only partitioning, never the results.

    The result is capped at the ``MAX_HOT_KEYS`` largest keys so that it can be broadcast. Any other
    key holds too small a fraction of the rows to skew a stage, and is not split.
    """
    rows_per_bucket = max(1, get_max_rows_per_key(df.sparkSession) // fan_out)
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    bucket_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * rows_per_bucket)).alias("_shares"))
    )
    hot_keys = (
        bucket_counts.filter("_shares > 1")
        .orderBy(desc("_shares"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys, bucket_counts.schema))
        if len(hot_keys)
        else None
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None, salt_by: str
) -> DataFrame:
    """Add ``_salt``, assigning each row to one of its key's salt buckets by hashing ``salt_by``."""
    if hot_keys is None:
        return df.withColumn("_salt", lit(0))
    salt = pmod(xxhash64(salt_by), coalesce("_shares", lit(1)))
    return (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salt).drop("_shares")
    )


def replicate_per_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Replicate each row once per salt bucket of its key, with the bucket index in ``_salt``."""
    if hot_keys is None:
        return df.withColumn("_salt", lit(0))
    salts = explode(sequence(lit(0), coalesce("_shares", lit(1)) - 1))
    return (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salts).drop("_shares")
    )


def salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join inputs, for use as an extra join key that splits ``hot_keys``.

    For each hot key, rows of ``skewed_df`` are distributed across salt buckets by hashing
    ``salt_by``, and rows of ``other_df`` are replicated to every bucket. Other keys use one bucket.
    """
    return with_salt(skewed_df, keys, hot_keys, salt_by), replicate_per_salt(
        other_df, keys, hot_keys
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``skewed_df`` to spread them across tasks."""
    if hot_keys is None:
        return skewed_df.join(other_df, list(keys), how)
    skewed_df, other_df = salt_join_inputs(skewed_df, other_df, keys, hot_keys, salt_by)
    return skewed_df.join(other_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Scan ``df`` and return whether it fits the broadcast limit, given ``row_bytes`` per row."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    (total_bytes,) = df.agg(F.sum(lit(_BROADCAST_ROW_OVERHEAD) + row_bytes)).first()
    return (total_bytes or 0) <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_bytes: Column | int,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key and be cheap to scan twice.

    The lookup table is broadcast if its measured size allows, which avoids shuffling ``df``.
    Otherwise this falls back to a shuffle join and salts the hot keys of ``df``.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), salt_by, how)
