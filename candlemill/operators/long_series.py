"""Window operations on series that are too large for a single task."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from candlemill.functions.windows import SeriesSpec, preceding_agg
from candlemill.operators.skew import get_max_rows_per_key, split_by_hot_keys
from candlemill.runtime import materialize


def with_row_number(df: DataFrame, series: SeriesSpec, output_column: str) -> DataFrame:
    """Add a 1-based row number per series without shuffling a whole series into one partition.

    Range partitioning keeps partitions balanced even if rows are skewed in time. Each partition is
    numbered independently and offset by the row counts of the preceding ones. The partitions are
    materialized because Spark would choose different range boundaries on recomputation.
    """
    range_partitioned = df.repartitionByRange(*series.keys, *series.order)
    materialized = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_spec = replace(series, keys=(*series.keys, "_slice"))
    preceding_count = preceding_agg(
        F.sum("count"), Window.partitionBy(*series.keys).orderBy("_slice")
    )
    counts = materialized.groupBy(*partition_spec.keys).count()
    offsets = counts.select(
        *partition_spec.keys, zeroifnull(preceding_count).alias("_offset")
    )
    return (
        materialized.join(offsets, list(partition_spec.keys))
        .withColumn(
            output_column, col("_offset") + row_number().over(partition_spec.window())
        )
        .drop("_slice", "_offset")
    )


def split_into_overlapping_chunks(
    df: DataFrame, series: SeriesSpec, overlap: int, hot_keys: DataFrame | None
) -> tuple[DataFrame, SeriesSpec]:
    """Split the series in ``hot_keys`` into chunks that trailing windows can process independently.

    Each chunk is prefixed with copies of the preceding ``overlap`` rows, flagged ``is_warm_up``.
    Compute over the returned series spec, then drop those copies. Any window that looks back at
    most ``overlap`` rows gives the same result as on the unsplit series.
    """
    chunk_spec = replace(series, keys=(*series.keys, "_chunk"))
    single_chunk_columns = {"_chunk": lit(0).cast("long"), "is_warm_up": lit(False)}
    if hot_keys is None:
        return df.withColumns(single_chunk_columns), chunk_spec
    regular_rows, hot_rows = split_by_hot_keys(df, series.keys, hot_keys)
    chunk_size = max(get_max_rows_per_key(df.sparkSession), overlap)
    primary_chunk = floor(col("_position") / chunk_size)
    last_chunk = floor((col("_position") + overlap) / chunk_size)
    chunked_rows = (
        with_row_number(hot_rows, series, "_position")
        .withColumn("_chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumn("is_warm_up", col("_chunk") != primary_chunk)
        .drop("_position")
    )
    return (
        regular_rows.withColumns(single_chunk_columns).unionByName(chunked_rows),
        chunk_spec,
    )
