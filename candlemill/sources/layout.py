"""Partition layouts for tables partitioned by time period and ticker bucket."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.operators.shuffles import next_power_of_two

SOURCE_BYTES_PER_BUCKET = 512 << 20
MAX_BUCKETS = 4096

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def choose_bucket_count(source_bytes: int) -> int:
    """Choose the number of ticker buckets for a table based on the size of its source."""
    return min(MAX_BUCKETS, next_power_of_two(source_bytes / SOURCE_BYTES_PER_BUCKET))


@dataclass(frozen=True)
class Layout:
    """Partitioning by ``period=<start date>/bucket=<ticker hash>``; the period is optional.

    Hourly layouts add ``hour=<0 to 23>`` under each day. The partition count depends on the time
    range and on ``buckets``, never on the row count. The default ``hashing`` matches Spark's
    shuffle hash, so rows that are partitioned by ticker are also co-located by bucket.
    """

    period: Literal["year", "month", "day", "hour"] | None = "year"
    time_column: str = "date"
    buckets: int = 1
    hashing: Literal["murmur3", "xxhash64"] = "murmur3"

    def period_of(self, time_col: Column) -> Column:
        day = time_col.cast("date")
        return day if self.period in ("day", "hour") else trunc(day, self.period)

    def bucket_of(self, ticker: Column) -> Column:
        ticker_hash = F.hash(ticker) if self.hashing == "murmur3" else xxhash64(ticker)
        return pmod(ticker_hash, lit(self.buckets)).cast("int")

    def columns(self, source_columns: Sequence[str]) -> dict[str, Column]:
        """Return the partition columns that can be derived from ``source_columns``."""
        partition_cols = {}
        if self.period and self.time_column in source_columns:
            partition_cols["period"] = self.period_of(col(self.time_column))
            if self.period == "hour":
                partition_cols["hour"] = F.hour(self.time_column)
        return partition_cols | {"bucket": self.bucket_of(col("ticker"))}

    def choice(
        self, since: date | None, until: date | None, tickers: Sequence[str] | None
    ) -> Column:
        """Build a filter on an inclusive date range and tickers that enables partition pruning."""
        day = col(self.time_column).cast("date")
        predicate = lit(True)
        if since is not None:
            predicate &= day >= since
            if self.period:
                predicate &= col("period") >= self.period_of(lit(since))
        if until is not None:
            predicate &= day <= until
            if self.period:
                predicate &= col("period") <= until
        if tickers is not None:
            buckets = [self.bucket_of(lit(ticker)) for ticker in tickers]
            predicate &= col("ticker").isin(list(tickers)) & col("bucket").isin(buckets)
        return predicate

    @property
    def schema(self) -> StructType:
        period = {"period": schemas.DATE} if self.period else {}
        hour = {"hour": schemas.INT} if self.period == "hour" else {}
        return schemas.schema(**period, **hour, bucket=schemas.INT)

    @property
    def pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.schema.names)


def partition_path(columns: Sequence[str]) -> Column:
    """Build each row's relative partition path from its values in the partition ``columns``."""
    values = (
        coalesce(col(name).cast("string"), lit(_NULL_PARTITION)) for name in columns
    )
    return format_string("/".join(f"{name}=%s" for name in columns), *values)
