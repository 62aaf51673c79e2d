"""Shared run dates, bar readers and scratch workspace for the built-in queries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.operators.bars import get_current_bars, get_priced_bars
from candlemill.runtime import create_scratch_folder
from candlemill.schemas import BAR_KEY, FEATURES
from candlemill.sources.database import TABLE_NAME
from candlemill.sources.feeds import MarketData
from candlemill.sources.layout import Layout, choose_bucket_count
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import ParquetTable

FIRST_RUN = date(2025, 9, 12)
NEXT_SESSION = date(2025, 9, 15)
SECOND_RUN = date(2025, 11, 28)
YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)
LAST_RUN = date(2026, 1, 31)

MARKET_TICKER = "ZZINDEX"


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each bar from the landed feed."""
    return get_current_bars(MarketData(spark, data_dir).daily_bars)


def read_priced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each bar's latest version with a positive close, as required for returns and ratios."""
    return get_priced_bars(MarketData(spark, data_dir).daily_bars)


class Workspace:
    """A new scratch folder for one query's tables.

    For tables that are merge targets or filtered by ticker, ``bucket_like`` names the input table
    whose size determines the bucket count. Otherwise tables are not bucketed, which avoids a
    shuffle on write.
    """

    def __init__(self, data: MarketData, label: str, bucket_like: str | None = None):
        self.spark = data.spark
        self.folder = create_scratch_folder(data.spark, label)
        self.buckets = choose_bucket_count(data.size(bucket_like)) if bucket_like else 1

    def table(
        self,
        name: str = TABLE_NAME,
        schema: StructType = FEATURES,
        keys: Sequence[str] = BAR_KEY,
        layout: Layout = Layout(),
    ) -> ParquetTable:
        layout = replace(layout, buckets=self.buckets)
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema, keys, layout)

    def staging(self, file_format: str = "csv") -> StagingArea:
        return StagingArea(self.spark, f"{self.folder}/staging", file_format)
