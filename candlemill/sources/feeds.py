"""Readers for the input tables and for folders of raw downloads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    make_valid_utf8,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.paths import SharedPath

_ROW_GROUP_BYTES = 128 << 20
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class MarketData:
    """A folder with one Parquet file or dataset per input table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def size(self, table: str) -> int:
        return SharedPath(self.spark, self.path(table)).size()

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_text(self, table: str, schema: StructType) -> DataFrame:
        """Read a table of raw text, repartitioning if it has too few row groups to use all cores.

        Text is slow to parse, so the extra parallelism is worth the shuffle.
        """
        df = self._read(table, schema)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = self.size(table) < parallelism * _ROW_GROUP_BYTES
        return df.repartition(parallelism, schema.names[0]) if is_small else df

    @property
    def daily_bars(self) -> DataFrame:
        """The landed feed of adjusted prices, with one row per received version of a daily bar."""
        return self._read("daily_bars", schemas.DAILY_BARS)

    @property
    def unadjusted_bars(self) -> DataFrame:
        """All received versions of the unadjusted bars, with the provider's adjusted close."""
        return self._read("unadjusted_bars", schemas.UNADJUSTED_BARS)

    @property
    def feed_files(self) -> DataFrame:
        """Per-ticker CSV downloads, one whole file per row."""
        return self._read_text("feed_files", schemas.FEED_FILES)

    @property
    def feed_frames(self) -> DataFrame:
        """Multi-ticker downloads, one row of (field, ticker, amount) cells per download and day."""
        return self._read("feed_frames", schemas.FEED_FRAMES)

    @property
    def staged_bars(self) -> DataFrame:
        """Raw text rows of staged batches pending validation and loading."""
        return self._read_text("staged_bars", schemas.STAGED_BARS)

    @property
    def corporate_actions(self) -> DataFrame:
        """Splits (new shares per old share) and dividends (cash per share)."""
        return self._read("corporate_actions", schemas.CORPORATE_ACTIONS)

    @property
    def trade_ticks(self) -> DataFrame:
        """Individual trades from the live feed. ``tick_id`` increases in arrival order."""
        return self._read("trade_ticks", schemas.TRADE_TICKS)

    @property
    def listings(self) -> DataFrame:
        """The universe that the daily job covers, one row per ticker."""
        return self._read("listings", schemas.LISTINGS)

    @property
    def watchlists(self) -> DataFrame:
        """Raw user-entered symbols, with the number of shares held, if any."""
        return self._read("watchlists", schemas.WATCHLISTS)

    @property
    def market_calendar(self) -> DataFrame:
        """The trading calendar, with one row per date indicating whether the market is open."""
        return self._read("market_calendar", schemas.MARKET_CALENDAR)


def read_download_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read all ``<ticker>.csv`` files under ``folder`` into the ``MarketData.feed_files`` schema.

    ``fetched_at`` is parsed from a parent folder named like ``2025-09-12``, which is stable across
    copies, and falls back to the file's modification time. ``file_id`` is a hash of the path.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    folder_date = regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\z", 1)
    modified_at = convert_timezone(None, lit("UTC"), "modificationTime")
    return files.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        coalesce(folder_date.try_cast("timestamp_ntz"), modified_at).alias(
            "fetched_at"
        ),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
