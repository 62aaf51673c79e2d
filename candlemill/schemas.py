"""Explicit schemas for all inputs and stored tables. No reader uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Deduplication order: for each bar key, the row that sorts last by these columns is current.
DELIVERY_ORDER = ("fetched_at", "bar_id")
DOWNLOAD_ORDER = ("fetched_at", "file_id", "line_no")

BARS = schema(
    ticker=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)
FEATURES = schema(
    BARS,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    sma_200=DOUBLE,
    volatility_20=DOUBLE,
    rsi=DOUBLE,
    macd=DOUBLE,
    signal_line=DOUBLE,
    bollinger_upper=DOUBLE,
    bollinger_lower=DOUBLE,
    vol_ma_20=DOUBLE,
    buy_flag=BOOLEAN,
    sell_flag=BOOLEAN,
    golden_cross=BOOLEAN,
    death_cross=BOOLEAN,
)
# Pages are compressed independently, so let doubles fill a 1 MB page for better compression.
_ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.page.row.count.limit": str(1 << 17),
}
# Indicator values rarely repeat, so disable dictionary encoding for those columns.
FEATURE_PARQUET_OPTIONS = _ZSTD_PARQUET_OPTIONS | {
    f"parquet.enable.dictionary#{name}": "false" for name in FEATURES.names[len(BARS) :]
}

MARKS = schema(ticker=STRING, mark=DATE)
TICKER_VERDICTS = schema(
    ticker=STRING,
    row_count=LONG,
    null_dates=LONG,
    duplicate_rows=LONG,
    invalid_closes=LONG,
    verdict=STRING,
)

DAILY_BARS = schema(schema(bar_id=LONG), BARS, fetched_at=TIMESTAMP)
UNADJUSTED_BARS = schema(DAILY_BARS, adj_close=DOUBLE)
DOWNLOADED_BARS = schema(schema(file_id=LONG, line_no=INT), BARS, fetched_at=TIMESTAMP)
FEED_FILES = schema(file_id=LONG, file_path=STRING, fetched_at=TIMESTAMP, body=STRING)
FEED_FRAMES = schema(
    row_id=LONG,
    bar_time=TIMESTAMP,
    cells=ArrayType(schema(field=STRING, ticker=STRING, amount=DOUBLE)),
)
STAGED_BARS = schema(line_id=LONG, batch_id=LONG, **dict.fromkeys(BARS.names, STRING))
CORPORATE_ACTIONS = schema(
    action_id=LONG, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE
)
TRADE_TICKS = schema(
    tick_id=LONG, ticker=STRING, traded_at=TIMESTAMP, price=DOUBLE, shares=LONG
)
LISTINGS = schema(
    ticker=STRING,
    company=STRING,
    venue=STRING,
    sector=STRING,
    peer_group_id=LONG,
    listed_on=DATE,
    delisted_on=DATE,
)
WATCHLISTS = schema(list_id=LONG, symbol=STRING, shares=LONG)
MARKET_CALENDAR = schema(date=DATE, is_open=BOOLEAN)
