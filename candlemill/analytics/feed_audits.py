"""Data quality audits of the feed, in addition to the checks that block a load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from candlemill.functions.compare import is_finite
from candlemill.functions.windows import cumulative_agg
from candlemill.operators.bars import keep_first_per_key, has_all_values
from candlemill.operators.ingest import explode_download_lines, is_valid_bar_line
from candlemill.schemas import BAR_KEY, BAR_VALUES, DELIVERY_ORDER

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _fetch_month() -> Column:
    return trunc(to_date("fetched_at"), "month").alias("fetch_month")


def _has_invalid_close() -> Column:
    return is_finite("close") & (col("close") <= 0)


def build_expectation_report(feed: DataFrame) -> DataFrame:
    """Report rows checked, failures and a sample failing row per fetch month and expectation.

    Every delivery after the first for a ticker and date fails ``key_unique``. Comparisons pass
    if an operand is missing, because ``values_present`` already reports that failure.
    """
    first_rows = keep_first_per_key(feed, DELIVERY_ORDER).select(
        "bar_id", lit(True).alias("is_first")
    )
    failure_conditions = {
        "date_present": isnull("date"),
        "key_unique": isnull("is_first"),
        "values_present": ~has_all_values(),
        "close_positive": _has_invalid_close(),
        "high_not_below_low": is_finite("high")
        & is_finite("low")
        & (col("high") < col("low")),
        "volume_not_negative": col("volume") < 0,
    }
    check_results = (
        struct(
            lit(name).alias("expectation"),
            count("*").alias("rows_checked"),
            count_if(failed).alias("failures"),
            F.min(when(failed, col("bar_id"))).alias("first_bar_id"),
        )
        for name, failed in failure_conditions.items()
    )
    return (
        feed.join(first_rows, "bar_id", "left")
        .groupBy(_fetch_month())
        .agg(array(*check_results).alias("findings"))
        .select("fetch_month", inline("findings"))
        .withColumn("passed", col("failures") == 0)
    )


def count_daily_violations(feed: DataFrame) -> DataFrame:
    """Count invalid and late-arriving rows per fetch day in a batch or streaming DataFrame.

    ``alert`` flags days with a violation that would block a load.
    """
    fetch_day = to_date("fetched_at")
    return (
        feed.groupBy(fetch_day.alias("fetch_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("date")).alias("null_dates"),
            count_if(~has_all_values()).alias("incomplete"),
            count_if(_has_invalid_close()).alias("invalid_closes"),
            count_if(col("date") < fetch_day).alias("late_rows"),
            F.max("date").alias("newest_date"),
        )
        .withColumn("alert", expr("null_dates > 0 OR invalid_closes > 0"))
    )


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Find bar keys delivered more than once. ``conflicting`` flags those with differing values."""
    variants = (
        feed.filter(isnotnull("date"))
        .groupBy(*BAR_KEY, *BAR_VALUES)
        .agg(
            count("*").alias("copies"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return (
        variants.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("variants"),
            (count("*") > 1).alias("conflicting"),
            F.min("first").alias("first_fetched_at"),
            F.max("last").alias("last_fetched_at"),
        )
        .filter("deliveries > 1")
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Count deliveries and estimate the distinct tickers and bars per fetch month.

    Only one HyperLogLog sketch per task and month is shuffled. ``bars_so_far`` merges the monthly
    sketches, so a bar that was delivered in several months counts once.
    """
    monthly = (
        feed.filter(isnotnull("date"))
        .groupBy(_fetch_month())
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _HLL_LG_CONFIG_K).alias("bars"),
        )
    )
    cumulative_sketch = cumulative_agg(
        hll_union_agg("bars"), Window.orderBy("fetch_month")
    )
    return monthly.withColumn("bars_so_far", cumulative_sketch).withColumns(
        {name: hll_sketch_estimate(name) for name in ("tickers", "bars", "bars_so_far")}
    )


def build_download_report(files: DataFrame) -> DataFrame:
    """Report the number of ``data_lines`` and the parsed ``bar_count`` for each download.

    Any non-blank, non-header line counts as data. The parser skips malformed lines, so this report
    is where dropped rows become visible. ``status`` is the first match among empty, bad_header,
    no_bars, lines_skipped and complete.
    """
    line, line_no = col("line"), col("line_no")
    has_content = line.rlike(r"[^ \t\r]")
    is_header = (line_no == 1) | (
        (line_no <= 3) & line.rlike("(?i)^ *(ticker|date) *,")
    )
    status = (
        when(~F.max(has_content), "empty")
        .when(F.max(isnull("layout")), "bad_header")
        .when(count_if(is_valid_bar_line()) == 0, "no_bars")
        .when(
            count_if(is_valid_bar_line()) < count_if(has_content & ~is_header),
            "lines_skipped",
        )
        .otherwise("complete")
    )
    return (
        explode_download_lines(files.fillna("", "body"))
        .groupBy("file_id", "ticker", "fetched_at")
        .agg(
            count_if(has_content & ~is_header).cast("int").alias("data_lines"),
            count_if(is_valid_bar_line()).alias("bar_count"),
            status.alias("status"),
        )
    )
