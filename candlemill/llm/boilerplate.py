"""Remove boilerplate lines that a site repeats on a large fraction of its pages.

Detection shuffles only line hash counts, pre-aggregated in each task, so neither large sites nor
very common lines cause skew. The lookup joined back to the pages stays small regardless of site
size: a site's boilerplate line count is bounded by its average lines per page divided by
``max_ratio``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    log2,
    nvl2,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.operators.skew import lookup_join
from candlemill.runtime import materialize, materialize_result

MAX_RATIO = 0.1
MIN_PAGES = 3

_PADDING = " \t\r\v\f"


def strip_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``doc_id``, ``host``, cleaned ``text``, ``n_lines`` and ``n_removed`` for each page.

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at
    least ``min_pages`` of them; the minimum keeps small sites from losing all their content. It is
    removed from all of that host's pages. Lines are split on line feeds, trimmed and compared by a
    64-bit hash. Blank lines and lines exactly at ``max_ratio`` are kept.

    Every row counts as a page, even if it is empty, null, a duplicate or missing an id. Null text
    stays null, and both null and empty text have zero lines. Pages with a null host keep all their
    lines. Text is never truncated, and empty input returns an empty DataFrame.
    """
    stripped_df = _filter_boilerplate_lines(pages, host, max_ratio, min_pages)
    return stripped_df.select(
        "row.doc_id",
        "host",
        _join_kept_lines().alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_removed"),
    )


def strip_boilerplate_from_pages(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Clean ``text`` as in :func:`strip_boilerplate`, preserving all rows and other columns."""
    stripped_df = _filter_boilerplate_lines(pages, host, max_ratio, min_pages)
    cleaned_row = col("row").withField("text", _join_kept_lines())
    return stripped_df.select(cleaned_row.alias("row")).select("row.*")


def _filter_boilerplate_lines(
    pages: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``row`` with its ``host``, ``lines`` and non-boilerplate lines (``kept``)."""
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    lines_df = pages.select(struct("*"), host, lines).toDF("row", "host", "lines")
    lines_df = lines_df.withColumn("host", col("host").cast("string"))
    boilerplate_df = materialize_result(
        lambda: _find_boilerplate_hashes(lines_df, max_ratio, min_pages)
    )
    row_bytes = octet_length("host") + 8 * size("template")
    joined_df = lookup_join(lines_df, boilerplate_df, ["host"], row_bytes, "row.doc_id")
    content_lines = F.filter(
        "lines", lambda line: ~_sorted_array_contains(_line_hash(line), col("template"))
    )
    return joined_df.withColumn("kept", nvl2("template", content_lines, "lines"))


def _find_boilerplate_hashes(
    lines_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return sorted boilerplate line hashes (``template``) for each ``host`` that has any."""
    with_host_df = lines_df.filter(isnotnull("host"))
    page_counts_df = materialize(
        with_host_df.groupBy("host")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    line_hashes = array_distinct(transform("lines", _line_hash))
    line_counts_df = (
        with_host_df.select("host", explode(line_hashes).alias("line"))
        .filter(col("line") != _line_hash(lit("")))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    joined_df = lookup_join(
        line_counts_df,
        page_counts_df,
        ["host"],
        octet_length("host") + 8,
        "line",
        "inner",
    )
    return (
        joined_df.filter(col("pages") / col("total") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("template"))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_PADDING)))


def _join_kept_lines() -> Column:
    return when(isnotnull("row.text"), array_join("kept", "\n"))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Binary search a non-empty ascending array, avoiding quadratic cost on long pages."""

    def search_step(state: Column, exponent: Column) -> Column:
        next_index = state["at"] + F.pow(lit(2), exponent).cast("int")
        can_advance = get(sorted_array, next_index) <= state["value"]
        return when(can_advance, state.withField("at", next_index)).otherwise(state)

    return aggregate(
        sequence(ceil(log2(size(sorted_array))), lit(0), lit(-1)),
        struct(value.alias("value"), lit(0).alias("at")).cast(
            "struct<value:long,at:int>"
        ),
        search_step,
        lambda state: get(sorted_array, state["at"]) == state["value"],
    )
