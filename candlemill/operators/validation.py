"""The three data quality checks that a batch must pass before it is loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)

PASSED = "passed"

# Maps each failure verdict to its violation count column, in evaluation order.
CHECKS = {
    "null_date": "null_dates",
    "duplicate_key": "duplicate_rows",
    "invalid_close": "invalid_closes",
}


@dataclass(frozen=True)
class ValidationResult:
    """Validation counts and verdict for one batch."""

    row_count: int
    ticker_count: int
    null_dates: int
    duplicate_rows: int
    invalid_closes: int
    verdict: str

    @property
    def passed(self) -> bool:
        return self.verdict == PASSED


class BatchRejected(ValueError):
    """Raised when a batch fails validation. ``check.verdict`` names the first failed check."""

    def __init__(self, result: ValidationResult):
        violation_count = getattr(result, CHECKS[result.verdict])
        super().__init__(
            f"{result.verdict} in {violation_count} of {result.row_count} rows"
        )
        self.check = result


def build_validation_report(df: DataFrame, group_col: str) -> DataFrame:
    """Return the row count, violation counts and ``verdict`` for each value of ``group_col``.

    Duplicate keys are counted within each group, and null keys are treated as equal. A null close
    is allowed, and other prices are not checked.

    Each task packs its dates into 64-day bitmasks, so the shuffle has far fewer rows than there
    are keys.
    """
    epoch_day = unix_date("date")
    block = shiftright(epoch_day, 6).alias("block")
    bit_index = zeroifnull(epoch_day.bitwiseAND(63))
    block_stats = df.groupBy(*dict.fromkeys((group_col, "ticker")), block).agg(
        count("*").alias("rows"),
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
            "days"
        ),
        count_if(col("close") <= 0).alias("invalid"),
    )
    counts = block_stats.groupBy(group_col).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull("block"), col("rows")).otherwise(0)).alias("null_dates"),
        F.sum(col("rows") - bit_count("days")).alias("duplicate_rows"),
        F.sum("invalid").alias("invalid_closes"),
    )
    return _with_verdict(counts)


def validate_batch(batch: DataFrame) -> ValidationResult:
    """Run all checks on a batch in a single pass."""
    return summarize_validation_report(build_validation_report(batch, "ticker"))


def summarize_validation_report(ticker_report: DataFrame) -> ValidationResult:
    """Aggregate a per-ticker report from :func:`build_validation_report` into a batch result."""
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("row_count", *CHECKS.values())
    )
    totals = ticker_report.agg(count("*").alias("ticker_count"), *counts)
    return ValidationResult(**_with_verdict(totals).first().asDict())


def require_valid(batch: DataFrame) -> ValidationResult:
    """Validate a batch before loading and raise :class:`BatchRejected` if it fails."""
    result = validate_batch(batch)
    if not result.passed:
        raise BatchRejected(result)
    return result


def _with_verdict(counts: DataFrame) -> DataFrame:
    failures = (
        when(col(count_col) > 0, verdict) for verdict, count_col in CHECKS.items()
    )
    return counts.withColumn("verdict", coalesce(*failures, lit(PASSED)))
