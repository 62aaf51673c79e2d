"""Window frames over price series. Frames are row-based, so missing days are never filled."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lag, row_number, when

from candlemill.functions.compare import null_to_false


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys, ordering columns and price column of a time series.

    Each series is sorted in a single task. That is safe for daily bars, which have one row per
    date; longer series are first split into chunks by :mod:`candlemill.operators.long_series`.
    """

    keys: tuple[str, ...] = ("ticker",)
    order: tuple[str, ...] = ("date",)
    price: str = "close"

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


DAILY_SERIES = SeriesSpec()


def rolling_agg(agg_expr: Column, window_size: int, window: WindowSpec) -> Column:
    """Aggregate over the last ``window_size`` rows, returning null until the window is full."""
    is_full = row_number().over(window) >= window_size
    return when(
        is_full, agg_expr.over(window.rowsBetween(1 - window_size, Window.currentRow))
    )


def cumulative_agg(agg_expr: Column, window: WindowSpec) -> Column:
    """Aggregate over the current row and all preceding rows."""
    return agg_expr.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def preceding_agg(agg_expr: Column, window: WindowSpec) -> Column:
    """Aggregate over all preceding rows, excluding the current row."""
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def partition_agg(agg_expr: Column, window: WindowSpec) -> Column:
    """Aggregate over the whole partition, in the same pass as the window's other frames."""
    return agg_expr.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def turns_true(condition: Column, window: WindowSpec) -> Column:
    """Flag rows where ``condition`` is true and was false (not null) on the previous row."""
    return null_to_false(condition & ~lag(condition).over(window))
