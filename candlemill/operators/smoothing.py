"""The exponential moving average recurrence, implemented with window expressions.

``y[t] = decay * y[t-1] + x[t]`` unrolls to ``decay**t * sum(x[k] / decay**k)``: a cumulative sum,
which Spark evaluates in constant time per row without leaving the JVM. The divisor would underflow
on a long series, so the sum is computed in blocks, each starting from the value carried over from
the preceding blocks.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, floor, lit, when

from candlemill.functions.windows import DAILY_SERIES, SeriesSpec, cumulative_agg

_MIN_BLOCK_WEIGHT = 1e-120
_SMALLEST_DOUBLE = math.ulp(0.0)


class DecayRecurrence(NamedTuple):
    """The input ``x`` of a recurrence, which must not be null, and its per-row decay factor."""

    value: Column
    decay: float


def span_decay(span: int) -> float:
    """Return the decay factor of an exponential average with smoothing factor ``2 / (span + 1)``."""
    return (span - 1) / (span + 1)


def decay_horizon(decay: float, tolerance: float = 0.0) -> int:
    """Return the number of rows until a weight decays to ``tolerance`` (by default, underflows)."""
    return math.ceil(math.log(max(tolerance, _SMALLEST_DOUBLE), decay))


def with_decayed_sums(
    df: DataFrame,
    recurrences: Mapping[str, DecayRecurrence],
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add one column per recurrence: ``y[t] = decay * y[t-1] + value[t]``, starting from zero."""
    if not all(0 < spec.decay < 1 for spec in recurrences.values()):
        raise ValueError(
            "a decay must lie strictly between 0 and 1, so a span must exceed 1"
        )
    block_size = min(
        int(math.log(_MIN_BLOCK_WEIGHT, spec.decay)) for spec in recurrences.values()
    )
    block_window = Window.partitionBy(*series.keys, "_block").orderBy("_step")
    lookback_blocks = math.ceil(
        max(decay_horizon(spec.decay) for spec in recurrences.values()) / block_size
    )
    lookback_window = (
        Window.partitionBy(*series.keys)
        .orderBy("_block")
        .rangeBetween(-lookback_blocks, -1)
    )

    row_number = F.row_number().over(series.window())
    weight_cols = {name: f"_weight_of_{name}" for name in recurrences}
    scaled_df = (
        df.withColumns(
            {"_block": floor(row_number / block_size), "_step": row_number % block_size}
        )
        .withColumns(
            {
                weight_cols[name]: F.pow(spec.decay, "_step")
                for name, spec in recurrences.items()
            }
        )
        .withColumns(
            {
                name: cumulative_agg(
                    F.sum(spec.value / col(weight_cols[name])), block_window
                )
                for name, spec in recurrences.items()
            }
        )
    )
    return scaled_df.withColumns(
        {
            name: (
                col(name)
                + _block_carryover(col(name), spec.decay, block_size, lookback_window)
            )
            * col(weight_cols[name])
            for name, spec in recurrences.items()
        }
    ).drop("_block", "_step", *weight_cols.values())


def _block_carryover(
    scaled_sum: Column, decay: float, block_size: int, lookback_window: WindowSpec
) -> Column:
    """Apply the recurrence to the totals of the preceding blocks that still have nonzero weight."""
    block_totals = collect_list(when(col("_step") == block_size - 1, scaled_sum))
    return aggregate(
        block_totals.over(lookback_window),
        lit(0.0),
        lambda acc, total: (acc + total) * decay**block_size,
    )
