"""Lossless encoding of deliveries to reduce shuffle size.

Shuffle compression relies on repeated bytes, so doubles and timestamps compress poorly. A value is
packed only if it round-trips bit for bit; all other values are shuffled unchanged.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    rint,
    shiftleft,
    shiftright,
    when,
)

from candlemill.functions.compare import all_of
from candlemill.schemas import PRICES

_DELTA_BITS = 13
_DELTA_LIMIT = 1 << (_DELTA_BITS - 1)
_DELTA_SHIFTS = {"open": 0, "high": _DELTA_BITS, "low": 2 * _DELTA_BITS}
_CLOSE_SHIFT = 3 * _DELTA_BITS
_CENTS_LIMIT = 1 << (63 - _CLOSE_SHIFT)

# Timestamp differences cannot overflow within this date range.
_PACKABLE_DATE_RANGE = (date(1900, 1, 1), date(2999, 12, 31))


def shuffle_packed(
    deliveries: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack, shuffle and unpack deliveries. ``shuffle`` must not depend on prices or fetch times."""
    dtypes = dict(deliveries.dtypes)
    packed = {}
    unpacked = {}
    if dtypes.get("fetched_at") == "timestamp_ntz" and dtypes.get("date") == "date":
        packed["_delay"] = _fetch_delay()
        unpacked["_delay"] = {"fetched_at": _start_of_day(col("date")) + col("_delay")}
    if all(dtypes.get(name) == "double" for name in PRICES):
        packed["_cents"] = _pack_prices()
        unpacked["_cents"] = _unpack_prices(col("_cents"))
    fallbacks, restored = {}, {}
    for packed_column, values in unpacked.items():
        for name, value in values.items():
            fallbacks[name] = when(isnull(packed_column), col(name))
            restored[name] = coalesce(name, value)

    # Keep rarely changing columns adjacent so they compress as a single run of bytes.
    df = deliveries.withColumns(packed).withColumns(fallbacks)
    column_order = dict.fromkeys(
        ("ticker", *fallbacks, "_delay", "volume", "_cents", "date", *dtypes)
    )
    df = df.select([name for name in column_order if name in df.columns])
    return shuffle(df).withColumns(restored).select(deliveries.columns)


def _pack_prices() -> Column:
    """Bit-pack the close and other prices' deltas, in cents, into a long; null unless lossless."""
    cents = {name: rint(col(name) * 100) for name in PRICES}
    packable_checks = [
        value.between(1, _CENTS_LIMIT - 1) & (value / 100 == col(name))
        for name, value in cents.items()
    ]
    packed = shiftleft(cents["close"].try_cast("long"), _CLOSE_SHIFT)
    for name, shift in _DELTA_SHIFTS.items():
        delta = cents[name] - cents["close"]
        packable_checks.append(F.abs(delta) < _DELTA_LIMIT)
        packed = packed.bitwiseOR(
            shiftleft((delta + _DELTA_LIMIT).try_cast("long"), shift)
        )
    return when(all_of(packable_checks), packed)


def _unpack_prices(packed: Column) -> dict[str, Column]:
    close = shiftright(packed, _CLOSE_SHIFT)
    deltas = {
        name: shiftright(packed, shift).bitwiseAND(2 * _DELTA_LIMIT - 1) - _DELTA_LIMIT
        for name, shift in _DELTA_SHIFTS.items()
    }
    return {"close": close / 100} | {
        name: (close + delta) / 100 for name, delta in deltas.items()
    }


def _fetch_delay() -> Column:
    """Return ``fetched_at`` minus the start of the bar's date, which is stable on a schedule."""
    min_date, max_date = map(lit, _PACKABLE_DATE_RANGE)
    day = col("date")
    fetched_at = col("fetched_at")
    in_range = day.between(min_date, max_date) & fetched_at.between(
        _start_of_day(min_date), _start_of_day(max_date)
    )
    return when(in_range, fetched_at - _start_of_day(day))


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")
