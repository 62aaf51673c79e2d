"""Floating-point comparisons with an absolute tolerance.

Two mathematically equal averages can differ in their last bit, which would trigger a signal on a
flat series. Values within ``TOLERANCE`` of each other are therefore treated as equal.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl

TOLERANCE = 1e-9


def above(left: Column, right: Column | float) -> Column:
    """Check ``left > right`` by more than the tolerance; null if either operand is null."""
    return left - right > TOLERANCE


def is_below(left: Column, right: Column | float) -> Column:
    """Check ``left < right`` by more than the tolerance; null if either operand is null."""
    return left - right < -TOLERANCE


def approx_equal(left: Column, right: Column | float) -> Column:
    """Check ``left = right`` within the tolerance; null if either operand is null."""
    return F.abs(left - right) <= TOLERANCE


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null, evaluating ``number`` only once.

    Modulo infinity leaves finite values unchanged and turns non-finite values into NaN.
    """
    return nanvl(number % math.inf, lit(None))
