"""Strict parsers for feed strings. Malformed input returns null and never raises.

Spark's built-in casts are too lenient for prices: they accept ``12.5d``, ``0x1p3``, ``inf`` and
``2025-1``. Each parser here validates the format before casting.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    rint,
    rtrim,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from candlemill.functions.compare import finite_or_null

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"^[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_SHORT_INTEGER = r"^[+-]?[0-9]{1,18}(?:\.0*+)?\z"


def ascii_upper(text: Column | str) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing time or time zone."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE), substring(trimmed, 1, 10).try_cast("date"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal, such as ``+5``, ``5.``, ``.5`` or ``5e-1``, as a double."""
    trimmed = trim(text)
    return finite_or_null(when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double")))


def parse_whole_number(text: Column | str) -> Column:
    """Parse an integer-valued decimal, such as ``100``, ``100.0`` or ``1.25e6``, as a long.

    Returns null if the value is fractional or overflows 64 bits. The fractional check uses the
    digits directly, because a double loses integer precision beyond 2**53.
    """
    trimmed = trim(text)
    integer, fraction, exponent = (
        regexp_extract(trimmed, _DECIMAL, idx) for idx in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer, fraction), lit("0")))
    decimal_pos = length(integer) + when(exponent == "", 0.0).otherwise(
        exponent.try_cast("double")
    )
    is_integer = (num_digits <= decimal_pos) & (
        F.abs(trimmed.try_cast("double")) < 1e19
    )
    return (
        when(
            trimmed.rlike(_SHORT_INTEGER),
            substring_index(trimmed, ".", 1).try_cast("long"),
        )
        .when(~trimmed.rlike(_DECIMAL), None)
        .when(num_digits == 0, 0)
        .when(is_integer, trimmed.try_cast("decimal(38, 0)").try_cast("long"))
    )


def to_long_or_null(value: Column) -> Column:
    """Cast a double to a long, returning null if it is fractional or out of range."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return when(in_range & (value == rint(value)), value.try_cast("long"))
