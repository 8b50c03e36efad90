"""Strict parsing of numeric strings.

Only plain ASCII decimals are accepted: digits with an optional sign, fractional part and surrounding spaces. Spark's
built-in casts also accept ``2e5``, ``NaN`` and ``1d``, which are data entry errors in loan data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def _when_plain_decimal(text: Column | str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(_PLAIN_DECIMAL)), value)


def to_double(text: Column | str) -> Column:
    """Parse a plain decimal as a double. Returns null on invalid input or overflow."""
    value = F.trim(text).try_cast("double")
    # Strings of up to 308 bytes cannot overflow, so skip the finiteness check to avoid parsing them twice.
    return _when_plain_decimal(
        text, F.when((F.octet_length(text) <= 308) | is_finite(value), value)
    )


def to_int(text: Column | str) -> Column:
    """Parse a plain decimal as an int, truncating the fraction. Returns null on invalid input or overflow."""
    return _when_plain_decimal(text, F.substring_index(text, ".", 1).try_cast("int"))


def to_bigint(text: Column | str) -> Column:
    """Parse a plain decimal as a bigint, with the same rules as :func:`to_int`."""
    return _when_plain_decimal(text, F.substring_index(text, ".", 1).try_cast("bigint"))


def has_fraction(text: Column | str) -> Column:
    """Check whether a plain decimal has a non-zero fractional part."""
    return F.rlike(text, F.lit(r"\.0*[1-9]"))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = F.col(col_name).cast("double")
    return F.when(is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without precision loss. Returns null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))
