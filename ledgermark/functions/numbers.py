"""Floating-point helpers that accept any double, including NaN, infinities and very large values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, lit, pmod, try_divide, when

from ledgermark.functions.columns import ColumnOrName, as_column

# Doubles below this magnitude fit in a long; larger ones have no fractional part to round.
_LONG_RANGE = 2.0**62


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_down(value: ColumnOrName, step: int = 1) -> Column:
    """Round down to a multiple of ``step``. Returns a double, or null if the value is not finite."""
    number = as_column(value).cast("double")
    floored = floor(number)
    multiple = floored if step == 1 else floored - pmod(floored, lit(step))
    return when(F.abs(number) < _LONG_RANGE, multiple.cast("double")).when(
        is_finite(number), number
    )


def format_as_integer(value: ColumnOrName) -> Column:
    """Format an integer-valued double as a string with no decimal places or scientific notation."""
    number = as_column(value)
    return when(F.abs(number) < _LONG_RANGE, number.cast("bigint").cast("string")).when(
        number.isNotNull(), format_string("%.0f", number)
    )
