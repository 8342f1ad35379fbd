"""Date and time expressions, independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    rpad,
    split_part,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from ledgermark.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000

# English month names, in calendar order.
MONTH_NAMES = "January February March April May June July August September October November December"
_LONGEST_MONTH_NAME = 9


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), as_column(index))


def month_name(month_number: ColumnOrName, pad: bool = True) -> Column:
    """Return the English name of month 1 to 12, right-padded with spaces to nine characters if ``pad`` is true."""
    name = split_part(lit(MONTH_NAMES), lit(" "), as_column(month_number))
    return rpad(name, _LONGEST_MONTH_NAME, " ") if pad else name


def time_bucket(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the index of the ``hours``-long bucket containing a timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(hours * MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, 1) * MICROS_PER_HOUR)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 24).cast("int"))
