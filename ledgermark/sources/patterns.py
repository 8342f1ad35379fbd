"""Regular expressions for CSV syntax and for the valid values of each declared type.

They also check widths, ranges and leap years, so a single match validates a whole line.
Quantifiers are possessive, which lets a field of any length match without recursion.
"""

import sys
from collections.abc import Sequence

from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, IntegerType

from ledgermark.schemas import Field

_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# A field either contains no quotes, or is fully quoted with embedded quotes doubled.
CELL_PATTERN = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'

# In a well-formed line with a comma appended, this captures each field without its outer quotes.
CELL_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_NON_LEAP_DAY = r"(?!0000)\d{4}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"


def well_formed_pattern(field_count: int) -> str:
    """Return a regex for a line with exactly ``field_count`` fields."""
    return rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN}){{{field_count - 1}}}+\z"


def type_pattern(data_type: DataType) -> str:
    """Return a regex for the type's literal syntax, ignoring numeric range. Dates must be valid calendar dates."""
    match data_type:
        case DateType():
            return f"(?:{_NON_LEAP_DAY}|{_LEAP_DAY})"
        case IntegerType():
            return r"[+-]?\d++"
        case DecimalType() | DoubleType():
            return r"[+-]?\d++(?:\.\d++)?"
    raise TypeError(f"Cannot load columns of type {data_type.simpleString()}")


def in_range_pattern(data_type: DataType) -> str:
    """Return ``type_pattern`` restricted to the type's range; a decimal must not overflow after rounding."""
    match data_type:
        case IntegerType():
            return rf"(?:\+?0*{_bounded_integer_pattern(2**31 - 1)}|-0*{_bounded_integer_pattern(2**31)})"
        case DecimalType(precision=precision, scale=scale):
            integer_digits = precision - scale
            return rf"[+-]?(?=\d)0*+(?!9{{{integer_digits}}}\.9{{{scale}}}[5-9])\d{{0,{integer_digits}}}+(?:\.\d++)?"
        case DoubleType():
            max_double = str(int(sys.float_info.max))
            return rf"[+-]?0*{_bounded_integer_pattern(int(max_double[:17]), len(max_double) - 17)}(?:\.\d++)?"
    return type_pattern(data_type)


def valid_record_pattern(fields: Sequence[Field]) -> str:
    """Return a regex for a line whose fields are all valid. Non-keys may be empty; non-strings may be space-padded."""
    cell_patterns = []
    for index, field in enumerate(fields):
        if field.width is not None:
            quantifier = f"{{{int(field.is_key)},{field.width}}}+"
            cell_patterns.append(f'(?:"(?:[^"]|""){quantifier}"|[^",]{quantifier})')
        else:
            value_pattern = (
                f"(?: *+{in_range_pattern(field.type)} *+){'' if field.is_key else '?'}"
            )
            cell_patterns.append(
                rf'(?<quote{index}>"?+){value_pattern}\k<quote{index}>'
            )
    # Atomic groups prevent backtracking into an already matched field when a later one fails.
    return (
        r"\A"
        + "".join(f"(?>{pattern},)" for pattern in cell_patterns[:-1])
        + rf"{cell_patterns[-1]}\z"
    )


def _bounded_integer_pattern(max_prefix: int, trailing_digits: int = 0) -> str:
    """Return a regex for non-negative integers up to ``max_prefix`` followed by ``trailing_digits`` arbitrary digits."""
    digits = str(max_prefix)
    length = len(digits) + trailing_digits
    smaller_prefix_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{length - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "(?:{})".format(
        "|".join(
            [
                rf"\d{{1,{length - 1}}}+",
                *smaller_prefix_patterns,
                rf"{digits}\d{{{trailing_digits}}}",
            ]
        )
    )
