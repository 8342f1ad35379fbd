"""Expressions that map values and ranges to labels."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from ledgermark.functions.columns import ColumnOrName, as_column


class Band(NamedTuple):
    """A labelled range with inclusive bounds."""

    low: float
    high: float
    label: str


def case_when(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's result, or ``default``."""
    if not cases:
        return lit(default)
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def label_values(
    value: ColumnOrName, labels: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a value to its label. Unmapped values and nulls get ``default``."""
    column = as_column(value)
    return case_when([(column == key, label) for key, label in labels.items()], default)


def bin_ranges(
    value: ColumnOrName, bands: Sequence[Band], default: str | None = None
) -> Column:
    """Return the label of the first band containing the value. Unmatched values and nulls get ``default``."""
    column = as_column(value)
    return case_when(
        [(column.between(low, high), label) for low, high, label in bands], default
    )
