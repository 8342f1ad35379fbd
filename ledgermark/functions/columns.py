"""Helpers for column arguments and sort orders.

Every report treats null as larger than any value, whereas Spark treats it as smaller. This affects
ranks as well as row order, so all sorting goes through ``ascending`` and ``descending``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort keys, with NaN and then null last."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: ColumnOrName) -> list[Column]:
    """Return descending sort keys, with null and then NaN first."""
    return [desc_nulls_first(column) for column in columns]
