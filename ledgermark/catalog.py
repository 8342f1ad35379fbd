"""Query registry, and the reference DuckDB SQL that tests compare the queries against."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from ledgermark.customers import queries as customer_queries
from ledgermark.orders import queries as order_queries
from ledgermark.plans import queries as job_queries
from ledgermark.streaming import queries as stream_queries
from ledgermark.students import queries as student_queries

_MODULES = (
    order_queries,
    customer_queries,
    student_queries,
    job_queries,
    stream_queries,
)

# Every query takes a SparkSession and the directory containing the input tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent to a query, or None if the query has no SQL equivalent.

    Reads ``sql/NAME.sql`` from the query's package and expands each ``{{other}}`` placeholder into a subquery
    containing that query's SQL.
    """
    for module in _MODULES:
        sql_file = files(module.__package__) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{get_equivalent_sql(match[1])})",
                template,
            )
    return None
