"""Strict parsing and validation of input CSV lines against field definitions.

Spark's CSV reader is too permissive for ingestion: it repairs malformed quoting, ignores string widths, and
accepts ``2021-7-4`` or ``1e3``. Here a single regex match classifies each line as valid or invalid. Only
valid lines are then cast, and only invalid lines are validated field by field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    url_encode,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.labels import case_when
from ledgermark.schemas import LINE_COLUMNS, Field
from ledgermark.sources import patterns

QUARANTINE_COLUMNS = (*LINE_COLUMNS, "reason", "faults")


def line_text() -> Column:
    """Return a line table's ``raw_line`` without its trailing carriage return, if any."""
    return expr(
        "IF(endswith(raw_line, chr(13)), left(raw_line, length(raw_line) - 1), raw_line)"
    )


def is_skipped() -> Column:
    """Return whether a row of a line table is a header or an empty line."""
    return (col("line_no") == 1) | col("raw_line").isin("", "\r")


def is_valid(fields: Sequence[Field]) -> Column:
    """Return whether a line has exactly the declared fields and all of them are valid."""
    return line_text().rlike(patterns.valid_record_pattern(fields))


def undouble_quotes(content: Column) -> Column:
    """Unescape the doubled quotes in the content of a quoted field."""
    return replace(content, lit('""'), lit('"'))


def extract_first_field() -> Column:
    """Extract and unquote the first field of a well-formed line, without splitting the rest."""
    line = col("raw_line")
    quoted_content = undouble_quotes(
        regexp_extract(line, rf"\A{patterns.CELL_CONTENT_PATTERN}", 1)
    )
    return when(line.startswith('"'), quoted_content).otherwise(
        substring_index(line, ",", 1)
    )


def parse_typed_records(valid_lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse valid lines and add their fields as typed columns. Empty fields become null; strings are not trimmed."""
    typed_columns = {
        field.name: col(field.name).try_cast(field.type)
        for field in fields
        if not field.width
    }
    return _with_raw_fields(valid_lines, fields).withColumns(typed_columns)


def parse_text_records(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the lines that have the declared field count into string columns, without validating the values."""
    return _with_raw_fields(
        lines.filter(~is_skipped() & _has_field_count(len(fields))), fields
    )


def with_validation_errors(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the quarantine columns: ``faults``, the line's validation errors, and ``reason``, the same as one string.

    Each error pairs a ``column_name`` with ``missing_key``, ``too_long``, ``unparsable`` or ``out_of_range``. Invalid
    quoting or a wrong field count produces a single ``malformed`` error with a null column name.
    """
    field_results = transform(
        _split_fields(), lambda cell, index: _validate_field(cell, index, fields)
    )
    field_errors = F.filter(field_results, lambda result: result.reason.isNotNull())
    line_errors = array(
        struct(
            *alias_columns(
                column_name=lit(None).cast("string"), reason=lit("malformed")
            )
        )
    )
    errors = when(_has_field_count(len(fields)), field_errors).when(
        col("raw_line").isNotNull(), line_errors
    )
    error_messages = transform(
        "faults", lambda error: concat_ws(": ", error.column_name, error.reason)
    )
    return lines.withColumn("faults", errors).withColumn(
        "reason", array_join(error_messages, "; ")
    )


def parse_and_validate(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply ``parse_typed_records`` where ``is_loaded`` is true and ``with_validation_errors`` where false, in one scan."""
    is_loaded = col("is_loaded")
    line = col("_line")
    renamed_df = lines.withColumnRenamed("raw_line", "_line")
    typed_df = parse_typed_records(
        renamed_df.withColumn("raw_line", when(is_loaded, line)), fields
    )
    validated_df = with_validation_errors(
        typed_df.withColumn("raw_line", when(~is_loaded, line)), fields
    )
    return validated_df.withColumn("raw_line", line).drop("_line")


def _validate_field(cell: Column, index: Column, fields: Sequence[Field]) -> Column:
    """Validate a cell against the field at ``index``; return its ``column_name`` and a ``reason``, null if valid."""

    def get_field_attribute(attribute: str) -> Column:
        return get(lit([getattr(field, attribute) for field in fields]), index)

    def matches(pattern: str) -> Column:
        return cell.rlike(rf"\A *+{pattern} *+\z")

    cases = [
        (cell == "", when(get_field_attribute("is_key"), "missing_key")),
        (length(cell) > get_field_attribute("width"), "too_long"),
    ]
    for data_type in dict.fromkeys(field.type for field in fields if not field.width):
        has_type = index.isin(
            [i for i, field in enumerate(fields) if field.type == data_type]
        )
        reason = when(
            matches(patterns.type_pattern(data_type)), "out_of_range"
        ).otherwise("unparsable")
        cases.append(
            (has_type & ~matches(patterns.in_range_pattern(data_type)), reason)
        )
    return struct(
        *alias_columns(column_name=get_field_attribute("name"), reason=case_when(cases))
    )


def _has_field_count(field_count: int) -> Column:
    return line_text().rlike(patterns.well_formed_pattern(field_count))


def _split_fields() -> Column:
    """Split a well-formed line into an array of unquoted fields."""
    contents = regexp_extract_all(
        concat(line_text(), lit(",")), lit(patterns.CELL_CONTENT_PATTERN), 1
    )
    return transform(contents, undouble_quotes)


def _with_raw_fields(
    well_formed_lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Add each field as a string column using Spark's CSV parser, which is exact and fast on well-formed lines.

    The parser reserves U+0000 and U+FFFF, so the rare line containing either is percent-encoded before parsing.
    """
    line = line_text()
    encoded_line = replace(
        replace(url_encode(line), lit("%2C"), lit(",")), lit("%22"), lit('"')
    )
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    parsed_df = well_formed_lines.withColumn(
        "_encoded", line.contains("\x00") | line.contains("\uffff")
    ).withColumn(
        "_texts",
        from_csv(
            when(col("_encoded"), encoded_line).otherwise(line),
            string_schema,
            {"escape": '"'},
        ),
    )
    field_exprs = [
        f"IF(_encoded, url_decode(_texts.{name}), _texts.{name}) AS {name}"
        for name, *_ in fields
    ]
    return parsed_df.selectExpr(*well_formed_lines.columns, *field_exprs)
