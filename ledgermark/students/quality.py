"""Data quality checks for issues that would distort the student reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import finite_or_null, safe_divide
from ledgermark.operators.keys import flag_first_occurrence
from ledgermark.schemas import STUDENT_COLUMNS
from ledgermark.sources.records import is_skipped, line_text


def exam_record_audit(students: DataFrame) -> DataFrame:
    """Return the count and share of records that are invalid, duplicated or misclassified by the reports, per rule."""
    hours = col("hours_studied")
    occurrences = col("copies")
    failure_conditions = {
        "hours_misbanded": hours.isNull() | (hours < 1),
        "attendance_range": ~col("attendance").between(0, 100),
        "sleep_range": ~col("sleep_hours").between(0, 24),
        "tutoring_negative": col("tutoring_sessions") < 0,
        "extracurricular_label": ~col("extracurricular_activities").isin("Yes", "No"),
        "teacher_label": ~col("teacher_quality").isin("Low", "Medium", "High"),
        "score_missing": finite_or_null("exam_score").isNull(),
    }
    failure_counts = {
        rule: when(condition, occurrences)
        for rule, condition in failure_conditions.items()
    } | {"repeated_row": occurrences - 1}
    distinct_df = students.groupBy(*STUDENT_COLUMNS).agg(F.count("*").alias("copies"))
    failure_totals = {
        rule: coalesce(F.sum(count), lit(0)) for rule, count in failure_counts.items()
    }
    per_rule_df = distinct_df.agg(
        *alias_columns(all_rows=F.sum(occurrences), **failure_totals)
    ).unpivot("all_rows", None, "rule", "failed_rows")
    return per_rule_df.select(
        "rule",
        "failed_rows",
        safe_divide("failed_rows", "all_rows").alias("failed_share"),
    )


def resent_exam_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find files that duplicate earlier deliveries. With no primary key, a load would count their students twice.

    A record is a duplicate if an earlier delivery has the same text at the same line number. This detects
    renamed or truncated files without pairwise file comparisons.
    """
    records_df = lines.filter(~is_skipped())
    records_df = records_df.select(
        "line_id", "file_name", concat_ws(":", "line_no", line_text()).alias("content")
    )
    file_counts_df = (
        flag_first_occurrence(records_df, "content", "line_id")
        .groupBy("file_name")
        .agg(
            *alias_columns(
                record_count=F.count("*"), copied_records=count_if(~col("is_first"))
            )
        )
    )
    file_shares_df = file_counts_df.withColumn(
        "copied_share", safe_divide("copied_records", "record_count")
    )
    return file_shares_df.filter(col("copied_share") >= min_share)
