"""Student ranks, percentiles and top-student profiles. No output exposes an individual score."""

from pyspark.sql import DataFrame

from ledgermark.functions.numbers import finite_or_null, is_finite
from ledgermark.operators.profile import compute_value_ranges
from ledgermark.operators.quantiles import with_group_percentile
from ledgermark.operators.ranking import with_global_rank
from ledgermark.students.reports import (
    HABIT_COLUMNS,
    LEADERBOARD_SIZE,
    get_top_students,
)


def exam_rank_all(students: DataFrame) -> DataFrame:
    """Return each student's habits and global dense rank. Null scores rank first, as on the leaderboard."""
    ranked_df = with_global_rank(
        students.select(*HABIT_COLUMNS, "exam_score"),
        "exam_score",
        "exam_rank",
        dense=True,
    )
    return ranked_df.drop("exam_score")


def exam_percentile_by_school_type(students: DataFrame) -> DataFrame:
    """Return each student's percentile within their school type.

    This is the percentage of students who scored the same or lower, or null if the score is null or non-finite.
    """
    scores_df = students.select(
        "school_type", *HABIT_COLUMNS, finite_or_null("exam_score").alias("score")
    )
    return with_group_percentile(
        scores_df, ["school_type"], "score", "exam_percentile"
    ).drop("score")


def top_students_profile(students: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the range of each habit among the top ``k`` students with a finite score."""
    cleaned_df = students.filter(is_finite("exam_score")).withColumns(
        {name: finite_or_null(name) for name in HABIT_COLUMNS}
    )
    return compute_value_ranges(
        get_top_students(cleaned_df, k), HABIT_COLUMNS
    ).withColumnRenamed("values", "students")
