"""The four standard student reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, dense_rank

from ledgermark.functions.columns import ascending, descending
from ledgermark.functions.labels import Band, bin_ranges
from ledgermark.operators.exact_mean import compute_exact_mean
from ledgermark.operators.ranking import top_k

# Columns that rankings expose instead of the score, in tie-breaking order.
HABIT_COLUMNS = ("attendance", "hours_studied", "sleep_hours", "tutoring_sessions")

# Bands of weekly study hours. Zero, negative and null hours also fall into the last band.
STUDY_BANDS = (
    Band(1, 5, "1-5 hours"),
    Band(6, 10, "6-10 hours"),
    Band(11, 15, "11-15 hours"),
)
LAST_STUDY_BAND = "16+ hours"

LEADERBOARD_SIZE = 30


def study_band(
    bands: Sequence[Band] = STUDY_BANDS, default: str = LAST_STUDY_BAND
) -> Column:
    """Bin ``hours_studied`` into a ``hours_studied_range`` column."""
    return bin_ranges("hours_studied", bands, default).alias("hours_studied_range")


def score_by_study_hours(
    students: DataFrame, above: int = 10, extracurricular: str = "Yes"
) -> DataFrame:
    """Return the mean score by weekly study hours, ordered by hours descending.

    Only students with the given ``extracurricular`` value who study more than ``above`` hours are included.
    """
    is_included = (col("extracurricular_activities") == extracurricular) & (
        col("hours_studied") > above
    )
    means_df = (
        students.filter(is_included)
        .groupBy("hours_studied")
        .agg(avg("exam_score").alias("avg_exam_score"))
    )
    return means_df.orderBy(descending("hours_studied"))


def score_by_study_band(
    students: DataFrame,
    bands: Sequence[Band] = STUDY_BANDS,
    default: str = LAST_STUDY_BAND,
) -> DataFrame:
    """Return the mean score per band of weekly study hours, highest first."""
    means_df = students.groupBy(study_band(bands, default)).agg(
        avg("exam_score").alias("avg_exam_score")
    )
    return means_df.orderBy(
        descending("avg_exam_score") + ascending("hours_studied_range")
    )


def get_top_students(students: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the habits and score of the top ``k`` students, cutting off ties at ``k``. Null scores sort first."""
    return top_k(
        students.select(*HABIT_COLUMNS, "exam_score"), "exam_score", k, HABIT_COLUMNS
    )


def exam_leaderboard(students: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the habits and dense rank of the top ``k`` students, omitting their scores.

    A rank depends only on higher scores, so ranking after the limit still gives the global rank while the
    window processes only ``k`` rows.
    """
    rank = dense_rank().over(Window.orderBy(descending("exam_score"))).cast("bigint")
    leaderboard_df = get_top_students(students, k).select(
        *HABIT_COLUMNS, rank.alias("exam_rank")
    )
    return leaderboard_df.orderBy(ascending("exam_rank", *HABIT_COLUMNS))


def score_by_tutoring(students: DataFrame) -> DataFrame:
    """Return the exact mean of finite scores per number of tutoring sessions, to two decimals, highest first.

    The mean is null if the group has no finite scores or the result has more than 16 integer digits.
    """
    means_df = compute_exact_mean(
        students, ["tutoring_sessions"], "exam_score", "avg_exam_score"
    )
    return means_df.orderBy(
        descending("avg_exam_score") + ascending("tutoring_sessions")
    )


STANDARD_REPORTS = (
    score_by_study_hours,
    score_by_study_band,
    exam_leaderboard,
    score_by_tutoring,
)
