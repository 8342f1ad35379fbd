"""Exam score aggregations over multi-factor student groups. Only finite scores are included."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import (
    format_as_integer,
    is_finite,
    safe_divide,
    round_down,
)
from ledgermark.operators.joins import join_on
from ledgermark.operators.quantiles import (
    compute_mean_and_median,
    get_top_percent_threshold,
)
from ledgermark.operators.summaries import cube
from ledgermark.sources.scratch import checkpoint
from ledgermark.students.reports import study_band

HOURS_PER_WEEK = 168

CUBE_DIMENSIONS = (
    "school_type",
    "parental_education_level",
    "internet_access",
    "teacher_quality",
)

# Traits used to build combinations, mapped to their bin width (None for categorical traits).
TRAIT_BIN_WIDTHS = {
    "attendance": 10,
    "extracurricular_activities": None,
    "hours_studied": 5,
    "sleep_hours": 1,
    "teacher_quality": None,
    "tutoring_sessions": 1,
}


def extracurricular_score_gap(students: DataFrame) -> DataFrame:
    """Return the mean score gap (with minus without extracurriculars) and its standard error per study band."""
    extracurricular = col("extracurricular_activities")
    yes_score, no_score = (
        when(extracurricular == label, col("exam_score")) for label in ("Yes", "No")
    )
    std_error = sqrt(
        safe_divide(var_samp(yes_score), count(yes_score))
        + safe_divide(var_samp(no_score), count(no_score))
    )
    grouped_by_band = students.filter(
        is_finite("exam_score") & extracurricular.isin("Yes", "No")
    ).groupBy(study_band())
    return grouped_by_band.agg(
        *alias_columns(
            students_yes=count(yes_score),
            students_no=count(no_score),
            avg_yes=avg(yes_score),
            avg_no=avg(no_score),
            score_gap=avg(yes_score) - avg(no_score),
            gap_std_error=std_error,
        )
    )


def study_hours_returns(students: DataFrame, bin_width: int = 5) -> DataFrame:
    """Return the marginal score gain per study hour from each ``bin_width``-hour band to the next.

    The bands cover all 168 hours of a week, exposing diminishing returns within the standard "16+ hours" band.
    """
    hours = col("hours_studied")
    score = col("exam_score")
    band_stats_df = (
        students.filter(is_finite(score) & hours.between(0, HOURS_PER_WEEK))
        .groupBy((hours - hours % bin_width).alias("hours_from"))
        .agg(
            *alias_columns(
                students=count("*"),
                avg_hours=avg(hours),
                avg_exam_score=avg(score),
                noise=var_samp(score),
            )
        )
    )
    band_window = Window.orderBy("hours_from")
    hours_delta, score_delta = (
        col(name) - lag(name).over(band_window)
        for name in ("avg_hours", "avg_exam_score")
    )
    variance_of_mean = safe_divide("noise", "students")
    std_error = sqrt(variance_of_mean + lag(variance_of_mean).over(band_window))
    gain_columns = {
        "gain_per_hour": safe_divide(score_delta, hours_delta),
        "gain_std_error": safe_divide(std_error, hours_delta),
    }
    return band_stats_df.withColumns(gain_columns).drop("noise")


def score_by_attendance_and_sleep(students: DataFrame) -> DataFrame:
    """Return the mean and exact median score by attendance, sleep and teacher quality.

    Out-of-range attendance and sleep values are grouped as null.
    """
    attendance_bin = when(
        col("attendance").between(0, 100), round_down("attendance", 10).cast("int")
    )
    sleep_bin = when(
        col("sleep_hours").between(0, 24), round_down("sleep_hours").cast("int")
    )
    binned_df = students.filter(is_finite("exam_score")).select(
        *alias_columns(attendance_from=attendance_bin, sleep_from=sleep_bin),
        "teacher_quality",
        "exam_score",
    )
    stats_df = compute_mean_and_median(
        binned_df, ["attendance_from", "sleep_from", "teacher_quality"], "exam_score"
    )
    return stats_df.withColumnsRenamed(
        {"size": "students", "mean": "avg_exam_score", "median": "median_exam_score"}
    )


def score_group_cube(students: DataFrame) -> DataFrame:
    """Return a cube of mean scores over school type, parental education, internet access and teacher quality."""
    scored_df = students.filter(is_finite("exam_score"))
    cube_df = cube(
        scored_df, CUBE_DIMENSIONS, students=count("*"), points=F.sum("exam_score")
    )
    return cube_df.withColumn("avg_exam_score", safe_divide("points", "students")).drop(
        "points"
    )


def tutoring_effect_matched(students: DataFrame) -> DataFrame:
    """Return the mean score gain over matched untutored students for each number of tutoring sessions.

    Students are matched on family income, teacher quality and a five-point bin of previous scores.
    Strata are aggregated before the join, which avoids pairing individual students.
    """
    match_keys = ["family_income", "teacher_quality", "earlier_from"]
    sessions = col("tutoring_sessions")
    group_size = col("size")
    strata_df = checkpoint(
        students.filter(
            is_finite("exam_score") & is_finite("previous_scores") & (sessions >= 0)
        )
        .withColumn("earlier_from", round_down("previous_scores", 5))
        .groupBy(*match_keys, sessions)
        .agg(*alias_columns(size=count("*"), mean=avg("exam_score")))
    )
    control_df = strata_df.filter(sessions == 0).select(
        *match_keys, col("mean").alias("untutored_mean")
    )
    joined_df = join_on(strata_df.filter(sessions > 0), control_df, match_keys, "left")
    matched_count = F.sum(
        when(col("untutored_mean").isNotNull(), group_size).otherwise(0)
    )
    total_gain = F.sum(group_size * (col("mean") - col("untutored_mean")))
    return joined_df.groupBy(sessions).agg(
        *alias_columns(
            students=F.sum(group_size),
            matched_students=matched_count,
            avg_gain=safe_divide(total_gain, matched_count),
        )
    )


def high_score_combinations(
    students: DataFrame,
    top_percent: int = 10,
    support_denominator: int = 200,
    max_traits: int = 3,
) -> DataFrame:
    """Return trait combinations with support of at least ``1 / support_denominator`` and their top-score lift.

    A student is a top scorer if fewer than ``top_percent`` percent score higher. Students are pre-aggregated
    by all traits, so only those counts are expanded into grouping sets.
    """
    scored_df = students.filter(is_finite("exam_score"))
    is_top = col("exam_score") >= get_top_percent_threshold(
        scored_df, "exam_score", top_percent
    )
    binned_traits = [
        round_down(name, width).alias(name) if width else col(name)
        for name, width in TRAIT_BIN_WIDTHS.items()
    ]
    trait_counts_df = checkpoint(
        scored_df.select(*binned_traits, is_top.alias("is_top"))
        .groupBy(*TRAIT_BIN_WIDTHS)
        .agg(*alias_columns(students=count("*"), top_students=count_if("is_top")))
    )
    count_aggs = alias_columns(
        students=F.sum("students"), top_students=F.sum("top_students")
    )
    totals = trait_counts_df.agg(struct(*count_aggs)).scalar()

    grouping_sets = [
        subset
        for size in range(max_traits)
        for subset in combinations(TRAIT_BIN_WIDTHS, size + 1)
    ]
    num_traits = len(TRAIT_BIN_WIDTHS) - bit_count(grouping_id())
    combinations_df = trait_counts_df.groupingSets(
        grouping_sets, *TRAIT_BIN_WIDTHS
    ).agg(num_traits.alias("traits"), *count_aggs)
    is_complete = sum(
        col(name).isNotNull().cast("int") for name in TRAIT_BIN_WIDTHS
    ) == col("traits")
    trait_labels = [
        concat(lit(f"{name}="), format_as_integer(name) if width else name)
        for name, width in TRAIT_BIN_WIDTHS.items()
    ]
    lift = safe_divide(
        safe_divide("top_students", "students"),
        safe_divide(totals.top_students, totals.students),
    )
    return combinations_df.filter(
        is_complete & (col("students") * support_denominator >= totals.students)
    ).select(
        concat_ws(" & ", *trait_labels).alias("combination"),
        "traits",
        "students",
        "top_students",
        lift.alias("lift"),
    )
