"""Multivariate models of the exam score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    lit,
    stddev_pop,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import finite_or_null, is_finite
from ledgermark.operators.clustering import cluster_points, assign_nearest_centroid
from ledgermark.operators.curve_model import (
    CurveModel,
    fit_curve_model,
    fit_logistic_probability,
)
from ledgermark.operators.least_squares import fit_ols
from ledgermark.operators.level_effects import compute_adjusted_means
from ledgermark.schemas import FACTORS, NUMERIC_FACTORS, TEXT_FACTORS
from ledgermark.sources.scratch import checkpoint
from ledgermark.sources.tables import create_local_df

SEGMENT_HABITS = ("hours_studied", "attendance", "sleep_hours", "tutoring_sessions")

# Maximum distance, in standard deviations, between a segment's centroid and the mean of its students.
_CENTROID_TOLERANCE = 0.015

# Scale of the logistic model's input: a score difference that materially changes a student's risk.
_RISK_SCORE_SCALE = 10.0


def split_students(students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split students with a finite score into training and test sets, roughly 80/20.

    There is no primary key, so the split uses column values. This also keeps duplicate rows in the same set.
    """
    split_columns = ("hours_studied", "tutoring_sessions", "physical_activity")
    is_test = (
        sum(coalesce(name, lit(0)).cast("bigint") for name in split_columns) % 5 == 0
    )
    scored_df = students.filter(is_finite("exam_score"))
    return scored_df.filter(~is_test), scored_df.filter(is_test)


def fit_score_model(train_df: DataFrame) -> CurveModel:
    """Fit a model that predicts the exam score from all 19 factors."""
    return fit_curve_model(train_df, NUMERIC_FACTORS, TEXT_FACTORS, "exam_score")


def exam_score_prediction(students: DataFrame) -> DataFrame:
    """Return the predicted and actual score of each student in the test set."""
    train_df, test_df = split_students(students)
    predictions_df = fit_score_model(train_df).with_prediction(
        test_df, "predicted_score"
    )
    return predictions_df.select(*NUMERIC_FACTORS, "exam_score", "predicted_score")


def at_risk_students(students: DataFrame, score_threshold: float = 55) -> DataFrame:
    """Return each test-set student's probability of scoring below ``score_threshold`` and the actual outcome."""
    train_df, test_df = split_students(students)
    scored_low = col("exam_score") < score_threshold
    model = fit_score_model(train_df)
    margin = (col("predicted") - score_threshold) / _RISK_SCORE_SCALE
    risk = fit_logistic_probability(
        model.with_prediction(train_df, "predicted"), margin, scored_low
    )
    predictions_df = model.with_prediction(test_df, "predicted")
    return predictions_df.select(
        *NUMERIC_FACTORS, *alias_columns(scored_low=scored_low, risk=risk)
    )


def learned_factor_importance(students: DataFrame) -> DataFrame:
    """Rank all factors by drop-column importance on the test set.

    ``error_increase`` is the increase in mean squared error when the model is refitted without the factor's
    curve and interactions. ``importance`` is its share of all positive increases; a factor that only adds noise gets 0.
    """
    train_df, test_df = split_students(students)
    ablation_mse = fit_score_model(train_df).errors_without(test_df, FACTORS)
    mse_increases = {name: ablation_mse[name] - ablation_mse[None] for name in FACTORS}
    total_increase = (
        sum(max(increase, 0.0) for increase in mse_increases.values()) or 1.0
    )
    ranked_factors = sorted(FACTORS, key=lambda name: -mse_increases[name])
    return create_local_df(
        students.sparkSession,
        [
            (
                name,
                max(mse_increases[name], 0.0) / total_increase,
                mse_increases[name],
                rank,
            )
            for rank, name in enumerate(ranked_factors, 1)
        ],
        "factor string, importance double, error_increase double, importance_rank bigint",
    )


def exam_score_regression(students: DataFrame) -> DataFrame:
    """Return the OLS coefficients of the score on the numeric factors, or no rows if the fit is not unique."""
    complete_df = students.select(
        [finite_or_null(name).alias(name) for name in (*NUMERIC_FACTORS, "exam_score")]
    ).dropna()
    term_rows = []
    if fit := fit_ols(complete_df, NUMERIC_FACTORS, "exam_score"):
        estimates = zip(
            ("intercept", *NUMERIC_FACTORS),
            fit.coefficients,
            fit.std_errors,
            strict=True,
        )
        term_rows = [(*estimate, fit.size, fit.r_squared) for estimate in estimates]
    schema = "term string, coefficient double, std_error double, students bigint, r_squared double"
    return create_local_df(students.sparkSession, term_rows, schema)


def adjusted_factor_effects(students: DataFrame) -> DataFrame:
    """Return the mean score per level of each categorical factor, adjusted for the other categorical factors."""
    means_df = compute_adjusted_means(
        students.filter(is_finite("exam_score")), TEXT_FACTORS, "exam_score"
    )
    return means_df.withColumnRenamed("size", "students")


def student_segments(students: DataFrame, k: int = 5) -> DataFrame:
    """Cluster students into ``k`` segments and return each segment's centroid, size and mean score.

    The features are study hours, attendance, sleep and tutoring, scaled by their standard deviations. The score
    is not a feature. Students with identical features are clustered as one weighted point.
    """
    complete_df = students.select(
        [finite_or_null(name).alias(name) for name in (*SEGMENT_HABITS, "exam_score")]
    ).dropna()
    row_count, *stddevs = complete_df.agg(
        count("*"), *map(_safe_stddev_pop, SEGMENT_HABITS)
    ).first()
    scales = {
        name: stddev or 1.0
        for name, stddev in zip(SEGMENT_HABITS, stddevs, strict=True)
    }
    points_df = checkpoint(
        complete_df.groupBy(*SEGMENT_HABITS).agg(
            *alias_columns(size=count("*"), scores=F.sum("exam_score"))
        )
    )
    centroids = (
        cluster_points(points_df, scales, "size", k, _CENTROID_TOLERANCE)
        if row_count
        else [(0.0,) * len(scales)]
    )

    grouped_by_segment = assign_nearest_centroid(points_df, scales, centroids).groupBy(
        col("cluster").alias("segment")
    )
    segments_df = grouped_by_segment.agg(
        *alias_columns(
            students=F.sum("size"), avg_exam_score=F.sum("scores") / F.sum("size")
        )
    )
    centroid_columns = [
        element_at(lit(list(values)), col("segment")).alias(f"centre_{name}")
        for name, values in zip(SEGMENT_HABITS, zip(*centroids))
    ]
    return segments_df.select(
        "segment", *centroid_columns, "students", "avg_exam_score"
    )


def _safe_stddev_pop(name: str) -> Column:
    """Return the population standard deviation, rescaling if the squares overflow; null for a constant column."""
    rescaled_stddev = stddev_pop(col(name) * 1e-200) * 1e200
    return when(
        F.min(name) < F.max(name),
        coalesce(finite_or_null(stddev_pop(name)), rescaled_stddev),
    )
