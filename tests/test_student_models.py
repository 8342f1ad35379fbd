"""Tests comparing the exam score models with NumPy on the raw rows and with simple baselines on the holdout set."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgermark.functions.numbers import is_finite
from ledgermark.operators.curve_model import fit_curve_model
from ledgermark.operators.level_effects import compute_adjusted_means
from ledgermark.schemas import FACTORS, NUMERIC_FACTORS, TEXT_FACTORS
from ledgermark.sources.tables import read_table
from ledgermark.students import models, queries
from tests.support import assert_same_table, create_df, read_pandas, collect_tuples

NUMBERS = list(NUMERIC_FACTORS)
HABITS = list(models.SEGMENT_HABITS)


def read_finite_exam_records(data_dir, *required_cols):
    return (
        read_pandas(data_dir, "exam_records")
        .replace([np.inf, -np.inf], np.nan)
        .dropna(subset=list(required_cols))
    )


def split(data_dir):
    scored_pdf = read_finite_exam_records(data_dir, "exam_score")
    is_holdout = (
        scored_pdf[["hours_studied", "tutoring_sessions", "physical_activity"]].sum(
            axis=1
        )
        % 5
        == 0
    )
    return scored_pdf[~is_holdout], scored_pdf[is_holdout]


def predict_linear_baseline(train_pdf, rows):
    def build_design_matrix(pdf):
        return np.c_[np.ones(len(pdf)), pdf[NUMBERS].fillna(train_pdf[NUMBERS].mean())]

    return (
        build_design_matrix(rows)
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf), train_pdf.exam_score, rcond=None
        )[0]
    )


def compute_roc_auc(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank()
    positives = labels.sum()
    return (
        (ranks[labels.to_numpy()].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def generate_students(count, score_fn):
    rng = np.random.default_rng(3)
    students = [
        dict(zip(NUMBERS, rng.integers(0, 30, 6).tolist()))
        | {name: str(rng.choice(["Low", "High"])) for name in TEXT_FACTORS}
        for _ in range(count)
    ]
    return [
        student | {"exam_score": float(score_fn(student) + rng.normal())}
        for student in students
    ]


def test_regression_matches_numpy_least_squares(spark, sample_dir):
    pdf = read_finite_exam_records(sample_dir, *NUMBERS, "exam_score")
    design_matrix = np.c_[np.ones(len(pdf)), pdf[NUMBERS]]
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix, pdf.exam_score, rcond=None
    )
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix)) * rss / (len(pdf) - 7)
    )

    fit_pdf = queries.exam_score_regression(spark, sample_dir).toPandas()

    assert list(fit_pdf.term) == ["intercept", *NUMBERS]
    assert set(fit_pdf.students) == {len(pdf)}
    np.testing.assert_allclose(fit_pdf.coefficient, coefficients, rtol=1e-9)
    np.testing.assert_allclose(fit_pdf.std_error, std_errors, rtol=1e-9)
    np.testing.assert_allclose(
        fit_pdf.r_squared, 1 - rss / pdf.exam_score.var(ddof=0) / len(pdf), rtol=1e-9
    )


@pytest.mark.parametrize(
    ("count", "change", "terms"),
    [
        (8, lambda student: {}, 7),
        (7, lambda student: {}, 0),
        (40, lambda student: {"exam_score": 70.1}, 0),
        (40, lambda student: {"attendance": 0.1}, 0),
        (
            40,
            lambda student: {
                "attendance": 0.1 * student["hours_studied"] - student["sleep_hours"]
            },
            0,
        ),
        (40, lambda student: {"attendance": 1e9 + student["attendance"]}, 7),
    ],
    ids=[
        "eight rows",
        "seven rows",
        "equal scores",
        "constant factor",
        "collinear factors",
        "large offset",
    ],
)
def test_regression_requires_non_degenerate_input(spark, count, change, terms):
    rows = [
        student | change(student)
        for student in generate_students(count, lambda student: 60)
    ]
    assert (
        models.exam_score_regression(create_df(spark, "exam_records", rows)).count()
        == terms
    )


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_adjusted_means_match_ridge_regression_on_one_hot_columns(spark, data_dir):
    pdf = read_finite_exam_records(data_dir, "exam_score")
    one_hot_pdf = pd.concat(
        {name: pd.get_dummies(pdf[name].fillna("<null>")) for name in TEXT_FACTORS},
        axis=1,
    )
    features = one_hot_pdf.to_numpy(float)
    level_counts = one_hot_pdf.sum()
    mean = pdf.exam_score.mean()
    coefficients = np.linalg.solve(
        features.T @ features + np.eye(len(level_counts)),
        features.T @ (pdf.exam_score - mean),
    )
    effects = pd.Series(coefficients, level_counts.index)
    expected = (
        mean
        + effects
        - (effects * level_counts).groupby(level=0).transform("sum") / len(pdf)
    )

    actual = queries.adjusted_factor_effects(spark, data_dir).fillna("<null>").collect()

    assert {
        (row.factor, row.level): row.students for row in actual
    } == level_counts.to_dict()
    assert {
        (row.factor, row.level): row.adjusted_mean for row in actual
    } == pytest.approx(expected.to_dict(), rel=1e-9)


def test_iterative_solver_for_high_cardinality_matches_direct_solver(spark, odd_dir):
    df = read_table(spark, odd_dir, "exam_records").where(is_finite("exam_score"))
    direct, iterative = (
        compute_adjusted_means(
            df, TEXT_FACTORS, "exam_score", max_direct_levels=limit
        ).toArrow()
        for limit in (100, 0)
    )
    assert_same_table(iterative, direct)


@pytest.mark.parametrize("data_dir", ["tiny", "sample"], indirect=True)
def test_prediction_outperforms_linear_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split(data_dir)

    result_pdf = queries.exam_score_prediction(spark, data_dir).toPandas()

    assert sorted(result_pdf.exam_score) == sorted(holdout_pdf.exam_score)
    rmse, baseline_rmse = (
        np.sqrt(np.mean((predictions - result_pdf.exam_score) ** 2))
        for predictions in (
            result_pdf.predicted_score,
            predict_linear_baseline(train_pdf, result_pdf),
        )
    )
    assert rmse < 0.95 * baseline_rmse


def test_holdout_scores_do_not_leak_into_model(spark, tiny_dir):
    train_df, holdout_df = models.split_students(
        read_table(spark, tiny_dir, "exam_records")
    )
    original_df, perturbed_df = (
        models.exam_score_prediction(
            train_df.union(holdout_df.withColumn("exam_score", score))
        ).drop("exam_score")
        for score in (col("exam_score"), 500 - col("exam_score"))
    )
    assert_same_table(perturbed_df.toArrow(), original_df.toArrow())


@pytest.mark.parametrize("data_dir", ["tiny", "sample"], indirect=True)
def test_risk_model_meets_auc_and_brier_score_baselines(spark, data_dir):
    train_pdf, holdout_pdf = split(data_dir)

    result_pdf = queries.at_risk_students(spark, data_dir).toPandas()

    labels = result_pdf.scored_low
    assert (len(labels), labels.sum()) == (
        len(holdout_pdf),
        (holdout_pdf.exam_score < 55).sum(),
    )
    assert (
        compute_roc_auc(labels, result_pdf.risk)
        > compute_roc_auc(labels, -predict_linear_baseline(train_pdf, result_pdf))
        - 0.01
    )
    assert np.mean((result_pdf.risk - labels) ** 2) < np.mean(
        ((train_pdf.exam_score < 55).mean() - labels) ** 2
    )


def test_models_handle_edge_case_factor_values(spark, odd_dir):
    scores = queries.exam_score_prediction(spark, odd_dir).toPandas().predicted_score
    risks = queries.at_risk_students(spark, odd_dir).toPandas().risk

    assert len(scores) == len(risks) == len(split(odd_dir)[1])
    assert np.isfinite(scores).all()
    assert risks.between(0, 1).all()


def test_identical_features_get_identical_predictions(spark, tiny_dir):
    train_df, holdout_df = models.split_students(
        read_table(spark, tiny_dir, "exam_records")
    )
    duplicated_df = holdout_df.union(holdout_df.repartition(3))

    predictions_df = models.fit_score_model(train_df).with_prediction(
        duplicated_df.select(*FACTORS), "predicted"
    )

    assert (
        predictions_df.distinct().count()
        == holdout_df.select(*FACTORS).distinct().count()
    )


def test_rare_category_with_strong_effect_shifts_prediction(spark):
    category = when(col("id") % 5000 == 0, "rare").otherwise("usual")
    df = spark.range(500_000).select(
        category.alias("label"),
        expr("60D + id % 7 + IF(id % 5000 = 0, 10, 0) AS score"),
    )

    model = fit_curve_model(df, [], ["label"], "score")

    predictions = dict(
        collect_tuples(
            model.with_prediction(df.select("label").distinct(), "predicted")
        )
    )
    assert predictions == pytest.approx({"usual": 63, "rare": 73}, abs=0.5)


def test_models_handle_empty_training_set(spark):
    holdout_only_df = create_df(
        spark,
        "exam_records",
        [{"hours_studied": 5, "gender": "Other", "exam_score": 50.0}],
    )

    assert np.isfinite(
        models.exam_score_prediction(holdout_only_df).first().predicted_score
    )
    assert 0 <= models.at_risk_students(holdout_only_df).first().risk <= 1


def test_importance_detects_nonlinear_and_interaction_effects(spark):
    def compute_score(student):
        nonlinear_term = -abs(student["sleep_hours"] - 15)
        return (
            60
            + nonlinear_term
            + (student["attendance"] - 14.5) * (student["previous_scores"] - 14.5) / 10
        )

    ranking_pdf = models.learned_factor_importance(
        create_df(spark, "exam_records", generate_students(6000, compute_score))
    ).toPandas()

    assert sorted(ranking_pdf.factor) == sorted(FACTORS)
    assert list(ranking_pdf.importance_rank) == list(range(1, 20))
    assert set(ranking_pdf.factor[:3]) == {
        "sleep_hours",
        "attendance",
        "previous_scores",
    }
    assert ranking_pdf.importance[:3].sum() > 0.98
    assert ranking_pdf.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_segments_converge_and_have_exact_counts(spark, data_dir):
    pdf = read_finite_exam_records(data_dir, *HABITS, "exam_score")
    points = pdf[HABITS].to_numpy()
    stddevs = pdf[HABITS].std(ddof=0).to_numpy()

    segments_pdf = (
        queries.student_segments(spark, data_dir).toPandas().sort_values("segment")
    )

    centroids = segments_pdf[[f"centre_{name}" for name in HABITS]].to_numpy()
    assert list(segments_pdf.segment) == [1, 2, 3, 4, 5]
    assert centroids.tolist() == sorted(centroids.tolist())
    assignments = (
        (((points[:, None] - centroids) / stddevs) ** 2).sum(axis=2).argmin(axis=1)
    )
    for index, segment in enumerate(segments_pdf.itertuples()):
        is_member = assignments == index
        assert segment.students == is_member.sum() > 0
        assert segment.avg_exam_score == pytest.approx(pdf.exam_score[is_member].mean())
        assert (
            np.linalg.norm(
                (points[is_member].mean(axis=0) - centroids[index]) / stddevs
            )
            <= 0.02
        )


@pytest.mark.parametrize("hours", [[7, 7], [1, 1, 2, 9]])
def test_one_segment_per_distinct_point_when_fewer_than_k(spark, hours):
    defaults = {
        "attendance": 80.1,
        "sleep_hours": 7.0,
        "tutoring_sessions": 0,
        "exam_score": 60.0,
    }

    segments_df = models.student_segments(
        create_df(
            spark, "exam_records", [defaults | {"hours_studied": h} for h in hours]
        )
    )

    actual = collect_tuples(
        segments_df.orderBy("segment").select(
            F.round("centre_hours_studied", 9), "students"
        )
    )
    assert actual == [(value, hours.count(value)) for value in sorted(set(hours))]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.exam_score_regression, 0),
        (queries.adjusted_factor_effects, 0),
        (queries.exam_score_prediction, 0),
        (queries.at_risk_students, 0),
        (queries.learned_factor_importance, 19),
        (queries.student_segments, 0),
    ],
)
def test_models_handle_empty_table(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
