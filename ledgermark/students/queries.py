"""Query entry points that run the student analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermark.sources.tables import read_table
from ledgermark.students import factors, groups, models, quality, reports, standing


def score_by_study_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score by study hours above ten, for students with extracurricular activities."""
    return reports.score_by_study_hours(read_table(spark, data_dir, "exam_records"))


def score_by_study_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per band of weekly study hours, highest first."""
    return reports.score_by_study_band(read_table(spark, data_dir, "exam_records"))


def exam_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the habits and rank of the top 30 students, omitting their scores."""
    return reports.exam_leaderboard(read_table(spark, data_dir, "exam_records"))


def score_by_tutoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per number of monthly tutoring sessions, highest first."""
    return reports.score_by_tutoring(read_table(spark, data_dir, "exam_records"))


def exam_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's global rank, omitting the score."""
    return standing.exam_rank_all(read_table(spark, data_dir, "exam_records"))


def exam_percentile_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's percentile within their school type, omitting the score."""
    return standing.exam_percentile_by_school_type(
        read_table(spark, data_dir, "exam_records")
    )


def top_students_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of attendance, study hours, sleep and tutoring among the top 30 students."""
    return standing.top_students_profile(read_table(spark, data_dir, "exam_records"))


def score_by_factor_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count, mean score and score dispersion for each level of each factor."""
    return factors.score_by_factor_level(read_table(spark, data_dir, "exam_records"))


def best_factor_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level with the highest mean score for each factor."""
    return factors.best_factor_level(read_table(spark, data_dir, "exam_records"))


def factor_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all factors by the score variance that each explains on its own."""
    return factors.factor_impact_ranking(read_table(spark, data_dir, "exam_records"))


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope, correlation and direction of association between each numeric factor and the score."""
    return factors.factor_association(read_table(spark, data_dir, "exam_records"))


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score quartiles for each level of each categorical factor."""
    return factors.approx_score_quartiles(read_table(spark, data_dir, "exam_records"))


def extracurricular_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score gap between students with and without extracurricular activities, per study band."""
    return groups.extracurricular_score_gap(read_table(spark, data_dir, "exam_records"))


def study_hours_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marginal score gain per study hour from each five-hour band to the next."""
    return groups.study_hours_returns(read_table(spark, data_dir, "exam_records"))


def score_by_attendance_and_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median score grouped by attendance, sleep and teacher quality."""
    return groups.score_by_attendance_and_sleep(
        read_table(spark, data_dir, "exam_records")
    )


def tutoring_effect_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score gain over matched untutored students for each number of tutoring sessions."""
    return groups.tutoring_effect_matched(read_table(spark, data_dir, "exam_records"))


def high_score_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent combinations of up to three traits and their top-score lift."""
    return groups.high_score_combinations(read_table(spark, data_dir, "exam_records"))


def exam_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student records that are duplicated, invalid or misclassified by the reports."""
    return quality.exam_record_audit(read_table(spark, data_dir, "exam_records"))


def resent_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student files that mostly duplicate earlier deliveries."""
    return quality.resent_exam_files(read_table(spark, data_dir, "exam_csv_lines"))


def exam_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS coefficients of the score on the numeric factors."""
    return models.exam_score_regression(read_table(spark, data_dir, "exam_records"))


def adjusted_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per level of each categorical factor, adjusted for the other categorical factors."""
    return models.adjusted_factor_effects(read_table(spark, data_dir, "exam_records"))


def exam_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for the students in the test set."""
    return models.exam_score_prediction(read_table(spark, data_dir, "exam_records"))


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of scoring below 55 for each student in the test set."""
    return models.at_risk_students(read_table(spark, data_dir, "exam_records"))


def learned_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all factors by their importance in a model with nonlinear terms and interactions."""
    return models.learned_factor_importance(read_table(spark, data_dir, "exam_records"))


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by habits and return each segment's size and mean score."""
    return models.student_segments(read_table(spark, data_dir, "exam_records"))
