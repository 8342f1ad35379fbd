"""Univariate analysis of the factors associated with higher exam scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import is_finite
from ledgermark.operators.factors import (
    compute_associations,
    get_best_levels,
    lookup_factor_name,
    compute_level_statistics,
    unpivot_factors,
    compute_explained_variance,
)
from ledgermark.operators.quantiles import compute_quantiles
from ledgermark.schemas import FACTORS, NUMERIC_FACTORS, TEXT_FACTORS


def score_by_factor_level(
    students_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the student count, mean score and standard deviation for each level of each factor."""
    return compute_level_statistics(students_df, factors, "exam_score").select(
        "factor",
        "level",
        *alias_columns(
            students=col("size"),
            avg_exam_score=col("mean"),
            score_stddev=sqrt("variance"),
        ),
    )


def best_factor_level(
    students_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return each factor's level with the highest mean score, including ties, with no minimum sample size."""
    best_levels_df = get_best_levels(students_df, factors, "exam_score")
    return best_levels_df.withColumnsRenamed(
        {"size": "students", "mean": "avg_exam_score"}
    )


def factor_impact_ranking(
    students_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Rank factors by the share of score variance explained by their levels."""
    explained_variance_df = compute_explained_variance(
        students_df, factors, "exam_score"
    )
    return explained_variance_df.withColumnsRenamed(
        {"size": "students", "share": "variance_share", "rank": "impact_rank"}
    )


def factor_association(
    students_df: DataFrame, factors: Sequence[str] = NUMERIC_FACTORS
) -> DataFrame:
    """Compute the slope, correlation and direction of each numeric factor's association with the score."""
    return compute_associations(students_df, factors, "exam_score").withColumnRenamed(
        "size", "students"
    )


def approx_score_quartiles(
    students_df: DataFrame, factors: Sequence[str] = TEXT_FACTORS
) -> DataFrame:
    """Compute score quartiles for each level of each text factor.

    Scores have low cardinality, so counting values is faster than a quantile sketch and the quartiles are exact.
    """
    unpivoted_df = unpivot_factors(
        students_df.filter(is_finite("exam_score")),
        [col(name) for name in factors],
        "exam_score",
    )
    quartiles_df = compute_quantiles(
        unpivoted_df,
        ["factor", "level"],
        "exam_score",
        score_p25=25,
        score_p50=50,
        score_p75=75,
    )
    return quartiles_df.withColumn(
        "factor", lookup_factor_name(factors)
    ).withColumnRenamed("size", "students")
