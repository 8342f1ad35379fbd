"""Least squares via the normal equations.

Spark aggregates the rows into a Gram matrix whose size depends only on the number of terms; the system is
then solved on the driver with numpy.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

# Features are collinear, up to floating-point noise, if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Maps a batch's input columns, with nulls as NaN, to its design matrix columns.
FeatureExpansion = Callable[[Sequence[np.ndarray]], Iterable[np.ndarray]]


class LinearFit(NamedTuple):
    """An ordinary least-squares fit. The arrays start with the intercept."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    size: int
    r_squared: float


def fit_ols(rows: DataFrame, features: Sequence[str], target: str) -> LinearFit | None:
    """Fit OLS on finite, non-null columns, with an intercept and classical standard errors.

    Returns None if there are too few rows, the target is constant, or the solution is not unique. A
    first pass centres and scales the columns to avoid catastrophic cancellation in the second.
    """
    columns = [col(name).cast("double") for name in (*features, target)]
    row_count, means, ranges = rows.agg(
        count("*"),
        array(*[avg(column) for column in columns]),
        array(*[F.max(column) - F.min(column) for column in columns]),
    ).first()
    if (
        row_count <= len(columns)
        or not all(ranges)
        or not np.isfinite([*means, *ranges]).all()
    ):
        return None

    scaled_df = rows.select(
        [
            ((columns[i] - means[i]) / ranges[i]).alias(f"z{i}")
            for i in range(len(columns))
        ]
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(
        pairs, scaled_df.selectExpr(*[f"sum(z{i} * z{j})" for i, j in pairs]).first()
    ):
        scatter[i, j] = scatter[j, i] = total

    norms = np.sqrt(np.diag(scatter))
    correlation = scatter / np.outer(norms, norms)
    if np.linalg.eigvalsh(correlation[:-1, :-1])[0] < _COLLINEARITY_TOLERANCE:
        return None
    inverse = np.linalg.inv(correlation[:-1, :-1])
    standardised_coefs = inverse @ correlation[:-1, -1]
    r_squared = min(float(standardised_coefs @ correlation[:-1, -1]), 1.0)

    *feature_norms, target_norm = norms * ranges
    slopes = standardised_coefs * target_norm / feature_norms
    scaled_means = np.divide(means[:-1], feature_norms)
    residual_std = target_norm * np.sqrt((1 - r_squared) / (row_count - len(columns)))
    unscaled_errors = np.r_[
        np.sqrt(1 / row_count + scaled_means @ inverse @ scaled_means),
        np.sqrt(np.diag(inverse)) / feature_norms,
    ]
    return LinearFit(
        np.r_[means[-1] - slopes @ means[:-1], slopes],
        residual_std * unscaled_errors,
        row_count,
        r_squared,
    )


def compute_gram_matrix(
    rows: DataFrame, expand: FeatureExpansion, width: int
) -> np.ndarray:
    """Compute X^T X, where X holds the ``width`` terms that ``expand`` derives from the rows' double columns.

    With hundreds of terms, one matrix product per Arrow batch is far faster than one sum per pair of terms.
    Each task emits a partial matrix, and Spark sums them element-wise.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        terms = np.empty((width, 0))
        for batch in batches:
            if terms.shape[1] != batch.num_rows:
                terms = np.empty((width, batch.num_rows))
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            for index, term in enumerate(expand(columns)):
                terms[index] = term
            gram += terms @ terms.T
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "total": gram.flat[flat_indices]})

    partials_df = rows.mapInArrow(compute_partial_gram, "cell bigint, total double")
    totals = partials_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    upper = np.zeros((width, width))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).T
