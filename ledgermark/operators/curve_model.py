"""Ridge regression with a main effect for every factor and all pairwise interactions.

Numeric factors use linear splines with knots at their quantiles, and categorical factors are target-encoded.
The model is linear in those terms, so fitting takes three passes regardless of data size, where boosted
trees would take hundreds, and refitting without a factor needs no additional pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    rint,
    signum,
)

from ledgermark.functions.numbers import finite_or_null
from ledgermark.operators.factors import compute_level_statistics, unpivot_factors
from ledgermark.operators.joins import join_on
from ledgermark.operators.least_squares import FeatureExpansion, compute_gram_matrix
from ledgermark.operators.sizing import Measured
from ledgermark.sources.scratch import checkpoint

# The outer two quantiles are a spline's clipping bounds; the inner ones are its knots.
_QUANTILES = np.array([0.005, 0.1, 0.3, 0.5, 0.7, 0.9, 0.995])

# Values are also clipped at this many scale units (roughly standard deviations) from the median.
_CLIP_LIMIT = 8

# Ridge penalties, as pseudo-observations of a zero weight. Interactions are numerous and mostly zero.
_LABEL_PENALTY = 20.0
_SLOPE_PENALTY = 1.0
_BEND_PENALTY = 10.0
_INTERACTION_PENALTY = 3000.0


@dataclass(frozen=True)
class Curve:
    """Scaling and spline parameters of a numeric column. ``low``, ``high`` and ``bends`` (knots) are standardised."""

    median: float
    unit: float
    low: float
    high: float
    bends: tuple[float, ...]

    def standardise(self, column: str) -> Column:
        """Centre the column on the median and scale it by ``unit``. Non-finite values become null."""
        return (finite_or_null(column) - self.median) / self.unit


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix layout: the intercept, a linear term per factor, the spline terms, then the interactions.

    ``label_effects`` maps each categorical factor to a lookup table, of any size, of labels and their ``_effect``.
    """

    curves: dict[str, Curve]
    label_effects: dict[str, Measured]

    def with_inputs(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the rows joined to their label effects, and one double column per factor for ``expander``."""
        inputs = [curve.standardise(name) for name, curve in self.curves.items()]
        for name, effects in self.label_effects.items():
            rows = join_on(rows, effects.join_side, [name], "left").withColumnRenamed(
                "_effect", f"_effect_{name}"
            )
            inputs.append(coalesce(f"_effect_{name}", lit(0.0)))
        return rows, inputs

    @property
    def terms(self) -> list[tuple[set[str], float]]:
        """The factors and ridge penalty of each term."""
        factors = [*self.curves, *self.label_effects]
        spline_term_factors = [
            name
            for name, curve in self.curves.items()
            for _ in range(len(curve.bends) + 3)
        ]
        return [
            (set(), 1e-9),
            *[({name}, _SLOPE_PENALTY) for name in factors],
            *[({name}, _BEND_PENALTY) for name in spline_term_factors],
            *[(set(pair), _INTERACTION_PENALTY) for pair in combinations(factors, 2)],
        ]

    def expander(self) -> FeatureExpansion:
        """Return a function that expands a batch of ``inputs`` into finite terms. It needs only numpy on executors."""
        spline_params = [
            (curve.low, curve.high, curve.bends) for curve in self.curves.values()
        ]

        def expand(inputs: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
            clipped_inputs = [
                np.clip(np.nan_to_num(raw), low, high)
                for raw, (low, high, _) in zip(inputs, spline_params)
            ]
            linear_terms = [*clipped_inputs, *inputs[len(spline_params) :]]
            yield np.ones(len(inputs[0]))
            yield from linear_terms
            for raw, clipped, (low, high, knots) in zip(
                inputs, clipped_inputs, spline_params
            ):
                yield from (np.maximum(clipped - knot, 0) for knot in knots)
                yield from (np.isnan(raw), raw < low, raw > high)
            yield from (left * right for left, right in combinations(linear_terms, 2))

        return expand

    def moments(self, rows: DataFrame, outcome: Column) -> np.ndarray:
        """Compute the Gram matrix of the outcome and the terms, in that order."""
        expand, (rows, inputs) = self.expander(), self.with_inputs(rows)
        columns = [
            column.alias(f"input_{index}")
            for index, column in enumerate([outcome, *inputs])
        ]
        width = 1 + len(self.terms)
        return compute_gram_matrix(
            rows.select(columns),
            lambda batch: chain(batch[:1], expand(batch[1:])),
            width,
        )


@dataclass(frozen=True)
class CurveModel:
    """A fitted model: its design, its outcome expression and the Gram matrix of its training data."""

    design: DesignSpec
    outcome: Column
    moments: np.ndarray

    def weights(self, excluded_factor: str | None = None) -> np.ndarray:
        """Solve for the ridge weights, optionally fixing all terms that involve ``excluded_factor`` at zero."""
        factors, penalties = zip(*self.design.terms)
        active = np.flatnonzero(
            [excluded_factor not in term_factors for term_factors in factors]
        )
        ridge_matrix = self.moments[1:, 1:] + np.diag(penalties)
        weights = np.zeros(len(ridge_matrix))
        weights[active] = np.linalg.solve(
            ridge_matrix[np.ix_(active, active)], self.moments[0, 1:][active]
        )
        return weights

    def with_prediction(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's predicted outcome as ``output_col``."""
        expand = self.design.expander()
        weights = self.weights()

        @arrow_udf("double")
        def predict(*inputs: pa.Array) -> pa.Array:
            terms = expand([column.to_numpy(zero_copy_only=False) for column in inputs])
            # Unlike a matrix product, this sums every row in the same order, so equal rows get equal predictions.
            return pa.array(
                sum(weight * term for weight, term in zip(weights, terms, strict=True))
            )

        joined_df, inputs = self.design.with_inputs(rows)
        return joined_df.select(*rows.columns, predict(*inputs).alias(output_col))

    def errors_without(
        self, holdout_df: DataFrame, factors: Sequence[str]
    ) -> dict[str | None, float]:
        """Return the holdout mean squared error after refitting without each factor. The None key is the full model.

        Falls back to the training data if the holdout set is empty.
        """
        moments = self.design.moments(holdout_df, self.outcome)
        if not moments[1, 1]:
            moments = self.moments
        residual_coefs = {
            name: np.r_[1.0, -self.weights(name)] for name in (None, *factors)
        }
        return {
            name: float(coefs @ moments @ coefs / max(moments[1, 1], 1))
            for name, coefs in residual_coefs.items()
        }


def fit_curve_model(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    outcome: str,
) -> CurveModel:
    """Fit a finite outcome on numeric and categorical factors, which may contain nulls, NaNs or outliers."""
    outcome_curve, *curves = _fit_curves(rows, [outcome, *numeric_cols])
    # Clip the outcome so that a few outliers cannot dominate the least-squares fit.
    scaled_outcome = least(
        greatest(outcome_curve.standardise(outcome), lit(-_CLIP_LIMIT)),
        lit(_CLIP_LIMIT),
    )
    # A label rarely shifts the outcome by a whole unit, so scale the effects up to match the numeric inputs.
    effects = _compute_label_effects(
        rows.withColumn(outcome, scaled_outcome * _CLIP_LIMIT),
        categorical_cols,
        outcome,
    )
    design = DesignSpec(dict(zip(numeric_cols, curves, strict=True)), effects)
    clipped_outcome = scaled_outcome * outcome_curve.unit + outcome_curve.median
    return CurveModel(design, clipped_outcome, design.moments(rows, clipped_outcome))


def fit_logistic_probability(
    rows: DataFrame, score: Column, is_event: Column
) -> Column:
    """Fit a logistic regression of an event on a score and return the predicted probability.

    The score should be on the order of 1. Rows are aggregated into counts over fixed-width score bins.
    """
    score_bin = rint(least(greatest(score, lit(-10.0)), lit(10.0)) * 50).cast("int")
    binned_df = rows.select(score_bin.alias("step"), is_event.alias("happened"))
    counts = binned_df.groupBy("step").agg(count("*"), count_if("happened")).collect()
    bins, sizes, events = np.array(sorted(counts), dtype=float).reshape(-1, 3).T
    inputs = np.c_[np.ones(len(bins)), bins / 50]
    weights = np.zeros(2)
    penalty = 0.01
    for _ in range(50):
        probability = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * sizes * probability * (1 - probability)
        ) @ inputs + penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (events - sizes * probability) - penalty * weights
        )
    intercept, slope = weights.tolist()
    return 1 / (1 + exp(-(intercept + slope * score)))


def _fit_curves(rows: DataFrame, columns: Sequence[str]) -> list[Curve]:
    """Estimate the scaling and spline parameters of each column.

    Quantiles come from a histogram with logarithmic bins 1.5% wide. The full range of doubles needs
    fewer than 100,000 bins, and unlike a quantile sketch the result is deterministic.
    """
    level = col("level")
    log_bin = floor(signum(level) * log1p(F.abs(level)) * 64)
    grouped = unpivot_factors(rows, [finite_or_null(name) for name in columns]).groupBy(
        "factor", log_bin
    )
    bins = grouped.agg(F.min(level).alias("start"), count("*").alias("size")).collect()
    curves = []
    for index in range(len(columns)):
        histogram = sorted(
            (start, size)
            for factor, _, start, size in bins
            if factor == index and start is not None
        )
        starts, sizes = np.array(histogram or [(0.0, 1)]).T
        low, *knots, high = starts[
            np.searchsorted(sizes.cumsum(), _QUANTILES * sizes.sum())
        ].tolist()
        median, scale = (
            knots[len(knots) // 2],
            (knots[-1] - knots[0]) / 2.5 or high - low or 1.0,
        )
        low, *knots, high = [
            min(max((value - median) / scale, -_CLIP_LIMIT), _CLIP_LIMIT)
            for value in (low, *knots, high)
        ]
        curves.append(
            Curve(median, scale, low, high, tuple(sorted(set(knots) - {low, high})))
        )
    return curves


def _compute_label_effects(
    rows: DataFrame, categorical_cols: Sequence[str], outcome: str
) -> dict[str, Measured]:
    """Target-encode each label as its mean outcome minus the factor's mean, shrinking rare labels towards zero."""
    if not categorical_cols:
        return {}
    size, mean = col("size"), col("mean")
    levels_df = checkpoint(
        compute_level_statistics(rows, categorical_cols, outcome).select(
            "factor", "level", size, mean
        )
    )
    agg_exprs = (
        F.sum(size * mean) / F.sum(size),
        count("*"),
        coalesce(F.sum(octet_length("level")), lit(0)),
    )
    summaries = {
        name: summary
        for name, *summary in levels_df.groupBy("factor").agg(*agg_exprs).collect()
    }
    effects = {}
    for name in categorical_cols:
        overall_mean, level_count, text_bytes = summaries.get(name, (0.0, 0, 0))
        effects_df = levels_df.filter(col("factor") == name).select(
            "level", (mean - overall_mean) * size / (size + _LABEL_PENALTY)
        )
        effects[name] = Measured(
            effects_df.toDF(name, "_effect"), level_count, text_bytes
        )
    return effects
