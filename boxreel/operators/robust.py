"""Huber regression, which penalizes large residuals linearly instead of quadratically."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from boxreel.functions.frames import aggregate, derive
from boxreel.functions.sql import all_finite, array_of, quoted
from boxreel.operators.joins import join_group_summary
from boxreel.operators.regression import Fit
from boxreel.runtime import create_small_table

# Huber's tuning constant, which gives 95% efficiency relative to least squares under normal errors.
HUBER_TUNING = 1.345

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500
_STATE_COLUMNS = (
    "threshold double, centre array<double>, scale array<double>, beta array<double>"
)
_RESULT_COLUMNS = "n bigint, threshold double, intercept double, slopes array<double>"


@dataclass
class _Descent:
    """Newton's method solver for one model, using centred and scaled predictors."""

    threshold: float
    centre: list[float]
    scale: list[float]
    beta: np.ndarray
    loss: float = math.inf
    fallback: np.ndarray | None = None
    settled: bool = False

    @classmethod
    def starting_at(cls, fit: Fit, model: Row, tuning: float) -> "_Descent":
        centre = [model[fit.moments.mean(x)] for x in fit.predictors]
        scale = [
            math.sqrt(model[fit.moments.cross(x, x)] / model.n) for x in fit.predictors
        ]
        slopes = np.multiply([model[fit.coefficient(x)] for x in fit.predictors], scale)
        beta = np.append(model[fit.moments.mean(fit.response)], slopes)
        return cls(tuning * math.sqrt(model.variance), centre, scale, beta)

    def advance(self, stats: Row) -> None:
        """Take a Newton step. If the last one increased the loss, fall back to the IRLS step, which never does."""
        if self.fallback is not None and stats.loss > self.loss * (1 + 1e-12):
            self.beta, self.fallback = self.fallback, None
            return
        num_params = len(self.beta)
        irls_step = np.linalg.solve(
            np.reshape(stats.weighted, (num_params, num_params)), stats.gradient
        )
        hessian = np.reshape(stats.curvature, (num_params, num_params))
        step = (
            np.linalg.solve(hessian, stats.gradient)
            if np.linalg.matrix_rank(hessian) == num_params
            else irls_step
        )
        self.loss, self.fallback = stats.loss, self.beta + irls_step
        self.beta = self.beta + step
        self.settled = (
            np.abs(step).max()
            <= _CONVERGENCE_TOLERANCE * self.threshold + 1e-14 * np.abs(self.beta).max()
        )

    def state(self) -> tuple:
        return self.threshold, self.centre, self.scale, self.beta.tolist()

    def estimates(self) -> tuple:
        slopes = self.beta[1:] / self.scale
        return (
            self.threshold,
            float(self.beta[0] - slopes @ self.centre),
            slopes.tolist(),
        )


def _compute_loss_and_derivatives(
    df: DataFrame, fit: Fit, states_df: DataFrame
) -> DataFrame:
    """Compute each model's loss, negative gradient, Hessian and IRLS-weighted Gram matrix at its current estimates."""
    terms = [
        "1D",
        *(
            f"({quoted(x)} - centre[{i}]) / scale[{i}]"
            for i, x in enumerate(fit.predictors)
        ),
    ]
    products = [f"{a} * {b}" for a, b in product(terms, repeat=2)]
    prediction = " + ".join(f"beta[{i}] * {term}" for i, term in enumerate(terms))
    residuals_df = derive(
        join_group_summary(df, states_df, fit.by),
        _error=f"{quoted(fit.response)} - ({prediction})",
        _pull="greatest(-threshold, least(threshold, _error))",
        _weight="threshold / greatest(threshold, abs(_error))",
    )

    def weighted_sums_sql(weight: str, factors: Sequence[str]) -> str:
        return array_of(f"sum({weight} * {factor})" for factor in factors)

    return aggregate(
        residuals_df,
        fit.by,
        loss="sum(_pull * (_error - _pull / 2))",
        gradient=weighted_sums_sql("_pull", terms),
        curvature=weighted_sums_sql("IF(_weight = 1, 1, 0)", products),
        weighted=weighted_sums_sql("_weight", products),
    )


def huber_regression(
    df: DataFrame, fit: Fit, tuning: float = HUBER_TUNING
) -> DataFrame:
    """Refit a small number of least-squares models with Huber loss, returning n, threshold, intercept and slopes.

    The threshold is fixed at ``tuning`` times the residual standard deviation of ``fit``. Each
    iteration runs one aggregation over ``df`` for all models and collects one row per model.
    """

    def collect_by_group(table: DataFrame) -> dict[tuple, Row]:
        return {tuple(row[column] for column in fit.by): row for row in table.collect()}

    def create_model_table(values: dict[tuple, tuple], value_schema: str) -> DataFrame:
        key_fields = [
            f"{quoted(name)} {dtype}" for name, dtype in fit.table.select(fit.by).dtypes
        ]
        return create_small_table(
            df.sparkSession,
            [key + row for key, row in values.items()],
            ", ".join([*key_fields, value_schema]),
        )

    complete_df = df.where(all_finite(fit.moments.columns))
    models = collect_by_group(fit.table)
    solvers = {
        key: _Descent.starting_at(fit, model, tuning)
        for key, model in models.items()
        if model.sse
    }
    for _ in range(_MAX_ITERATIONS):
        active_states = {
            key: solver.state() for key, solver in solvers.items() if not solver.settled
        }
        if not active_states:
            break
        for key, stats in collect_by_group(
            _compute_loss_and_derivatives(
                complete_df, fit, create_model_table(active_states, _STATE_COLUMNS)
            )
        ).items():
            solvers[key].advance(stats)
    else:
        raise RuntimeError(
            f"The Huber regression did not settle in {_MAX_ITERATIONS} passes."
        )

    estimates = {
        key: solvers[key].estimates() if key in solvers else (None,) * 3
        for key in models
    }
    return create_model_table(
        {key: (model.n, *estimates[key]) for key, model in models.items()},
        _RESULT_COLUMNS,
    )
