"""Ordinary least squares with an intercept, fitted for any number of groups at once.

Models are solved from their moments by the sweep operator (Goodnight, 1979), implemented as column
expressions with one row per group. This suits a few predictors; use ``wide`` for many.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from boxreel.functions.frames import derive, null_unless, project
from boxreel.functions.probability import (
    f_p_value,
    t_two_sided_p_value,
    with_t_critical,
)
from boxreel.functions.sql import all_finite, literal, quoted, stack_rows
from boxreel.operators.joins import join_group_summary
from boxreel.operators.moments import EPSILON, Moments


def _swept_column_name(i: int, j: int) -> str:
    return f"swept_{min(i, j)}_{max(i, j)}"


def _sweep_predictors(
    moments: Moments, response: str, predictors: Sequence[str]
) -> DataFrame:
    """Sweep the centred cross-product matrix (response last) on each predictor and add its entries as columns.

    The predictor block then holds its negated inverse, the last column holds the coefficients,
    and the last entry is the residual sum of squares. An invalid pivot makes every entry null.
    """
    variables = [*predictors, response]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    matrix_df = derive(
        moments.table,
        **{
            _swept_column_name(i, j): moments.cross(variables[i], variables[j])
            for i, j in index_pairs
        },
    )
    for p, predictor in enumerate(predictors):
        is_valid_pivot = f"n >= {len(variables)} AND {_swept_column_name(p, p)} > {EPSILON} * {moments.cross(predictor, predictor)}"
        pivot = f"IF({is_valid_pivot}, {_swept_column_name(p, p)}, NULL)"
        sweep_exprs = {
            _swept_column_name(
                i, j
            ): f"{_swept_column_name(i, j)} - {_swept_column_name(i, p)} * {_swept_column_name(j, p)} / {pivot}"
            for i, j in index_pairs
        }
        sweep_exprs |= {
            _swept_column_name(i, p): f"{_swept_column_name(i, p)} / {pivot}"
            for i in range(len(variables))
        }
        sweep_exprs[_swept_column_name(p, p)] = f"-1 / {pivot}"
        matrix_df = derive(matrix_df, **sweep_exprs)
    return matrix_df


@dataclass(frozen=True)
class Fit:
    """Fitted linear models, one per row of ``table``, which also retains the moment columns.

    The table has ``intercept``, ``sse``, ``df_resid``, ``variance`` and ``r_squared``. Estimates are
    null if there are too few rows or the predictors are constant or collinear, and ``sse`` is
    exactly zero for a perfect fit. Methods that take column names return SQL expressions over ``table``.
    """

    moments: Moments
    response: str
    predictors: tuple[str, ...]

    @classmethod
    def of(cls, moments: Moments, response: str, predictors: Sequence[str]) -> "Fit":
        k = len(predictors)
        sst = moments.cross(response, response)
        mean_contribution = " + ".join(
            f"{_swept_column_name(i, k)} * {moments.mean(x)}"
            for i, x in enumerate(predictors)
        )
        models_df = derive(
            _sweep_predictors(moments, response, predictors),
            intercept=f"{moments.mean(response)} - ({mean_contribution})",
            df_resid=f"n - {k + 1}",
            sse=f"IF(df_resid > 0 AND {_swept_column_name(k, k)} > {EPSILON} * {sst}, 1, 0) * abs({_swept_column_name(k, k)})",
            variance="try_divide(sse, df_resid)",
            r_squared=f"1 - try_divide(sse, {sst})",
        )
        return cls(replace(moments, table=models_df), response, tuple(predictors))

    @property
    def table(self) -> DataFrame:
        return self.moments.table

    @property
    def by(self) -> list[str]:
        return list(self.moments.by)

    def stored(self) -> "Fit":
        """Materialize the fitted models for reuse."""
        return replace(self, moments=self.moments.stored())

    def coefficient(self, predictor: str) -> str:
        return _swept_column_name(
            self.predictors.index(predictor), len(self.predictors)
        )

    def std_error(self, predictor: str) -> str:
        i = self.predictors.index(predictor)
        return f"sqrt(-variance * {_swept_column_name(i, i)})"

    def p_value(self, predictor: str) -> str:
        return t_two_sided_p_value(
            f"try_divide({self.coefficient(predictor)}, {self.std_error(predictor)})",
            "df_resid",
        )

    def leverage(self, point: Sequence[str]) -> str:
        """Return SQL for the leverage (hat value) of a point given as one SQL expression per predictor."""
        offsets = [
            f"({value} - {self.moments.mean(x)})"
            for value, x in zip(point, self.predictors)
        ]
        terms = (
            f"{offsets[i]} * {offsets[j]} * {_swept_column_name(i, j)}"
            for i, j in product(range(len(offsets)), repeat=2)
        )
        return f"try_divide(1D, n) - ({' + '.join(terms)})"

    def coefficients(
        self, labels: Mapping[str, str] | None = None, confidence: float = 0.95
    ) -> DataFrame:
        """Return the estimate, classical standard error, t, p and confidence interval for each model and term.

        ``labels`` optionally maps predictors to SQL expressions, for names that differ between models.
        """
        label_exprs = {x: literal(x) for x in self.predictors} | dict(labels or {})
        origin_leverage = self.leverage(["0"] * len(self.predictors))
        terms = [("'intercept'", "intercept", f"sqrt(variance * ({origin_leverage}))")]
        terms += [
            (label_exprs[x], self.coefficient(x), self.std_error(x))
            for x in self.predictors
        ]
        models_df = with_t_critical(self.table, "df_resid", confidence)
        return project(
            models_df.selectExpr("*", stack_rows(terms, "term, estimate, std_error")),
            *self.by,
            "term",
            "n",
            "estimate",
            "std_error",
            t="try_divide(estimate, std_error)",
            p=t_two_sided_p_value("t", "df_resid"),
            ci_low="estimate - t_critical * std_error",
            ci_high="estimate + t_critical * std_error",
        )

    def statistics(self) -> DataFrame:
        """Return goodness-of-fit statistics per model. They are null if the model is unsolved or fits perfectly."""
        k = len(self.predictors)
        sst = self.moments.cross(self.response, self.response)
        return project(
            null_unless(self.table, "sse > 0", ["sse", "df_resid", "r_squared"]),
            *self.by,
            "n",
            "df_resid",
            "r_squared",
            adj_r_squared="1 - (1 - r_squared) * (n - 1) / df_resid",
            f_stat=f"({sst} - sse) / {k} / (sse / df_resid)",
            f_p=f_p_value("f_stat", str(k), "df_resid"),
            log_likelihood="-n / 2 * (ln(2 * pi() * try_divide(sse, n)) + 1)",
            aic=f"2 * {k + 1} - 2 * log_likelihood",
            bic=f"ln(n) * {k + 1} - 2 * log_likelihood",
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Return the complete rows of ``df`` with their model's ``n`` and their residual, leverage and Cook's distance."""
        models_df = self.table.drop(*(set(df.columns) - set(self.by)))
        linear_terms = " + ".join(
            f"{self.coefficient(x)} * {quoted(x)}" for x in self.predictors
        )
        cooks_distance = f"pow(residual, 2) * leverage / ({len(self.predictors) + 1} * variance * pow(1 - leverage, 2))"
        return project(
            join_group_summary(
                df.where(all_finite(self.moments.columns)), models_df, self.by
            ),
            *df.columns,
            "n",
            residual=f"{quoted(self.response)} - (intercept + {linear_terms})",
            leverage=self.leverage([quoted(x) for x in self.predictors]),
            cooks_distance=f"IF(variance > 0 AND leverage < 1 - 1e-10, {cooks_distance}, NULL)",
        )

    def errors_on(self, test_moments: Moments) -> DataFrame:
        """Compute each model's root mean squared error, ``rmse``, from the moments of a test set."""
        weights = {self.response: "1"} | {
            x: f"-{self.coefficient(x)}" for x in self.predictors
        }
        bias = " + ".join(
            f"{weights[column]} * {test_moments.mean(column)}" for column in weights
        )
        centred_sse = " + ".join(
            f"{weights[a]} * {weights[b]} * {test_moments.cross(a, b)}"
            for a, b in product(weights, repeat=2)
        )
        rmse = f"sqrt(pow({bias} - intercept, 2) + abs(try_divide({centred_sse}, n)))"
        models_df = project(
            self.table,
            *self.by,
            "intercept",
            *map(self.coefficient, self.predictors),
            n_train="n",
        )
        return project(
            models_df.join(test_moments.table, self.by),
            *self.by,
            "n_train",
            n_test="n",
            rmse=rmse,
        )


def net_of(
    df: DataFrame, moments: Moments, control: str, output_names: Mapping[str, str]
) -> DataFrame:
    """Regress each column in ``output_names`` on ``control`` and add its residuals under the mapped name.

    Residuals are null if there are fewer than three rows or the control is constant.
    """
    residuals = {
        name: f"IF(n >= 3, {quoted(column)} - {moments.line_at(column, control, quoted(control))}, NULL)"
        for column, name in output_names.items()
    }
    return project(
        join_group_summary(df, moments.table, moments.by), *df.columns, **residuals
    )


def compute_trend_points(
    points_df: DataFrame, by: Sequence[str], count: int = 100
) -> DataFrame:
    """Return evenly spaced (i, x, y_hat) points on each group's regression line of ``y`` on ``x``, from min to max x."""
    moments = Moments.of(
        points_df.where(all_finite(["x", "y"])),
        ["x", "y"],
        by,
        low="min(x)",
        high="max(x)",
    )
    grid_df = derive(
        moments.table.where("low < high"), i=f"explode(sequence(0, {count - 1}))"
    )
    return project(
        grid_df,
        *by,
        "i",
        x=f"low + i * (high - low) / {count - 1}",
        y_hat=moments.line_at("y", "x", "x"),
    )
