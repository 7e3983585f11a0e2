"""Shared critic and release study models: regress outcome ``y`` on score ``x``, controlling for log budget ``z``."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.functions.probability import correlation_p_value
from boxreel.functions.sql import literal, stack_rows
from boxreel.operators.correlation import partial_test
from boxreel.operators.diagnostics import compute_diagnostics
from boxreel.operators.moments import Moments
from boxreel.operators.regression import Fit
from boxreel.runtime import create_small_table
from boxreel.sources.store import Output

LOG_BUDGET = "log_production_budget"


def with_log_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add each column's natural logarithm as ``log_<column>``. Values are expected to be positive."""
    return derive(df, **{f"log_{column}": f"ln({column})" for column in columns})


@dataclass(frozen=True)
class ScoreModels:
    """Regression models that share a film dataset; ``scores`` maps each outcome to its score column.

    Model inputs are stacked so that all models are fitted in a single scan. If all models use the
    same films, pass precomputed column moments as ``known`` to skip that scan.
    """

    dataset: DataFrame
    scores: Mapping[str, str]
    known: Moments | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """One row per model and film. ``x`` is null if the film is missing the model's score."""
        stack_expr = stack_rows(
            [(literal(y), literal(x), x, y) for y, x in self.scores.items()],
            "outcome, score, x, y",
        )
        return self.dataset.selectExpr(
            "movie_id",
            "year(reldate) AS release_year",
            f"{LOG_BUDGET} AS z",
            stack_expr,
        )

    @cached_property
    def moments(self) -> Moments:
        """One row of moments per model, including models with no films."""
        if self.known:
            model_columns = {(y, x): (x, LOG_BUDGET, y) for y, x in self.scores.items()}
            return self.known.split(
                model_columns, ["x", "z", "y"], ["outcome", "score"]
            )
        keys_df = create_small_table(
            self.dataset.sparkSession,
            self.scores.items(),
            "outcome string, score string",
        )
        df = self.rows.unionByName(keys_df, allowMissingColumns=True)
        return Moments.of(
            df, ["x", "z", "y"], ["outcome", "score"], dataset_rows="count(movie_id)"
        )

    @cached_property
    def fit(self) -> Fit:
        return Fit.of(self.moments, "y", ["x", "z"]).stored()

    def yearly_moments(self) -> Moments:
        return Moments.of(
            self.rows.where("x IS NOT NULL"),
            ["x", "z", "y"],
            ["outcome", "release_year"],
        )

    def findings(self) -> DataFrame:
        """Return one row per model with its Pearson and partial correlations, trend line and regression results."""
        fit, moments = self.fit, self.fit.moments
        return derive(
            fit.table,
            r=moments.r("x", "y"),
            partial_r=moments.partial_r("x", "y", "z"),
            partial_p=correlation_p_value("partial_r", "n - 2"),
            trend_slope=moments.slope("y", "x"),
            trend_intercept=moments.intercept("y", "x"),
            coef_score=fit.coefficient("x"),
            coef_budget=fit.coefficient("z"),
            p_score=fit.p_value("x"),
        )

    def coefficients(self) -> DataFrame:
        return self.fit.coefficients({"x": "score", "z": literal(LOG_BUDGET)}).drop(
            "score"
        )

    def statistics(self) -> DataFrame:
        return self.fit.statistics().drop("score")

    def diagnostics(self) -> DataFrame:
        return compute_diagnostics(self.fit, self.rows, order="movie_id").drop("score")

    def reports(self, study: str) -> dict[str, Output]:
        """Return the partial correlation, coefficient, fit and diagnostic outputs, keyed by table name."""
        return {
            f"{study}_partials": partial_test(self.fit.moments),
            f"{study}_coefficients": self.coefficients,
            f"{study}_fit": self.statistics,
            f"{study}_diagnostics": self.diagnostics,
        }
