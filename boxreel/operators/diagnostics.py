"""Least-squares regression diagnostics: residual normality, autocorrelation and design matrix conditioning."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from boxreel.functions.frames import aggregate, derive, null_unless
from boxreel.functions.probability import chi_squared_2dof_p_value
from boxreel.operators.joins import join_group_summary
from boxreel.operators.ordering import with_lag
from boxreel.operators.regression import Fit

_STATISTICS = (
    "skew",
    "kurtosis",
    "jarque_bera",
    "jarque_bera_p",
    "omnibus",
    "omnibus_p",
    "durbin_watson",
    "condition_number",
)


def _condition_number(n: int, means: np.ndarray, crosses: np.ndarray) -> float | None:
    """Compute the design's condition number from its moments, via a triangular factor with the same singular values."""
    k = len(means)
    factor = np.zeros((k + 1, k + 1))
    try:
        factor[0] = np.sqrt(n) * np.append(1, means)
        factor[1:, 1:] = np.linalg.cholesky(crosses.reshape(k, k)).T
        return np.linalg.cond(factor)
    except np.linalg.LinAlgError:
        return None


@F.pandas_udf(DoubleType())
def _condition_numbers(
    counts: pd.Series, means: pd.Series, crosses: pd.Series
) -> pd.Series:
    models = zip(counts, means, crosses)
    return pd.Series(
        [_condition_number(n, *moments) if n else None for n, *moments in models],
        dtype=float,
    )


def _with_omnibus(residual_stats: DataFrame) -> DataFrame:
    """Add the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), in their notation. Requires n >= 8."""
    skew_test = derive(
        residual_stats,
        _n="IF(n >= 8, double(n), NULL)",
        _y="skew * sqrt((_n + 1) * (_n + 3) / (6 * (_n - 2)))",
        _beta2="3 * (_n * _n + 27 * _n - 70) * (_n + 1) * (_n + 3) / ((_n - 2) * (_n + 5) * (_n + 7) * (_n + 9))",
        _w2="sqrt(2 * (_beta2 - 1)) - 1",
        _z_skew="asinh(_y * sqrt((_w2 - 1) / 2)) / sqrt(ln(_w2) / 2)",
    )
    return derive(
        skew_test,
        _spread="24 * _n * (_n - 2) * (_n - 3) / (pow(_n + 1, 2) * (_n + 3) * (_n + 5))",
        _x="(kurtosis - 3 * (_n - 1) / (_n + 1)) / sqrt(_spread)",
        _root_beta1="""6 * (_n * _n - 5 * _n + 2) / ((_n + 7) * (_n + 9))
            * sqrt(6 * (_n + 3) * (_n + 5) / (_n * (_n - 2) * (_n - 3)))""",
        _a="6 + 8 / _root_beta1 * (2 / _root_beta1 + sqrt(1 + 4 / pow(_root_beta1, 2)))",
        _z_kurtosis="""(1 - 2 / (9 * _a) - cbrt(try_divide(1 - 2 / _a, 1 + _x * sqrt(2 / (_a - 4)))))
            / sqrt(2 / (9 * _a))""",
        omnibus="pow(_z_skew, 2) + pow(_z_kurtosis, 2)",
    )


def compute_diagnostics(fit: Fit, df: DataFrame, order: str) -> DataFrame:
    """Compute residual skewness and kurtosis, two normality tests, Durbin-Watson and the condition number per model.

    ``order`` is the unique column that orders the residuals for Durbin-Watson. The statistics are
    null if the model could not be fitted or fits perfectly.
    """
    residuals = fit.residuals(df).select(*fit.by, order, "residual")
    stats = aggregate(
        with_lag(residuals, "residual", order, fit.by),
        fit.by,
        skew="skewness(residual)",
        kurtosis="kurtosis(residual) + 3",
        durbin_watson="try_divide(sum(pow(residual - previous, 2)), sum(pow(residual, 2)))",
    )
    models = (
        fit.table.join(stats, fit.by, "left")
        if fit.by
        else join_group_summary(fit.table, stats, [])
    )
    means = F.array(*map(fit.moments.mean, fit.predictors))
    cross_products = F.array(
        *(fit.moments.cross(a, b) for a, b in product(fit.predictors, repeat=2))
    )
    diagnostics = derive(
        _with_omnibus(
            models.withColumn(
                "condition_number", _condition_numbers("n", means, cross_products)
            )
        ),
        omnibus_p=chi_squared_2dof_p_value("omnibus"),
        jarque_bera="n / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4)",
        jarque_bera_p=chi_squared_2dof_p_value("jarque_bera"),
    )
    return null_unless(diagnostics, "sse > 0", _STATISTICS).select(
        *fit.by, "n", *_STATISTICS
    )
