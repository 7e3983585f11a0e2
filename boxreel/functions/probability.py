"""SQL expressions for tail probabilities and quantiles of Student's t and Fisher's F distributions.

Spark SQL has no incomplete beta function, so these call the one in Apache Commons Math, which
ships with Spark. They are intended for aggregated rows. Arguments are repeated in the generated
SQL, so pass column names or short expressions.
"""

from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.functions.sql import literal

# P-values below this threshold are reported as zero.
MIN_P_VALUE = 1e-300
# At or above this threshold the beta function's argument is too close to 1, and Bartlett's
# chi-squared approximation is more accurate.
_LARGE_DOF_THRESHOLD = 10_000_000

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call_java_method(class_name: str, method: str, *args: str) -> str:
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('{class_name}', '{method}', {args_sql}))"


def zero_if_underflow(p: str) -> str:
    return f"IF({p} < {MIN_P_VALUE}, 0D, {p})"


def f_p_value(f: str, dof_model: str, dof_resid: str) -> str:
    """Return the upper-tail probability of the F distribution, or null if there are no residual degrees of freedom."""
    k, dof = f"({dof_model})", f"({dof_resid})"
    exact = _call_java_method(
        _BETA,
        "regularizedBeta",
        f"{dof} / ({dof} + {k} * ({f}))",
        f"{dof} / 2",
        f"{k} / 2",
    )
    approx = _call_java_method(
        _GAMMA,
        "regularizedGammaQ",
        f"{k} / 2",
        f"({dof} / 2 + ({k} - 2) / 4) * log1p({k} * ({f}) / {dof})",
    )
    return f"IF(({f}) >= 0 AND {dof} > 0, {zero_if_underflow(f'IF({dof} < {_LARGE_DOF_THRESHOLD}, {exact}, {approx})')}, NULL)"


def t_two_sided_p_value(t: str, dof: str) -> str:
    return f_p_value(f"pow({t}, 2)", "1", dof)


def correlation_p_value(r: str, dof: str) -> str:
    """Return the two-sided p-value of ``r``: zero for a perfect correlation, null with no degrees of freedom."""
    t_squared = f"({dof}) * pow({r}, 2) / ((1 - ({r})) * (1 + ({r})))"
    return (
        f"IF(abs({r}) = 1, IF(({dof}) > 0, 0D, NULL), {f_p_value(t_squared, '1', dof)})"
    )


def chi_squared_2dof_p_value(statistic: str) -> str:
    """Return the upper-tail probability of the chi-squared distribution with two degrees of freedom."""
    return zero_if_underflow(f"exp(-({statistic}) / 2)")


def with_t_critical(df: DataFrame, dof: str, confidence: float) -> DataFrame:
    """Add ``t_critical``, the half-width of a two-sided confidence interval in standard errors.

    Uses closed forms for one and two degrees of freedom. Otherwise, refines the Cornish-Fisher
    expansion (Abramowitz and Stegun 26.7.5) with Newton's method.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}.")
    level = literal(confidence)
    df = derive(
        df,
        _df=f"IF({dof} > 0, double({dof}), NULL)",
        _z=f"sqrt(2) * {_call_java_method(_ERF, 'erfInv', level)}",
        _log_beta=f"IF(_df > 0, {_call_java_method(_BETA, 'logBeta', '_df / 2', '0.5')}, NULL)",
        t_critical=f"""CASE _df
            WHEN 1 THEN tan(pi() * {level} / 2)
            WHEN 2 THEN {level} * sqrt(2 / (1 - pow({level}, 2)))
            ELSE _z + (pow(_z, 3) + _z) / (4 * _df)
                + (5 * pow(_z, 5) + 16 * pow(_z, 3) + 3 * _z) / (96 * pow(_df, 2))
                + (3 * pow(_z, 7) + 19 * pow(_z, 5) + 17 * pow(_z, 3) - 15 * _z) / (384 * pow(_df, 3))
            END""",
    )
    density = (
        "exp(-(_df + 1) / 2 * log1p(pow(t_critical, 2) / _df) - _log_beta) / sqrt(_df)"
    )
    residual = f"{t_two_sided_p_value('t_critical', '_df')} - (1 - {level})"
    for _ in range(3):
        df = derive(
            df,
            t_critical=f"IF(_df > 1000, t_critical, t_critical + ({residual}) / (2 * {density}))",
        )
    return df.drop("_df", "_z", "_log_beta")
