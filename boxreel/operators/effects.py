"""Additive effects of two crossed factors, such as films and their raters.

The effects minimise the sum of squared errors with an L2 (ridge) penalty. Given the rater effects,
the item effects are shrunken means, so only the rater effects are unknown. They are solved with the
preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which needs one pass per
iteration. Both sets of effects stay distributed; only three scalars per iteration reach the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import literal, quoted
from boxreel.operators.joins import repeated_join
from boxreel.runtime import IterationCheckpointer, materialize, materialize_and_measure

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Effects:
    """A fitted model: the overall mean, plus the count ``n`` and ``effect`` of each item and rater.

    Items also include their unadjusted mean, ``raw_mean``. The overall mean is None if there are no scores.
    """

    mean: float | None
    items: DataFrame
    raters: DataFrame


@dataclass(frozen=True)
class _ItemRaterTotals:
    """The score count ``n`` and ``total`` per (item, rater), with reusable joins on item and on rater."""

    table: DataFrame
    join_items: Callable[[DataFrame], DataFrame]
    join_raters: Callable[[DataFrame], DataFrame]
    penalty: float

    def item_effects(self, df: DataFrame, target_expr: str) -> DataFrame:
        """Fit regularised item effects to ``target_expr``, which is evaluated per (item, rater) row."""
        effect = f"sum({target_expr}) / (sum(n) + {literal(self.penalty)})"
        return aggregate(
            df, ["item"], n="sum(n)", raw_mean="sum(total) / sum(n)", effect=effect
        )

    def rater_sums(self, items: DataFrame, **agg_exprs: str) -> DataFrame:
        """Join each item's ``effect`` to the totals and aggregate by rater."""
        return aggregate(
            self.join_items(items.select("item", "effect")), ["rater"], **agg_exprs
        )


def _with_correction(totals: _ItemRaterTotals, raters: DataFrame) -> DataFrame:
    """Add the preconditioned residual, ``correction``, and its ``impact`` on the residuals after refitting items."""
    raters = derive(raters, correction=f"residual / (n + {literal(totals.penalty)})")
    items = totals.item_effects(
        totals.join_raters(raters.select("rater", "correction")), "n * correction"
    )
    absorbed = totals.rater_sums(items, absorbed="sum(n * effect)")
    return derive(raters.join(absorbed, "rater"), impact="residual - absorbed").drop(
        "absorbed"
    )


def _solve_rater_effects(
    totals: _ItemRaterTotals, centred_expr: str, tolerance: float
) -> DataFrame:
    items = totals.item_effects(totals.table, centred_expr)
    raters = totals.rater_sums(
        items, n="sum(n)", residual=f"sum({centred_expr} - n * effect)"
    )
    raters = derive(raters, effect="0D", direction="0D", direction_impact="0D")
    checkpointer = IterationCheckpointer()
    residual_norm_sq = None
    step_size = None
    for iteration in range(_MAX_ITERATIONS):
        raters, metrics = checkpointer.store(
            _with_correction(totals, raters),
            energy="sum(residual * correction)",
            curvature="sum(impact * correction)",
            worst="nvl(max(abs(residual)), 0)",
        )
        # The penalty makes the system diagonally dominant, so the residual bounds the error.
        if metrics["worst"] <= tolerance * totals.penalty:
            return raters
        beta = metrics["energy"] / residual_norm_sq if iteration else 0.0
        residual_norm_sq = metrics["energy"]
        step_size = residual_norm_sq / (
            metrics["curvature"]
            - (beta * residual_norm_sq / step_size if iteration else 0.0)
        )
        raters = derive(
            raters,
            direction=f"correction + {literal(beta)} * direction",
            direction_impact=f"impact + {literal(beta)} * direction_impact",
        )
        raters = derive(
            raters,
            effect=f"effect + {literal(step_size)} * direction",
            residual=f"residual - {literal(step_size)} * direction_impact",
        )
    raise RuntimeError(f"The effects did not settle in {_MAX_ITERATIONS} steps.")


def fit_two_way_effects(
    scores: DataFrame,
    item: str,
    rater: str,
    score: str,
    penalty: float = 1.0,
    tolerance: float = 1e-6,
) -> Effects:
    """Fit ``score = mean + item effect + rater effect``, with every effect accurate to within ``tolerance``."""
    valid_df = project(
        scores, item=quoted(item), rater=quoted(rater), score=f"double({quoted(score)})"
    ).dropna()
    aggregated_df = aggregate(
        valid_df, ["item", "rater"], n="count(*)", total="sum(score)"
    )
    table, metrics = materialize_and_measure(aggregated_df, mean="sum(total) / sum(n)")
    centred_expr = f"(total - n * {literal(metrics['mean'] or 0)})"
    with repeated_join(table, ["item"]) as join_items, repeated_join(
        table, ["rater"]
    ) as join_raters:
        totals = _ItemRaterTotals(table, join_items, join_raters, penalty)
        raters = _solve_rater_effects(totals, centred_expr, tolerance).select(
            "rater", "n", "effect"
        )
        items = materialize(
            totals.item_effects(
                join_raters(raters.drop("n")), f"{centred_expr} - n * effect"
            )
        )
    return Effects(
        metrics["mean"],
        items.withColumnRenamed("item", item),
        raters.withColumnRenamed("rater", rater),
    )
