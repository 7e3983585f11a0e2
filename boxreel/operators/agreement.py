"""Compute pairwise inter-rater agreement on the items that both raters have scored.

Two exact pruning rules limit self-join blowup on popular items. Raters with too few items cannot
qualify. A pair that shares ``m`` items must share one outside the ``m - 1`` most popular, so those
hub items are excluded from the join: their scores are pivoted into per-rater columns and added afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.operators.joins import KeySpread, join_skewed
from boxreel.operators.moments import correlation_sql
from boxreel.runtime import materialize

# Contribution of one shared item, with scores a and b, to each of a rater pair's sums.
_SUM_EXPRESSIONS = {
    "shared": "1",
    "sum_a": "{a}",
    "sum_b": "{b}",
    "sum_aa": "{a} * {a}",
    "sum_ab": "{a} * {b}",
    "sum_bb": "{b} * {b}",
    "sum_gap": "abs({a} - {b})",
}


def _get_candidate_scores(
    scores: DataFrame, min_shared: int
) -> tuple[DataFrame, list[str]]:
    """Return the scores that can produce a candidate pair, and the names of the per-rater hub score columns."""
    item_counts = aggregate(scores, ["item"], crowd="count(*)")
    hubs = [
        row.item
        for row in item_counts.orderBy(F.desc("crowd"), "item").take(min_shared - 1)
    ]
    hub_columns = {
        f"hub_{i}": F.max(F.when(F.col("item") == hub, F.col("score")))
        for i, hub in enumerate(hubs)
    }
    raters = scores.groupBy("rater").agg(
        F.expr("count(*) AS items"), *(c.alias(n) for n, c in hub_columns.items())
    )

    candidates = join_skewed(
        scores.where(~F.col("item").isin(hubs)),
        item_counts.where("crowd > 1"),
        ["item"],
    )
    candidates = join_skewed(
        candidates, raters.where(F.col("items") >= min_shared), ["rater"]
    )
    return materialize(candidates), list(hub_columns)


def _aggregate_rater_pairs(candidates: DataFrame, hub_columns: list[str]) -> DataFrame:
    def with_suffix(suffix: str) -> DataFrame:
        return project(
            candidates,
            "item",
            **{
                f"{column}_{suffix}": column
                for column in ("rater", "score", *hub_columns)
            },
        )

    def build_sum_sql(term: str) -> str:
        hub_terms = [
            f"IF({h}_a + {h}_b IS NULL, 0, {term.format(a=f'{h}_a', b=f'{h}_b')})"
            for h in hub_columns
        ]
        return f"sum({term.format(a='score_a', b='score_b')}) + max({' + '.join(['0', *hub_terms])})"

    # Each row's join fan-out is its item's rater count, so use that as the weight to split remaining hot keys.
    spread = KeySpread.measure(candidates, ["item"], weight="crowd")
    pairs = join_skewed(
        with_suffix("a"), with_suffix("b"), ["item"], spread=spread
    ).where("rater_a < rater_b")
    return aggregate(
        pairs,
        ["rater_a", "rater_b"],
        **{name: build_sum_sql(term) for name, term in _SUM_EXPRESSIONS.items()},
    )


def compute_rater_agreement(scores: DataFrame, min_shared: int) -> DataFrame:
    """Return (rater_a, rater_b, shared, mean_gap, mean_abs_gap, r) for pairs sharing at least ``min_shared`` items.

    ``scores`` has one integer ``score`` per ``item`` and ``rater``, so the floating-point sums are exact.
    """
    scores = materialize(project(scores, "item", "rater", score="double(score)"))
    sums = derive(
        _aggregate_rater_pairs(*_get_candidate_scores(scores, min_shared)).where(
            F.col("shared") >= min_shared
        ),
        s_aa="shared * sum_aa - sum_a * sum_a",
        s_ab="shared * sum_ab - sum_a * sum_b",
        s_bb="shared * sum_bb - sum_b * sum_b",
    )
    mean_diffs = {
        "mean_gap": "(sum_a - sum_b) / shared",
        "mean_abs_gap": "sum_gap / shared",
    }
    return project(
        sums,
        "rater_a",
        "rater_b",
        "shared",
        **mean_diffs,
        r=correlation_sql("s_ab", "s_aa", "s_bb"),
    )
