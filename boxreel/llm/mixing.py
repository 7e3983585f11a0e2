"""Sample sources to target weights using hash thresholds, with only SQL functions and no document sort.

Every document has a deterministic hash. Each source is repeated for as many full epochs as its
target allows, plus a partial epoch of the documents whose hash is below a threshold. The threshold
comes from a histogram of word counts by hash bucket, refined only in the bucket where the budget
runs out. Samples are nested: with the same seed, the mix for a larger budget is a superset of the
mix for a smaller one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import array_of, literal
from boxreel.llm.documents import TEXT_EXPR, WORD_PATTERN, unwrap_rows, wrap_rows
from boxreel.operators.joins import join_skewed
from boxreel.operators.ordering import with_row_numbers
from boxreel.runtime import materialize, materialize_and_measure

_HASH_BITS, _BUCKET_BITS = 60, 10
# Null-safe join key for the source column.
_SOURCE_KEY = "nvl(concat('+', source), '')"

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that weights sources by name. Unlisted and null sources default to ``others``."""
    entries = ", ".join(
        f"{literal(name)}, {literal(float(weight))}" for name, weight in weights.items()
    )
    lookup_expr = f"try_element_at(map({entries}), source)" if entries else "NULL"
    return lambda sources: derive(
        sources, weight=f"nvl({lookup_expr}, {literal(float(others))})"
    )


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources in code point order, nulls last."""
    weight_expr = f"{array_of(literal(float(weight)) for weight in weights)}[int(place % {len(weights)})]"

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(
            derive(sources, unnamed="source IS NULL"), "place", 0, ["unnamed", "source"]
        )
        return project(numbered, *sources.columns, weight=weight_expr)

    return assign_weights


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    return materialize(
        project(
            docs,
            "doc_id",
            "source",
            size=f"bigint(regexp_count({TEXT_EXPR}, {WORD_PATTERN}))",
        )
    )


def _hash(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}L, bigint(doc_id)), {64 - _HASH_BITS})"


def _with_targets(sources: DataFrame, fraction: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap_expr = f"{max_repeats} * double(source_size)"
    budget_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = f"{cap_expr} < {literal(budget_per_weight)} * weight"
        totals = aggregate(
            sources,
            [],
            full=f"count_if({is_capped})",
            left=f"{literal(float(fraction))} * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))",
            open_weight=f"sum(IF({is_capped}, 0, weight))",
            invalid="count_if(weight IS NULL OR weight < 0 OR isnan(weight))",
        ).first()
        if totals.invalid:
            raise ValueError("Every source needs a weight of 0 or more.")
        if totals.full <= prev_capped_count or not totals.open_weight:
            return derive(
                sources,
                target=f"least({cap_expr}, {literal(budget_per_weight)} * weight)",
            )
        budget_per_weight = totals.left / totals.open_weight
        prev_capped_count = totals.full


def _compute_thresholds(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find, per source, the hash threshold that brings the total sampled size closest to its ``budget``."""
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = derive(candidates, bucket=f"shiftright(hash, {shift})")
        histogram = aggregate(
            bucketed,
            ["key", "bucket"],
            words="sum(size)",
            low="min(hash)",
            high="max(hash)",
        )
        histogram = derive(
            histogram,
            before="sum(words) OVER (PARTITION BY key ORDER BY bucket) - words",
        )
        boundary = histogram.join(budgets, "key").where(
            "before <= budget AND budget < before + words"
        )
        boundary = project(
            boundary, "key", "words", "low", "high", budget="budget - before"
        )
        boundary, metrics = materialize_and_measure(
            boundary, divisible="count_if(low < high)"
        )
        if not metrics["divisible"]:
            break
        with_bounds = join_skewed(
            candidates, boundary.select("key", "low", "high"), ["key"]
        )
        candidates = materialize(
            with_bounds.where("hash BETWEEN low AND high").select("key", "hash", "size")
        )
        budgets = boundary.select("key", "budget")
    return project(boundary, "key", threshold="low + IF(2 * budget >= words, 1, 0)")


@dataclass(frozen=True)
class MixPlan:
    """Per-source plan: ``source_size``, ``target``, full ``epochs`` and the partial epoch's hash ``threshold``."""

    sources: DataFrame
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, replacing input columns with the same names.

        Documents whose source is not in the plan get 0 copies.
        """
        rows = join_skewed(
            wrap_rows(docs, key=_SOURCE_KEY, hash=_hash(self.seed)),
            self.sources,
            ["key"],
            "left",
        )
        copies_expr = "nvl(epochs + IF(hash < threshold, 1, 0), 0)"
        return unwrap_rows(
            rows, source_size="source_size", target="target", copies=copies_expr
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, emitting each row unchanged once per planned copy."""
        with_copy_counts = self.with_copies(
            wrap_rows(docs, doc_id="doc_id", source="source")
        )
        return with_copy_counts.selectExpr(
            "row", "explode(array_repeat(0, copies))"
        ).select("row.*")


def plan_mix(
    sizes: DataFrame,
    weighting: WeightingStrategy,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus size from each document's ``doc_id``, ``source`` and ``size``.

    Each source's target is capped at ``max_repeats`` times its size, and the excess is redistributed
    to the other sources by weight. Documents are never split, so a source misses its target by at
    most half a document. Sampling depends only on ids, sizes and ``seed``.

    Null is treated as a separate source, and a null size counts as 0. A source with no words has
    target 0 and is excluded. Rows of a source that share an id (including null) all count and are
    sampled together. Very long documents are also included in full or not at all. Other columns are
    ignored, and empty input produces an empty mix.
    """
    if fraction < 0 or max_repeats < 1:
        raise ValueError(
            "The share cannot be negative, and a document must be allowed at least once."
        )
    sizes = project(
        sizes, "source", key=_SOURCE_KEY, hash=_hash(seed), size="nvl(bigint(size), 0)"
    )
    sources = materialize(
        weighting(aggregate(sizes, ["key", "source"], source_size="sum(size)"))
    )
    sources = derive(
        _with_targets(sources, fraction, max_repeats),
        epochs="nvl(int(try_divide(target, source_size)), 0)",
    )
    budgets = project(sources, "key", budget="target - epochs * source_size").where(
        "budget > 0"
    )
    thresholds = _compute_thresholds(sizes.where("size > 0").drop("source"), budgets)
    return MixPlan(materialize(sources.join(thresholds, "key", "left")), seed)
