"""Filter documents by per-language perplexity thresholds, using a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import literal
from boxreel.llm.documents import (
    ORDERING_ID_EXPR,
    TEXT_EXPR,
    hint_document_join,
    wrap_rows,
)
from boxreel.llm.kneser_ney import KneserNey
from boxreel.llm.scratch import settle
from boxreel.operators.joins import join_skewed
from boxreel.runtime import materialize

_LANGUAGE_KEY = "nvl(concat('+', lang), '')"
_DIGEST_EXPR = f"xxhash64({TEXT_EXPR})"


@dataclass(frozen=True)
class Calibration:
    """Settings for calibrating per-language perplexity thresholds.

    One in ``held_out_one_in`` trusted texts is held out from training. The threshold is ``margin``
    times the ``quantile`` of the held-out perplexities; without a margin, the quantile would always
    reject a fixed fraction of good text. A language with fewer than ``least_documents`` held-out
    documents falls back to the global threshold.
    """

    quantile: float = 0.95
    margin: float = 1.5
    held_out_one_in: int = 5
    least_documents: int = 20


def _compute_thresholds(
    held_out: DataFrame, calibration: Calibration
) -> tuple[DataFrame, float | None]:
    """Return the thresholds of languages with enough held-out documents, and the global threshold."""
    # Rounding bounds the number of distinct values, so the exact quantile comes from a mergeable histogram.
    quantile_expr = f"exp(percentile(round(ln(perplexity), 3), {calibration.quantile}))"
    threshold_expr = f"{literal(calibration.margin)} * {quantile_expr}"
    lang_thresholds = aggregate(
        derive(held_out, key=_LANGUAGE_KEY),
        ["key"],
        threshold=threshold_expr,
        n="count(*)",
    )
    lang_thresholds = materialize(
        lang_thresholds.where(f"n >= {calibration.least_documents}").drop("n")
    )
    return (
        lang_thresholds,
        aggregate(held_out, [], threshold=threshold_expr).first().threshold,
    )


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, order: int, calibration: Calibration
) -> DataFrame:
    rows = project(docs, "doc_id", "lang", "text", digest=_DIGEST_EXPR)
    trusted = hint_document_join(materialize(trusted.select("doc_id").distinct()))
    # Split by text hash so that duplicates of a held-out text cannot leak into the training set.
    is_held_out = f"pmod(digest, {calibration.held_out_one_in}) = 0"
    model = KneserNey.train(
        rows.where(f"NOT {is_held_out} AND text != ''").join(trusted, "doc_id", "semi"),
        order,
    )
    scores = settle(model.perplexity(rows, "lang", "digest"))
    held_out = materialize(
        scores.where(f"{is_held_out} AND n_tokens > 1").join(trusted, "doc_id", "semi")
    )
    lang_thresholds, global_threshold = _compute_thresholds(held_out, calibration)
    with_thresholds = join_skewed(
        derive(scores, key=_LANGUAGE_KEY), lang_thresholds, ["key"], "left"
    )
    with_thresholds = derive(
        with_thresholds,
        threshold=f"nvl(threshold, {literal(global_threshold) if global_threshold else 'NULL'})",
    )
    return derive(
        with_thresholds, kept="n_tokens > 1 AND nvl(perplexity <= threshold, true)"
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` for every row.

    ``trusted`` contains the ``doc_id`` of known good documents. All of their text is used, either to
    train a single Kneser-Ney model or to calibrate its thresholds, and every document is scored in
    full. A document whose perplexity equals the threshold is kept.

    Null and empty texts are rejected. Null is treated as a separate language, and a null id is never
    trusted. Duplicate rows are each counted and get the same classification. If no trusted text is
    held out, the threshold is null and no text is rejected on perplexity. Other columns are ignored,
    and empty input produces empty output.
    """
    classified = _classify_documents(docs, trusted, order, calibration)
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def filter_by_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``classify_quality``, unchanged."""
    rejected = project(
        _classify_documents(docs, trusted, order, calibration).where("NOT kept"),
        "digest",
        "key",
        id=ORDERING_ID_EXPR,
    )
    rows = wrap_rows(docs, id=ORDERING_ID_EXPR, digest=_DIGEST_EXPR, key=_LANGUAGE_KEY)
    return rows.join(
        hint_document_join(rejected), ["id", "digest", "key"], "anti"
    ).select("row.*")
