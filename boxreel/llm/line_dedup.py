"""Deduplicate runs of lines across a corpus, keeping the first occurrence. Uses only SQL functions."""

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, project
from boxreel.llm.documents import (
    ORDERING_ID_EXPR,
    bind_once,
    hint_document_join,
    unwrap_rows,
    wrap_rows,
)
from boxreel.llm.scratch import settle
from boxreel.operators.joins import join_skewed

_DOCUMENT_KEY_EXPRS = {"id": ORDERING_ID_EXPR, "digest": "xxhash64(text)"}
_LINES_EXPR = r"split(text, '\n', -1)"
_WHITESPACE_LITERAL = r"' \t\r\u000b\u000c'"


def _build_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return the 128-bit hash, document key and line range of each sliding window of ``width`` non-blank lines."""
    trimmed = f"transform({_LINES_EXPR}, (line, number) -> named_struct('number', number, 'words', btrim(line, {_WHITESPACE_LITERAL})))"
    non_blank = f"filter({trimmed}, line -> line.words != '')"
    hashed = f"transform({non_blank}, line -> named_struct('number', line.number, 'hash', xxhash64(line.words)))"
    window_starts = project(docs, **_DOCUMENT_KEY_EXPRS, lines=hashed).selectExpr(
        "*",
        f"explode(IF(size(lines) >= {width}, sequence(0, size(lines) - {width}), NULL)) AS start",
    )
    hashes = ", ".join(f"lines[start + {offset}].hash" for offset in range(width))
    return project(
        window_starts,
        *_DOCUMENT_KEY_EXPRS,
        high=f"xxhash64(1, {hashes})",
        low=f"xxhash64(2, {hashes})",
        first="lines[start].number",
        last=f"lines[start + {width - 1}].number",
    )


def repeated_line_spans(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``spans``, the disjoint (first, last) line ranges to remove, for each document that has any."""
    windows = settle(_build_line_windows(docs, width))
    position = "struct(id, digest, first)"
    position_bounds = aggregate(
        windows, ["high", "low"], earliest=f"min({position})", latest=f"max({position})"
    )
    duplicate_keys = settle(position_bounds.where("earliest != latest").drop("latest"))
    duplicates = join_skewed(windows, duplicate_keys, ["high", "low"]).where(
        f"{position} > earliest"
    )
    duplicates_by_doc = aggregate(
        duplicates,
        list(_DOCUMENT_KEY_EXPRS),
        windows="sort_array(collect_set(struct(first, last)))",
    )
    span_starts = "filter(windows, (this, i) -> nvl(get(windows, i - 1).last + 1 < this.first, true))"
    span_ends = "filter(windows, (this, i) -> nvl(this.last + 1 < get(windows, i + 1).first, true))"
    merged_spans = f"zip_with({span_starts}, {span_ends}, (a, z) -> named_struct('first', a.first, 'last', z.last))"
    return project(duplicates_by_doc, *_DOCUMENT_KEY_EXPRS, spans=merged_spans)


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove the lines in every window of ``width`` consecutive lines that duplicates an earlier window.

    Windows overlap. Lines are compared with surrounding whitespace trimmed; blank lines are skipped,
    and are removed only when inside a removed window. Occurrences are ordered by ``doc_id`` (nulls
    last), then by line number, so duplicates within a document are also removed.

    Every input row is returned with its deduplicated ``text``, ``n_lines`` (the original count),
    ``n_removed_lines`` and ``removed_spans`` (zero-based, inclusive line ranges). These overwrite
    input columns of the same names, and all other columns pass through.

    A null text stays null and has no lines. A text with fewer than ``width`` non-blank lines is
    unchanged, and one with all lines removed becomes empty. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by
    hash. Long texts are not truncated, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("A window needs at least one line.")
    spans = hint_document_join(settle(repeated_line_spans(docs, width)))
    df = wrap_rows(docs, **_DOCUMENT_KEY_EXPRS).join(
        spans, list(_DOCUMENT_KEY_EXPRS), "left"
    )
    df = project(df, "row", text="row.text", spans="nvl(spans, array())")
    slice_starts = "array_prepend(transform(spans, span -> span.last + 1), 0)"
    slice_stops = "array_append(spans.first, size(lines))"
    retained_lines = f"flatten(zip_with({slice_starts}, {slice_stops}, (resume, stop) -> slice(lines, resume + 1, stop - resume)))"
    return unwrap_rows(
        df,
        text=rf"IF(size(spans) = 0, text, array_join({bind_once('lines', _LINES_EXPR, retained_lines)}, '\n'))",
        n_lines=f"bigint(nvl(array_size({_LINES_EXPR}), 0))",
        n_removed_lines="aggregate(spans, 0L, (total, span) -> total + span.last - span.first + 1)",
        removed_spans="spans",
    )
