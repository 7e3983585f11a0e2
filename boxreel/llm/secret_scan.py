"""Detect credentials in text, using regexes for known formats and randomness tests for unknown ones."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from boxreel.functions.frames import aggregate, project
from boxreel.functions.sql import literal
from boxreel.llm.documents import texts
from boxreel.llm.randomness import infer_encoding, randomness_p_value
from boxreel.runtime import materialize

# Known formats as (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "random")

_TOKEN = r"[A-Za-z0-9+/_-]{%d,}"
_PLAIN_TOKEN = r"[A-Za-z0-9]{%d,}"
# Candidate p-value cutoffs for each stratum. Tokens below the lowest cutoff are never reported.
_P_VALUE_CUTOFFS = (0.0001, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)
_LENGTH_BUCKETS = (8, 12, 16, 20, 24, 32, 48, 64, 128)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "stratum": pa.string(),
        "p": pa.float64(),
    }
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "found": pa.list_(_SPAN_TYPE)})


def _score_candidate(match: re.Match) -> dict | None:
    token = match.group()
    if encoding := infer_encoding(token):
        stratum = f"{encoding}/{max(length for length in _LENGTH_BUCKETS if length <= len(token))}"
        return dict(
            kind="random",
            start=match.start(),
            end=match.end(),
            stratum=stratum,
            p=randomness_p_value(token, encoding),
        )
    return None


def _scan_text(text: str, shortest: int, with_names: bool) -> list[dict]:
    """Return the spans of known-format secrets, plus the remaining candidate tokens with their p-values."""
    findings = []
    masked_bytes = bytearray(text.encode("ascii", "replace"))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                findings.append(
                    dict(
                        kind=kind, start=match.start() if with_names else start, end=end
                    )
                )
                masked_bytes[start:end] = b" " * (end - start)
    masked_text = masked_bytes.decode()
    for match in re.finditer(_TOKEN % shortest, masked_text):
        candidate = _score_candidate(match)
        findings.append(candidate)
        if not match.group().isalnum() and (
            not candidate or candidate["p"] < _P_VALUE_CUTOFFS[0]
        ):
            # A key may be a path segment or follow a human-readable prefix.
            findings.extend(
                map(
                    _score_candidate,
                    re.compile(_PLAIN_TOKEN % shortest).finditer(
                        masked_text, *match.span()
                    ),
                )
            )
    return sorted(
        filter(None, findings),
        key=lambda span: (span["start"], KINDS.index(span["kind"])),
    )


def _scan_batches(
    shortest: int, with_names: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in PATTERNS.values()), _TOKEN % shortest]
    )
    for batch in batches:
        prefiltered = zip(
            batch["text"],
            pc.match_substring_regex(batch["text"], prefilter_pattern).to_pylist(),
        )
        findings = [
            _scan_text(text.as_py(), shortest, with_names) if has_match else []
            for text, has_match in prefiltered
        ]
        yield pa.record_batch([batch["doc_id"], findings], schema=_FINDINGS_SCHEMA)


def false_discovery_cutoff(pass_counts: Mapping[float, int], max_fdr: float) -> float:
    """Return the lowest p-value cutoff whose estimated false discovery rate is at most ``max_fdr``.

    ``pass_counts`` maps each cutoff to the number of tokens in a stratum with at least that p-value.
    Random tokens have uniform p-values, so their total is estimated from the count at the highest
    cutoff (Storey, 2002), plus a margin of two standard deviations. Tokens passing a cutoff in excess
    of the expected number of random ones count as false discoveries.
    """
    tail_count = pass_counts[_P_VALUE_CUTOFFS[-1]] + 1
    n_random = (tail_count + 2 * math.sqrt(tail_count)) / (1 - _P_VALUE_CUTOFFS[-1])
    return next(
        cutoff
        for cutoff in _P_VALUE_CUTOFFS
        if pass_counts[cutoff] - n_random * (1 - cutoff)
        <= max_fdr * pass_counts[cutoff]
    )


def _compute_stratum_cutoffs(findings: DataFrame, max_fdr: float) -> dict[str, float]:
    """Compute the p-value cutoff for each stratum.

    Collects only one count per encoding, length bucket and cutoff, regardless of corpus size.
    """
    candidates = findings.selectExpr("inline(found)").where("kind = 'random'")
    passed = project(
        candidates,
        "stratum",
        cut=f"explode(filter(array({', '.join(map(literal, _P_VALUE_CUTOFFS))}), c -> p >= c))",
    )
    pass_counts = defaultdict(Counter)
    for stratum, cutoff, n_tokens in aggregate(
        passed, ["stratum", "cut"], tokens="count(*)"
    ).collect():
        pass_counts[stratum][cutoff] = n_tokens
    return {
        stratum: false_discovery_cutoff(counts, max_fdr)
        for stratum, counts in pass_counts.items()
    }


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    shortest: int = 20,
    with_names: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: (kind, start, end) spans in code points, end exclusive.

    A span covers only the secret unless ``with_names`` is set, in which case it covers the full
    pattern match, including the variable name in an assignment. Spans are sorted by start, then in
    ``KINDS`` order. Matches of ``PATTERNS`` are always reported. Any other token of at least ``shortest``
    characters is tested for randomness against its inferred alphabet, and reported as ``random`` if
    it passes; the tests have little power below 20 characters. Cutoffs are calibrated on the whole
    corpus, per encoding and length bucket, so that at most ``false_discovery_rate`` of those findings
    are estimated to be ordinary text.

    Null text is treated as empty, and long texts are scanned without truncation. IDs are passed
    through, so null and duplicate IDs are allowed, and duplicate rows are each reported. Other columns
    are ignored, and empty input gives empty output.
    """
    if shortest < _LENGTH_BUCKETS[0]:
        raise ValueError(
            f"Tokens of fewer than {_LENGTH_BUCKETS[0]} symbols cannot be tested."
        )
    findings = materialize(
        texts(docs).mapInArrow(
            partial(_scan_batches, shortest, with_names),
            from_arrow_schema(_FINDINGS_SCHEMA),
        )
    )
    cutoffs = {"": 1.0} | _compute_stratum_cutoffs(findings, false_discovery_rate)
    cutoff_expr = f"try_element_at(map({', '.join(f'{literal(stratum)}, {literal(p)}' for stratum, p in cutoffs.items())}), s.stratum)"
    reported_expr = f"filter(found, s -> s.kind != 'random' OR s.p >= {cutoff_expr})"
    span_expr = "named_struct('kind', s.kind, 'start', s.start, 'end', s.end)"
    return project(
        findings, "doc_id", secrets=f"transform({reported_expr}, s -> {span_expr})"
    )
