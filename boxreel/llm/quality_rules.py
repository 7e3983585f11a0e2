"""Heuristic quality filters: threshold rules compiled into a single projection of SQL expressions.

The metrics follow Rae et al. (2021), "Scaling Language Models", appendix A.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.functions.sql import literal
from boxreel.llm.documents import (
    TEXT_EXPR,
    WORD_PATTERN,
    bind_once,
    unwrap_rows,
    wrap_rows,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une".split(),
    "es": "al con de del el en es la las lo los no para por que se un una y".split(),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires the metric ``count``, optionally divided by the metric ``per``, to be within ``least`` and ``most``.

    ``slack`` is an absolute tolerance on the count. It does not scale with document length, so it
    allows for a single outlier word in a short text and is negligible in a long one.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    slack: float = 0

    def broken(self) -> str:
        """Return a SQL predicate that is true if a document violates the rule. A zero denominator passes."""
        violations = [
            f"try_divide({self.count} {sign} {literal(self.slack)}, {self.per or 1}) {operator} {literal(bound)}"
            for sign, operator, bound in (("+", "<", self.least), ("-", ">", self.most))
            if bound is not None
        ]
        return f"nvl({' OR '.join(violations) or 'false'}, false)"


RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.2),
    QualityRule("word_length", "word_chars", "n_words", least=2.5, most=12, slack=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1, slack=2),
    QualityRule("few_letters", "n_letters", "word_chars", least=0.5, slack=10),
    QualityRule("capitals", "n_capitals", "n_letters", most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_listed_words", least=0.02, slack=1
    ),
    QualityRule("stutter", "n_echo_words", "n_words", most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("short_lines", "n_words", "n_lines", least=3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, slack=0.25),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.5, slack=0.5),
)


def _count_repeated_words() -> str:
    """Return SQL that counts the ``words`` covered by duplicate n-grams. Texts without duplicates skip the sort."""
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    hashes = (
        f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> xxhash64({ngram}))"
    )
    by_hash = "sort_array(transform(hashes, (hash, start) -> named_struct('hash', hash, 'start', start)))"
    duplicates = "filter(by_hash, (this, i) -> get(by_hash, i - 1).hash = this.hash OR get(by_hash, i + 1).hash = this.hash)"
    newly_covered = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start))"
    starts = bind_once("by_hash", by_hash, f"sort_array({duplicates}.start)")
    total_covered = bind_once(
        "starts", starts, f"aggregate({newly_covered}, 0, (total, n) -> total + n)"
    )
    count_expr = bind_once(
        "hashes",
        hashes,
        f"IF(size(array_distinct(hashes)) = size(hashes), 0, {total_covered})",
    )
    return f"IF(size(words) > {REPEAT_WINDOW}, {count_expr}, 0)"


def _count_characters(pattern: str) -> str:
    return f"length(body) - length(regexp_replace(body, r'{pattern}+', ''))"


def _build_count_exprs(stop_words: Mapping[str, Iterable[str]]) -> dict[str, str]:
    """Build the SQL for each metric available to rules, from ``lang``, ``body``, ``words`` and non-blank ``lines``."""
    variants = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.capitalize())
        }
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_letters": r"length(regexp_replace(body, r'\P{L}+', ''))",
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(literal, variants or ['']))})))",
        "n_listed_words": f"IF(lang IN ({', '.join(map(literal, stop_words)) or 'NULL'}), size(words), 0)",
        "n_echo_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_repeat_words": _count_repeated_words(),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, Iterable[str]] = STOP_WORDS,
) -> DataFrame:
    """Add metrics computed on the untruncated text, ``failed_rules`` (names, in rule order) and ``kept``.

    ``n_repeat_words`` counts the words covered by 5-grams that occur at least twice, and
    ``n_echo_words`` counts words equal to the previous word. Only lines containing a word are counted.
    ``n_listed_words`` equals ``n_words`` if ``stop_words`` has a list for the row's ``lang`` and is 0
    otherwise, so texts in unsupported or unknown languages never fail the stop word rule.

    Rows are evaluated independently without a shuffle: duplicate rows get the same result, and empty
    input gives empty output. Bounds are inclusive. Null text is treated as empty, with all counts 0.
    The new columns overwrite input columns of the same name.
    """
    count_exprs = _build_count_exprs(stop_words)
    if (
        unknown := {name for rule in rules for name in (rule.count, rule.per) if name}
        - count_exprs.keys()
    ):
        raise ValueError(
            f"Rules cannot use {sorted(unknown)}; the counts are {list(count_exprs)}."
        )
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in count_exprs.items()
    )
    metrics_expr = bind_once(
        "lines",
        rf"filter(split(body, '\n'), line -> line RLIKE {WORD_PATTERN})",
        f"named_struct({fields})",
    )
    metrics_expr = bind_once(
        "body",
        TEXT_EXPR,
        bind_once(
            "words", f"regexp_extract_all(body, {WORD_PATTERN}, 0)", metrics_expr
        ),
    )
    df = wrap_rows(
        docs,
        text="text",
        lang="string(lang)" if "lang" in docs.columns else "string(NULL)",
    )
    df = df.selectExpr("row", f"inline(array({metrics_expr}))")
    rule_checks = ", ".join(
        f"IF({rule.broken()}, {literal(rule.name)}, NULL)" for rule in rules
    )
    df = derive(
        df, failed=f"array_compact(CAST(array({rule_checks}) AS array<string>))"
    )
    return unwrap_rows(
        df,
        **{name: name for name in count_exprs},
        failed_rules="failed",
        kept="size(failed) = 0",
    )
