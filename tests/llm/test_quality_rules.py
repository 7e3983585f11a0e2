import random
from collections import Counter

import pytest
from boxreel.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpus import make_documents, generate_text, words
from tests.support import sort_rows, collect_sorted_rows


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        " \x0b",
        "😀#",
        "<é>\t",
        "\xa0",
        "\x85",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [
        (200, None),
        (None, "x " * 6),
        (201, "x " * 5),
        (201, "x " * 5),
        (202, generate_text(1, 60_000) + " a b" * 9),
    ]
    result = apply_rules(make_documents(spark, rows))
    actual = collect_sorted_rows(
        result,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows((doc_id, *counts(text)) for doc_id, text in rows)
    assert result.columns.count("kept") == 1 and collect_sorted_rows(
        result.select("words").distinct()
    ) == [("extra",)]
    assert apply_rules(make_documents(spark, [])).count() == 0


def test_custom_rules_use_inclusive_bounds(spark):
    rules = [
        QualityRule("long", "n_words", most=3),
        QualityRule("stop", "n_stop_words", "n_listed_words", least=1, slack=1),
    ]
    rows = [
        (1, "x", "da"),
        (2, "Og x", "da"),
        (3, "og x y", "da"),
        (4, "w x y z", "da"),
        (5, None, "da"),
    ]
    assert collect_sorted_rows(
        apply_rules(make_documents(spark, rows), rules, {"da": ["og"]}),
        "doc_id",
        "failed_rules",
        "kept",
    ) == [
        (1, [], True),
        (2, [], True),
        (3, ["stop"], False),
        (4, ["long", "stop"], False),
        (5, [], True),
    ]
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(
            make_documents(spark, rows), [QualityRule("odd", "n_vowels", most=1)]
        )


@pytest.mark.parametrize("length", [12, 40, 400])
def test_default_rules_apply_across_lengths_and_unlisted_languages(spark, length):
    # The low-quality text is synthetic.
    noisy_text = " ".join(f"{word}$$" for word in generate_text(1, length).split())
    rows = [
        (1, generate_text(1, length, "cc"), "ru"),
        (2, generate_text(1, length), None),
        (3, noisy_text, "ru"),
    ]
    actual = collect_sorted_rows(
        apply_rules(make_documents(spark, rows)), "doc_id", "failed_rules"
    )
    assert actual == [(1, []), (2, []), (3, ["symbols"])]
