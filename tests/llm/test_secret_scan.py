"""Tests for secret scanning. All credentials are synthetic, and most come from a seeded random generator."""

import hashlib
import random
import re
from collections import Counter

import pytest
from boxreel.llm.randomness import (
    ALPHABETS,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
)
from boxreel.llm.secret_scan import false_discovery_cutoff, find_secrets
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted_rows


def generate_random_strings(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def reference_spans(text: str) -> list[tuple[int, int, str, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    return sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )


def test_lower_min_length_detects_shorter_keys(spark):
    docs = make_documents(spark, enumerate(generate_random_strings("base62", 16, 100)))
    detected_at_20, detected_at_16 = (
        find_secrets(docs, shortest=n).where("size(secrets) = 1").count()
        for n in (20, 16)
    )
    assert detected_at_20 == 0 and detected_at_16 >= 95


def test_detects_unknown_key_formats_and_ignores_identifiers(spark):
    keys = (
        generate_random_strings("base62", 32, 60)
        + generate_random_strings("base64", 44, 60)
        + generate_random_strings("base32", 26, 60)
        + generate_random_strings("upper_hex", 40, 60)
    )
    rng = random.Random(1)
    parts = "Account Request Handler Factory Manager Service Default Session Builder".split()
    identifiers = ["get" + "".join(rng.sample(parts, 4)) + "V2" for _ in range(200)]
    identifiers += [
        "the-best-films-of-2019-and-why-they-matter",
        "1234567890" * 3,
        "A1" * 15,
        "docs/version2/guide/index",
    ]
    rows = [
        (n, f"{generate_text(n, 20)} {token} end")
        for n, token in enumerate(keys + identifiers)
    ]
    spans_by_doc = dict(collect_sorted_rows(find_secrets(make_documents(spark, rows))))
    detected = [
        rows[n][1][span.start : span.end]
        for n in spans_by_doc
        for span in spans_by_doc[n]
    ]
    assert len(set(detected) & set(keys)) >= 0.98 * len(keys)
    assert len(set(detected) - set(keys)) <= 0.05 * len(detected)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 200_000)} passwd=abcdef"
    rows = [
        (None, "token=abcdef"),
        (1, ""),
        (2, "token=abcdef"),
        (2, "token=abcdef"),
        (3, long_text),
    ]
    token_spans = [("assign", 6, 12)]
    expected = [
        (None, token_spans),
        (1, []),
        (2, token_spans),
        (2, token_spans),
        (3, [("assign", len(long_text) - 6, len(long_text))]),
    ]
    assert collect_sorted_rows(find_secrets(make_documents(spark, rows))) == expected
    assert find_secrets(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [20, 64])
def test_p_values_of_random_tokens_are_approximately_uniform(encoding, length):
    p_values = [
        randomness_p_value(token, encoding)
        for token in generate_random_strings(encoding, length, 1000)
    ]
    assert 400 <= sum(p >= 0.5 for p in p_values) <= 650
    assert sum(p < 0.001 for p in p_values) <= 12


def test_randomness_checks_detect_non_random_patterns():
    assert (
        infer_encoding("deadbeef00" * 2) == "hex"
        and infer_encoding("Internationalisation") is None
    )
    assert runs_test("a1b7c3f9d0e5b2a8c4f6e1d9", ALPHABETS["hex"]) < 0.001
    assert serial_correlation_test(ALPHABETS["base62"], ALPHABETS["base62"]) < 0.001


def test_false_discovery_cutoff_increases_only_with_excess_low_p_values():
    uniform = Counter(
        {
            cutoff: round(1000 * (1 - cutoff))
            for cutoff in (0.0001, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)
        }
    )
    assert false_discovery_cutoff(uniform, 0.05) == 0.0001
    assert (
        false_discovery_cutoff(
            uniform + Counter({0.0001: 9000, 0.001: 5000, 0.003: 900, 0.01: 40}), 0.05
        )
        == 0.01
    )
