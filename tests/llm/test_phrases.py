import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxreel.llm.fm_index import SEPARATOR_ID, FmIndex, burrows_wheeler
from boxreel.llm.phrases import frequent_phrases, rank_collocations
from boxreel.runtime import create_small_table
from tests.llm.corpus import make_documents
from tests.support import sort_rows, collect_sorted_rows


def reference_ngram_counts(rows, max_words=5) -> Counter:
    """Count word n-grams per language. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, min_count, top_k, nested_percent=100) -> list[tuple]:
    ngram_counts = reference_ngram_counts(rows)
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= nested_percent * ngram_counts[lang, words[start:end]]
    }
    scored, ranks = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        count, total_words = ngram_counts[lang, words], ngram_counts[lang, ()]
        split_counts = [
            (ngram_counts[lang, words[:split]], ngram_counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(
            split_counts,
            key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total_words,
                1000 * count * total_words // (left * right),
            )
        )
    result = []
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *fields)] * (ranks[lang] <= top_k)
    return sort_rows(result)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "a ",
        "A\t",
        "b ",
        "é ",
        "É ",
        "😀 ",
        "￮ ",
        "x\xa0y ",
        ". ",
        "\n",
        "\x0b",
        ",",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        f"rare{n} New York City is far. so far so good{n % 2}" for n in range(150)
    ]
    rows = [(n, text, [None, "und", "en", ""][n % 4]) for n, text in enumerate(texts)]
    return rows + [
        (None, None, "en"),
        (1, "", "xx"),
        (2, "la " * 200_000, "en"),
        *[(3, "one two", "few")] * 5,
    ]


@pytest.mark.parametrize("block_bytes", [30_000, 1 << 24])
def test_matches_brute_force_with_edge_cases_and_skew(spark, block_bytes):
    rows = make_edge_case_corpus()
    phrases = frequent_phrases(make_documents(spark, rows), 5, block_bytes=block_bytes)
    ngram_counts = reference_ngram_counts(rows)
    frequent = {key: n for key, n in ngram_counts.items() if key[1] and n >= 5}
    left, right = (
        Counter((lang, words[word_slice]) for lang, words in frequent)
        for word_slice in (slice(1, None), slice(-1))
    )
    actual = collect_sorted_rows(
        phrases,
        "lang",
        "phrase",
        "occurrences",
        "lang_words",
        "left_extensions",
        "right_extensions",
    )
    assert actual == sort_rows(
        (
            lang,
            " ".join(words),
            n,
            ngram_counts[lang, ()],
            left[lang, words],
            right[lang, words],
        )
        for (lang, words), n in frequent.items()
    )
    for top_k, nested_percent in [(2000, 100), (20, 50)]:
        expected = reference_collocations(rows, 5, top_k, nested_percent)
        assert (
            collect_sorted_rows(rank_collocations(phrases, top_k, nested_percent))
            == expected
        )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**11 + 7
    left = 3 * 10**12 + 1
    right = 10**13 - 3
    total_words = 2 * 10**14 + 9
    schema = "lang string, phrase string, n_words int, occurrences bigint, best_extension bigint, lang_words bigint"
    rows = [
        ("en", "a b", 2, count, 0, total_words),
        ("en", "a", 1, left, count, total_words),
        ("en", "b", 1, right, count, total_words),
    ]
    expected = [
        (
            "en",
            1,
            "a b",
            count,
            left,
            right,
            total_words,
            1000 * count * total_words // (left * right),
        )
    ]
    assert (
        collect_sorted_rows(rank_collocations(create_small_table(spark, rows, schema)))
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_yields_no_collocations(spark, rows):
    assert (
        rank_collocations(
            frequent_phrases(make_documents(spark, rows), max_words=2)
        ).count()
        == 0
    )


@given(st.lists(st.sampled_from([SEPARATOR_ID, 1, 2, 3, 2**20]), max_size=60))
def test_interval_extension_counts_every_ngram(ids):
    text = np.array([*ids, SEPARATOR_ID])
    index = FmIndex(burrows_wheeler(text, 4), burrows_wheeler(text[::-1], 4))
    phrases = index.words()
    for length in range(2, 6):
        expected = Counter(
            ngram
            for ngram in zip(*(ids[offset:] for offset in range(length)))
            if SEPARATOR_ID not in ngram
        )
        left = index.left_extensions(phrases)
        right = index.right_extensions(phrases)
        phrases = index.longer(phrases)
        for actual in (left, right, phrases):
            assert {
                tuple(ngram): n
                for ngram, n in zip(actual.words.tolist(), actual.counts)
                if SEPARATOR_ID not in ngram
            } == expected
        assert SEPARATOR_ID not in phrases.words
