import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from boxreel.llm.kneser_ney import END, FALLBACK_DISCOUNTS, START, KneserNey, discounts
from boxreel.llm.quality_classifier import (
    Calibration,
    classify_quality,
    filter_by_quality,
)
from boxreel.runtime import create_small_table
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted_rows


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *discounts([[*counts.values()].count(n) for n in (1, 2, 3, 4)]),
            )
            for ngram, n in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = n
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = (
            bytes([START] * (self.order - 1)) + (text or "").encode() + bytes([END])
        )
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        next_byte_counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not next_byte_counts:
            return lower_order_prob
        count = next_byte_counts.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(n, 3)] for n in next_byte_counts.values())
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_byte_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        return math.exp(
            -sum(
                n * math.log(self.probability(ngram))
                for ngram, n in ngram_counts.items()
            )
            / ngram_counts.total()
        )


def test_discounts_match_hand_computed_values():
    assert discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 5 / 3))
    assert discounts([5, 0, 1, 1]) == discounts([1, 1, 90, 1]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [2, 5])
def test_perplexity_matches_reference_model(spark, as_if_large, order):
    training = [
        generate_text(n, 60, language) for n in range(6) for language in ("aa", "cc")
    ] + [None, "", "a"]
    eval_texts = [
        None,
        "",
        "k",
        training[0],
        generate_text(50, 40),
        generate_text(51, 40, "bb"),
        "\x00😀",
        generate_text(52, 200_000),
        "k",
    ]
    reference = ReferenceNgramModel(training, order)
    assert sum(
        reference.probability(b" kal"[: order - 1] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    model = KneserNey.train(make_documents(spark, enumerate(training)), order)
    result = collect_sorted_rows(
        model.perplexity(
            make_documents(spark, enumerate(eval_texts)), block_bytes=100_000
        )
    )
    assert [row[1] for row in result] == [
        len((text or "").encode()) + 1 for text in eval_texts
    ]
    assert [row[2] for row in result] == pytest.approx(
        [reference.perplexity(text) for text in eval_texts], rel=1e-5
    )


def test_thresholds_and_classifications_match_reference(spark):
    rows = [
        (
            n,
            generate_text(n, 10 + n % 30, "aa" if n % 8 else "bb"),
            "aa" if n % 8 else "bb",
        )
        for n in range(200)
    ]
    docs = make_documents(spark, rows)
    trusted_df = spark.range(160).toDF("doc_id")
    held_out = {
        row.doc_id
        for row in docs.where("pmod(xxhash64(text), 5) = 0 AND doc_id < 160").collect()
    }
    reference = ReferenceNgramModel(
        [text for n, text, _ in rows[:160] if n not in held_out], 3
    )
    perplexities = np.array([reference.perplexity(text) for _, text, _ in rows])

    def compute_threshold(language: str) -> float:
        lang_doc_ids = [n for n in held_out if rows[n][2] == language]
        return 1.02 * math.exp(
            np.quantile(
                np.log(
                    perplexities[
                        lang_doc_ids if len(lang_doc_ids) >= 20 else [*held_out]
                    ]
                ).round(3),
                0.5,
            )
        )

    result = collect_sorted_rows(
        classify_quality(docs, trusted_df, 3, Calibration(quantile=0.5, margin=1.02))
    )
    assert [row[4] for row in result] == pytest.approx(
        [compute_threshold(language) for _, _, language in rows]
    )
    assert [row[5] for row in result] == [
        perplexities[n] <= compute_threshold(language) for n, _, language in rows
    ]
    assert compute_threshold("aa") != compute_threshold("bb") and {
        row[5] for row in result
    } == {True, False}


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    def fake_perplexity(_, docs, *passthrough_cols):
        return docs.selectExpr(
            *passthrough_cols,
            "doc_id",
            "9L AS n_tokens",
            "IF(doc_id < 50, 1D, 1.0001D) AS perplexity",
        )

    monkeypatch.setattr(KneserNey, "perplexity", fake_perplexity)
    docs = make_documents(spark, [(n, f"text {n}") for n in range(51)])
    trusted_df = spark.range(50).toDF("doc_id")
    result = classify_quality(docs, trusted_df, 2, Calibration(margin=1))
    assert collect_sorted_rows(result, "doc_id", "threshold", "kept") == [
        (n, 1, n < 50) for n in range(51)
    ]


def test_handles_edge_case_rows(spark):
    high_quality = [
        (n, generate_text(n, 100), "aa" if n % 2 else None) for n in range(120)
    ]
    unlabelled = [
        (None, generate_text(500, 100), "new"),
        (200, generate_text(501, 100), None),
        (200, generate_text(501, 100), None),
    ]
    # The spam text is synthetic test data.
    low_quality = [
        (300, "BUY!!! $$$ " * 30, "aa"),
        (None, "### ||| ###", None),
        (301, None, "aa"),
        (5, "", "aa"),
    ]
    docs = make_documents(spark, high_quality + unlabelled + low_quality)
    filtered_df = filter_by_quality(
        docs,
        create_small_table(
            spark, [(n,) for n in [*range(120), 1, None]], "doc_id bigint"
        ),
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == [
        unlabelled[0],
        *high_quality,
        *unlabelled[1:],
    ]


def test_empty_trusted_set_rejects_only_empty_documents(spark):
    empty_trusted_df = create_small_table(spark, [], "doc_id bigint")
    result = classify_quality(
        make_documents(spark, [(1, "any"), (2, "")]), empty_trusted_df
    )
    assert collect_sorted_rows(result, "doc_id", "threshold", "kept") == [
        (1, None, True),
        (2, None, False),
    ]
    assert classify_quality(make_documents(spark, []), empty_trusted_df).count() == 0
