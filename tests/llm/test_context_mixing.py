import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxreel.llm.bit_mixer import (
    MIXING_WEIGHTS,
    Mixer,
    Predictions,
    adaptive_log_loss,
    confidence_level,
    gate_terms,
    log_odds,
)
from boxreel.llm.context_mixing import END, START, ContextMixingModel
from boxreel.llm.slot_tables import HashIndex, deduplicate_chunks
from boxreel.llm.unigrams import compute_unigram_scores
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted_rows

ORDER = 3
TRAINING_TEXTS = [
    generate_text(n, 150, language) for n in range(8) for language in ("aa", "cc")
] + [None, "", "A"]


def iter_bit_contexts(text: str | None):
    """Yield the prediction contexts and the bit value for each bit of the text."""
    padded = bytes([START] * ORDER) + (text or "").encode().lower() + bytes([END])
    for pos in range(ORDER, len(padded)):
        bits = f"{padded[pos]:08b}"
        for bit_index in range(8):
            yield [
                (padded[pos - length : pos], bits[:bit_index])
                for length in range(ORDER + 1)
            ], int(bits[bit_index])


def reference_code_length(mixer: Mixer, bit_counts: Counter, text: str | None) -> float:
    """Compute the code length bit by bit from exact counts, without hashing, blocks or batching."""
    curves = mixer.parameters[: 256 * 18].reshape(256, 18)
    gate_weights = mixer.parameters[256 * 18 :].reshape(-1, ORDER + 1)
    total = 0.0
    best_index = 0
    cumulative_costs = np.zeros(len(MIXING_WEIGHTS))
    for n_bits, (contexts, bit) in enumerate(iter_bit_contexts(text), start=1):
        zeros, ones = (
            np.array([bit_counts[context, value] for context in contexts])
            for value in (0, 1)
        )
        logits = log_odds(zeros, ones) / 12
        mixed = (
            gate_weights[gate_terms(ORDER + 1)[confidence_level(zeros + ones)].sum()]
            @ logits
        )
        refined = mixed + np.interp(
            mixed, np.arange(-8, 9), curves[int("1" + contexts[0][1], 2), :17]
        )
        p_one = 1 / (
            1
            + np.exp(
                -(1 - MIXING_WEIGHTS) * refined - MIXING_WEIGHTS * logits[:2].mean()
            )
        )
        costs = -np.log2(p_one if bit else 1 - p_one)
        total = total + costs[best_index]
        cumulative_costs = cumulative_costs + costs
        best_index = best_index if n_bits % 512 else cumulative_costs.argmin()
    return total


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.train(
        make_documents(spark, enumerate(TRAINING_TEXTS)), ORDER, lesson_grams=500
    )


def test_scores_match_bitwise_reference_coder(spark, model):
    bit_counts = Counter(
        (context, bit)
        for text in TRAINING_TEXTS
        for contexts, bit in iter_bit_contexts(text)
        for context in contexts
    )
    eval_texts = [
        None,
        "",
        "K",
        TRAINING_TEXTS[0],
        generate_text(50, 60).upper(),
        generate_text(51, 40, "bb"),
        "\x00😀",
        "x" * 63,
        "x" * 64,
        "K",
    ]
    result = collect_sorted_rows(
        model.score(make_documents(spark, enumerate(eval_texts)), block_bytes=500)
    )
    assert [row[1] for row in result] == [
        len((text or "").encode()) + 1 for text in eval_texts
    ]
    assert [row[2] for row in result] == pytest.approx(
        [reference_code_length(model.mixer, bit_counts, t) for t in eval_texts],
        rel=1e-4,
    )


def test_training_lowers_loss_and_out_of_distribution_text_has_higher_loss(
    spark, model
):
    in_domain = generate_text(100, 300)
    texts = [
        in_domain,
        "".join(random.Random(0).sample(in_domain, len(in_domain))),
        generate_text(100, 300, "bb"),
        generate_text(101, 100_000),
    ]
    docs = make_documents(spark, [*enumerate(texts), (None, in_domain), (0, in_domain)])
    null_id, trained, duplicate, shuffled, foreign, long = (
        row[-1] for row in collect_sorted_rows(model.score(docs))
    )
    untrained_df = ContextMixingModel(model.counts, Mixer.untrained(ORDER + 1)).score(
        docs.where("doc_id IS NULL")
    )
    assert null_id == trained == duplicate < untrained_df.first().bits_per_byte
    assert long == pytest.approx(trained, rel=0.05) and 2 * trained < min(
        shuffled, foreign
    )


def test_next_byte_probabilities_sum_to_one(model):
    """The 256 texts share a 64-byte prefix, long enough for the weights to adapt, and differ only in the last byte."""
    rng = np.random.default_rng(0)
    symbols = np.arange(256, dtype=np.uint8)
    node = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)) - 1
    logits = rng.integers(-30, 30, (ORDER + 1, 255)).astype(np.int8)
    gates = rng.integers(0, 5, 255)
    costs = model.mixer.costs(Predictions(symbols, logits[:, node], gates[node]))
    prefix = rng.integers(0, 256, 64)
    texts = np.column_stack([np.tile(prefix, (256, 1)), symbols])
    prefix_loss = adaptive_log_loss(costs[prefix], np.array([0]), np.array([64]))
    total_losses = adaptive_log_loss(
        costs[texts.ravel()], 65 * np.arange(256), np.full(256, 65)
    )
    assert np.exp(prefix_loss - total_losses).sum() == pytest.approx(1, rel=1e-4)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    empty_df = make_documents(spark, [])
    empty_model = ContextMixingModel.train(empty_df)
    assert collect_sorted_rows(
        empty_model.score(make_documents(spark, [(1, "ab")]))
    ) == [(1, 3, pytest.approx(24), pytest.approx(8))]
    assert (
        empty_model.score(empty_df).count()
        == compute_unigram_scores(empty_df.selectExpr("*", "true AS held_out")).count()
        == 0
    )


@given(st.lists(st.integers(0, 2**56), min_size=1))
def test_hash_index_finds_every_value(values):
    unique_values = deduplicate_chunks([np.array(values)] * 2)
    assert (
        unique_values.tolist() == sorted(set(values))
        and unique_values[HashIndex(unique_values).of(np.array(values))].tolist()
        == values
    )


def test_unigram_scores_match_hand_computed_values(spark):
    rows = [
        (1, "a A\xa0b"),
        (1, "a A\xa0b"),
        (None, None),
        (2, "A new\nÉ"),
        (3, "a " * 100_000),
    ]
    result = compute_unigram_scores(
        make_documents(spark, rows).selectExpr("*", "doc_id > 1 AS held_out")
    )
    word_logp, end_logp, unknown_logp = (
        math.log10((count + 0.5) / (7 + 0.5 * 4)) for count in (2, 3, 0)
    )
    expected = [
        (None, 1, 1, end_logp),
        *[(1, 3, 3, 2 * word_logp + end_logp)] * 2,
        (2, 4, 2, word_logp + 2 * unknown_logp + end_logp),
    ]
    expected += [(3, 100_001, 100_001, 100_000 * word_logp + end_logp)]
    actual = collect_sorted_rows(
        result, "doc_id", "n_tokens", "n_known", "log10_probability"
    )
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]
