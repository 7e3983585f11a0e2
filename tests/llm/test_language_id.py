import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from boxreel.llm.language_id import LanguageModel
from boxreel.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import SYLLABLES, make_documents, generate_text
from tests.support import collect_sorted_rows

VOCABULARY = Vocabulary(
    [
        b"ab",
        b"ba",
        b"aba",
        b" a",
        b"bbbb",
        *(s.encode() for syllables in SYLLABLES.values() for s in syllables),
    ]
)


def segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = [b" ababa", b"bbbbbab", b"", b"x", " kaöда".encode()]
    occurrences = np.array([2, 1, 5, 1, 3])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)))
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(words, occurrences):
        likelihoods.append(
            sum(
                probabilities[segmentation].prod()
                for segmentation in segmentations(word)
            )
        )
        for segmentation in segmentations(word):
            np.add.at(
                counts,
                segmentation,
                frequency * probabilities[segmentation].prod() / likelihoods[-1],
            )
    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    lattice_counts, log_likelihood = lattice.expected_counts(probabilities, occurrences)
    assert lattice_counts == pytest.approx(counts) and log_likelihood == pytest.approx(
        occurrences @ np.log(likelihoods)
    )


def forward_backward(
    text: bytes, probabilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run standard forward-backward over the whole text and return its log-probability and expected piece counts."""
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 8, len(text)) + 1)
    ]
    arcs = [
        (start, end, piece_to_id[text[start:end]])
        for start, end in spans
        if text[start:end] in piece_to_id
    ]
    log_probs = np.log(probabilities)
    forward = np.full(len(text) + 1, -np.inf)
    backward = np.full(len(text) + 1, -np.inf)
    forward[0], backward[-1], counts = 0, 0, np.zeros(len(probabilities))
    for start, end, piece_id in arcs:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece_id])
    for start, end, piece_id in reversed(arcs):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + log_probs[piece_id]
        )
        counts[piece_id] += math.exp(
            forward[start] + log_probs[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], counts


def test_lattice_matches_forward_backward_on_long_words():
    words = [
        b"ab" * 22,
        generate_text(1, 2000, "cc").replace(" ", "")[:10_000].encode(),
        b"b" * 33,
    ]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)))
    log_likelihoods, counts = zip(
        *(forward_backward(word, probabilities) for word in words)
    )
    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(probabilities, np.ones(3))[0] == pytest.approx(
        sum(counts)
    )


def test_training_and_scores_match_reference_expectation_maximisation(spark):
    training = {
        "aa": [generate_text(1, 30), generate_text(2, 9).upper()],
        "ab": [generate_text(3, 30), generate_text(4, 5, "bb")],
    }
    probs_by_lang, prev_log_likelihood = (
        dict.fromkeys(
            training, np.full(len(VOCABULARY.pieces), 1 / len(VOCABULARY.pieces))
        ),
        -math.inf,
    )
    while True:
        e_step_results = [
            forward_backward(
                " ".join(["", *training[lang]]).lower().encode(), probs_by_lang[lang]
            )
            for lang in probs_by_lang
        ]
        probs_by_lang = {
            lang: 0.999 * counts / counts.sum() + 0.001 / len(counts)
            for lang, (_, counts) in zip(probs_by_lang, e_step_results)
        }
        log_likelihood = sum(log_prob for log_prob, _ in e_step_results)
        if log_likelihood - prev_log_likelihood <= 0.005 * abs(log_likelihood):
            break
        prev_log_likelihood = log_likelihood
    texts = [generate_text(seed, 3) for seed in range(10, 20)]
    expected = []
    for doc_id, text in enumerate(texts):
        likelihoods = np.exp(
            [
                forward_backward(f" {text}".encode(), probs)[0]
                for probs in probs_by_lang.values()
            ]
        )
        expected.append(
            (
                doc_id,
                [*probs_by_lang][likelihoods.argmax()],
                pytest.approx(likelihoods.max() / likelihoods.sum(), rel=1e-4),
            )
        )
    rows = [
        (0, text, lang) for lang, lang_texts in training.items() for text in lang_texts
    ]
    model = LanguageModel.train(make_documents(spark, rows), VOCABULARY)
    assert (
        collect_sorted_rows(model.predict(make_documents(spark, enumerate(texts))))
        == expected
    )


def test_handles_edge_case_rows(spark):
    training = [
        (n, generate_text(n, 80, language), language)
        for n in range(5)
        for language in SYLLABLES
    ]
    training += [(n, generate_text(n, 80, "cc"), "twin of cc") for n in range(5)]
    training += [
        (None, None, "silent"),
        (1, " ", "silent"),
        (1, generate_text(0, 50), None),
    ]
    model = LanguageModel.train(
        make_documents(spark, training), VOCABULARY, tolerance=0.05
    )
    mixed_language_text = (
        f"{generate_text(1, 3000, 'aa')} {generate_text(2, 100_000, 'bb')}"
    )
    unspaced_text = generate_text(3, 20_000, "aa").replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15"),
        (4, mixed_language_text),
        (5, unspaced_text),
        (None, generate_text(9, 9, "bb").upper()),
    ]
    rows += [(6, generate_text(8, 30, "cc"), "aa")] * 2
    result = collect_sorted_rows(model.predict(make_documents(spark, rows)))
    assert [row[1] for row in result] == [
        "bb",
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "cc",
        "cc",
    ]
    assert [row[2] for row in result[1:4]] == [0, 0, 0] and math.isclose(
        result[-1][2], 0.5, abs_tol=1e-3
    )
    assert model.predict(make_documents(spark, [])).count() == 0


def test_empty_training_set_predicts_undetermined_language(spark):
    model = LanguageModel.train(make_documents(spark, []), VOCABULARY)
    assert collect_sorted_rows(model.predict(make_documents(spark, [(1, "text")]))) == [
        (1, "und", 0)
    ]
