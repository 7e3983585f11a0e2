"""Tell a text's language by unigram models of pieces, summed over all the ways to cut the text.

All languages share one fixed public vocabulary, and each learns its own probability for every
piece. Texts are read in lower case with one space before each word. No piece reaches across a
space, so a text's probability is the product of its words', and each distinct word is scored once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, project
from boxreel.llm.arrays import (
    numbers,
    slice_by_size,
    rebatch_by_text_size,
    dictionary_encode_words,
)
from boxreel.llm.documents import TEXT_EXPR, texts
from boxreel.llm.lattice import Lattice, Vocabulary
from boxreel.llm.scratch import settle

UNDETERMINED = "und"
# The model, one number per language and piece, is broadcast. This bounds it.
MAX_LANGUAGES = 512

# The share of probability that is spread evenly, so that no piece is impossible in any language.
_SMOOTHING = 1e-3
_TEXT_BYTES, _LATTICE_BYTES = 8 << 20, 128 << 10
_LIKELIHOOD_ROW = -1


def _split_words_with_space(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, places, offsets = dictionary_encode_words(pc.utf8_lower(text))
    return (
        pc.if_else(
            pc.equal(words, ""), "", pc.binary_join_element_wise("", words, " ")
        ),
        places,
        offsets,
    )


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for part in slice_by_size(numbers(pc.binary_length(words)), _LATTICE_BYTES):
        yield part, Lattice(vocabulary, words[part])


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for portion in rebatch_by_text_size([rows], _TEXT_BYTES):
                words, places, _ = _split_words_with_space(portion["text"])
                counts = {
                    "lang": pa.repeat(language, len(words)),
                    "word": words,
                    "n": np.bincount(places),
                }
                yield pa.record_batch(counts)


def _expectation_step(
    vocabulary: Vocabulary, tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A task's expected piece counts per language, and its log-likelihood in a row of its own."""
    sums = {}
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for part, lattice in _iter_lattices(vocabulary, rows["word"]):
                counts, likelihood = lattice.expected_counts(
                    tables.value[language], numbers(rows["n"])[part]
                )
                sums[language] = sums.get(language, 0) + np.append(likelihood, counts)
    for language, values in sums.items():
        used = np.flatnonzero(values)
        columns = [
            pa.repeat(language, len(used)),
            pa.array(used + _LIKELIHOOD_ROW),
            pa.array(values[used]),
        ]
        yield pa.record_batch(columns, ["lang", "piece", "n"])


def _maximisation_step(
    expected: pa.Table, languages: Sequence[str], pieces: int
) -> dict[str, np.ndarray]:
    counts = np.zeros((len(languages), pieces))
    rows = numbers(pc.index_in(expected["lang"], pa.array(languages)))
    counts[rows, numbers(expected["piece"])] = numbers(expected["n"])
    shares = counts / counts.sum(axis=1, keepdims=True)
    return dict(
        zip(
            languages,
            ((1 - _SMOOTHING) * shares + _SMOOTHING / pieces).astype(np.float32),
        )
    )


def _predict(
    vocabulary: Vocabulary, tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    languages = pa.array(list(tables.value))
    for batch in rebatch_by_text_size(
        batches, _TEXT_BYTES // max(1, len(languages) // 16)
    ):
        words, places, offsets = _split_words_with_space(batch["text"])
        by_word = np.empty((len(languages), len(words)))
        for part, lattice in _iter_lattices(vocabulary, words):
            by_word[:, part] = [
                lattice.log_likelihoods(table) for table in tables.value.values()
            ]
        by_text = np.array(
            [np.add.reduceat(row.take(places), offsets[:-1]) for row in by_word]
        )
        posterior = 1 / np.exp(by_text - by_text.max(axis=0)).sum(axis=0)
        readable = pc.match_substring_regex(batch["text"], r"\pL")
        predicted = pc.if_else(
            readable, languages.take(by_text.argmax(axis=0)), UNDETERMINED
        )
        columns = [batch["doc_id"], predicted, pc.if_else(readable, posterior, 0.0)]
        yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])


@dataclass(frozen=True)
class LanguageModel:
    """For each language, in name order, the probability of every piece of the vocabulary."""

    vocabulary: Vocabulary
    tables: dict[str, np.ndarray]

    @classmethod
    def train(
        cls, docs: DataFrame, vocabulary: Vocabulary, tolerance: float = 0.005
    ) -> "LanguageModel":
        """Learn from ``text`` and ``lang`` of all rows, by expectation-maximisation over their word counts.

        It stops once a pass improves the log-likelihood by less than the share ``tolerance``. Rows
        without a language or without words teach nothing, and repeated rows count each time.
        """
        context = docs.sparkSession.sparkContext
        labelled = project(
            docs.where("lang IS NOT NULL"), lang="string(lang)", text=TEXT_EXPR
        )
        counted = labelled.mapInArrow(
            _count_words, "lang string, word string, n bigint"
        ).where("word != ''")
        words = settle(
            aggregate(counted, ["lang", "word"], n="sum(n)").sortWithinPartitions(
                "lang"
            )
        )
        languages = sorted(
            row.lang for row in words.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
        pieces = len(vocabulary.pieces)
        tables = dict.fromkeys(languages, np.full(pieces, 1 / pieces))
        before = -np.inf
        while tables:
            shared = context.broadcast(tables)
            by_task = words.mapInArrow(
                partial(_expectation_step, vocabulary, shared),
                "lang string, piece bigint, n double",
            )
            expected = aggregate(by_task, ["lang", "piece"], n="sum(n)").toArrow()
            shared.unpersist()
            is_likelihood = pc.field("piece") == _LIKELIHOOD_ROW
            tables = _maximisation_step(
                expected.filter(~is_likelihood), languages, pieces
            )
            likelihood = pc.sum(expected.filter(is_likelihood)["n"]).as_py()
            if likelihood - before <= tolerance * abs(likelihood):
                break
            before = likelihood
        return cls(vocabulary, tables)

    def predict(self, docs: DataFrame) -> DataFrame:
        """For every row, from its whole text alone: ``doc_id``, ``lang_pred`` and ``score``.

        The score is that language's posterior probability when all are equally likely beforehand.
        Of tied languages the first by name wins. A text that is null or has no letter is ``und``
        with score 0, and so is every text if no language was learned. Ids are only carried along,
        repeated rows are each answered, other columns are ignored, and no rows give none. Words and
        texts of any length are scored whole. There is no shuffle.
        """
        if not self.tables:
            return project(
                texts(docs), "doc_id", lang_pred=f"'{UNDETERMINED}'", score="0D"
            )
        predict = partial(
            _predict,
            self.vocabulary,
            docs.sparkSession.sparkContext.broadcast(self.tables),
        )
        return texts(docs).mapInArrow(
            predict, "doc_id bigint, lang_pred string, score double"
        )
