"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from boxreel.llm.arrays import (
    as_binary,
    as_lists,
    get_byte_buffer,
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_text_size,
    dictionary_encode_words,
)
from boxreel.llm.documents import texts

_TEXT_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 500
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " One,  TWO\n\nÉté\t4\r\nit 's\x0bfive\x0c.\n" + " ".join(
    f"The{mark}" for mark in string.punctuation
)

# Maps texts to their concatenated token ids and the offsets that delimit each text's ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_full_texts(
    tokenizer: Tokenizer, text: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(_ids(tokenizer, doc_text), np.uint32) for doc_text in text.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each alphabetic word into (lowercased stem, trailing punctuation), and any other into (word, "")."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_alpha = pc.match_substring_regex(stems, _PLAIN_LETTERS)
    data, offsets = get_byte_buffer(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    stem_bytes = numbers(pc.binary_length(pc.if_else(is_alpha, stems, words)))
    return as_binary(
        data, np.column_stack([stem_bytes, np.diff(offsets) - stem_bytes]).ravel()
    ).view(pa.string())


class _WordEncoder:
    """Caches token ids per word, regardless of case and punctuation. Much faster than encoding full texts."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, parts: pa.Array) -> None:
        chunks = pc.binary_join(
            as_lists(parts, np.bincount(np.arange(len(parts)) // _WORDS_PER_CALL)), "\n"
        )
        encoded = (_ids(self._tokenizer, chunk + "\n") for chunk in chunks.to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        is_separator = ids == self._separator
        new_ids = as_lists(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
        self._known, self._ids = pa.concat_arrays(
            [self._known, parts]
        ), pa.concat_arrays([self._ids, new_ids])

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Look up the token ids of distinct parts, encoding any cache misses."""
        if len(self._known) > _WORD_CACHE_SIZE or self._known.nbytes > 8 * _TEXT_BYTES:
            self._forget()
        part_idx = numbers(pc.index_in(self._known, parts).fill_null(-1))
        cache_idx = np.full(len(parts), -1)
        cache_idx[part_idx[part_idx >= 0]] = np.flatnonzero(part_idx >= 0)
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._known) + np.arange(is_miss.sum())
        self._learn(parts.filter(is_miss))
        return self._ids.take(cache_idx)

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_idx, offsets = dictionary_encode_words(text)
        parts = pc.dictionary_encode(_split_trailing_punctuation(words))
        ids_by_part = self._recall(parts.dictionary).take(parts.indices)
        encoded = pa.ListArray.from_arrays(
            ids_by_part.offsets[::2], ids_by_part.values
        ).take(word_idx)
        return numbers(encoded.values), numbers(encoded.offsets)[offsets]


def _build_encoder(definition: str) -> Encoder:
    """Use equivalent per-word encoding if the tokenizer ignores case and whitespace and splits off punctuation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    expected = _ids(tokenizer, _PROBE_TEXT)
    word_encoder = _WordEncoder(tokenizer)
    if word_encoder(pa.array([_PROBE_TEXT]))[0].tolist() == expected:
        return word_encoder
    return partial(_encode_full_texts, Tokenizer.from_str(definition))


def _cut(
    definition: Broadcast, size: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES):
        encode = encode or _build_encoder(definition.value)
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // size)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * size, size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * size,
                "length": lengths,
                "ids": as_binary(ids, 4 * lengths),
            }
        )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, piece_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each document is encoded using a ``tokenizers`` file and terminated with ``end_id``. Only documents
    longer than ``piece_length`` are split, and only the last piece may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. The tokenizer file is read on the driver and broadcast to
    the executors.

    Null text is treated as empty and yields only ``end_id``. Document ids are passed through, duplicate rows
    each yield their own pieces, and other columns are ignored. Empty input produces empty output. No shuffle occurs.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts(docs).mapInArrow(
        partial(_cut, definition, piece_length, end_id), schema
    )
