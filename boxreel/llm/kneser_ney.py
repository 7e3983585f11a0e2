"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a Spark table.

Tokens are UTF-8 bytes, so no writing system needs a word tokenizer and nothing is out of vocabulary.
A context has at most 256 continuations, so no estimation step has a hot key.

An n-gram is packed into one integer: a 1 bit followed by its bytes. Shifting it right by a byte gives its context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import array_of, literal
from boxreel.llm.arrays import (
    get_byte_buffer,
    distinct,
    sliding_uint64,
    numbers,
    count_values,
)
from boxreel.llm.blocks import Blocks, Columns, Inbox, packet_schema, build_packets
from boxreel.llm.documents import TEXT_EXPR, texts
from boxreel.llm.scratch import settle
from boxreel.runtime import materialize_and_measure

# These bytes never occur in UTF-8, so they can mark the start and end of a text.
START, END = 0xFE, 0xFF
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_CHUNK_BYTES = 1 << 20
# A multiplicative hash that gives the same result in SQL and NumPy, without overflow.
_MODULUS, _MULTIPLIER = 2**31 - 1, 742938285


def _pad_texts(text: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return get_byte_buffer(
        pc.binary_join_element_wise(
            bytes([START] * (order - 1)), text, bytes([END]), b""
        )
    )


def _iter_ngrams(data: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and the n-gram at every position in it. N-grams spanning two texts end in ``START``."""
    for start in range(0, len(data) - order + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + order - 1]
        packed = sliding_uint64(chunk, ">")[: len(chunk) - order + 1] >> (
            64 - 8 * order
        )
        yield start, packed.view(np.int64) | 1 << 8 * order


def _suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1) | 1 << 8 * length


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = [
            count_values(ngrams)
            for _, ngrams in _iter_ngrams(_pad_texts(batch["text"], order)[0], order)
        ]
        counts = pa.table(
            [np.concatenate(column) for column in zip(*chunk_counts)], ["gram", "n"]
        )
        yield from counts.group_by("gram", use_threads=False).aggregate(
            [("n", "sum")]
        ).to_batches()


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    estimates = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    suffix_expr = (
        "gram & (shiftleft(1L, 8 * ({0})) - 1) | shiftleft(1L, 8 * ({0}))".format
    )
    exploded = derive(counts, length=f"explode(sequence(2, {order}))")
    suffixes = project(exploded, "length", gram=suffix_expr("length")).distinct()
    lower_order = project(suffixes, gram=suffix_expr("length - 1"), length="length - 1")
    return aggregate(lower_order, ["gram", "length"], n="count(*)").unionByName(
        derive(counts, length=str(order))
    )


def _get_lookup_keys(
    data: np.ndarray, order: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams, their suffix and context keys sorted by shard, and each key's shard id."""
    unique_ngrams = distinct(
        np.concatenate([distinct(ngrams) for _, ngrams in _iter_ngrams(data, order)])
    )
    suffixes = np.concatenate(
        [distinct(_suffixes(unique_ngrams, length)) for length in range(1, order + 1)]
    )
    keys = distinct(np.concatenate([suffixes, suffixes >> 8]))
    shard_ids = keys % _MODULUS * _MULTIPLIER % _MODULUS % num_shards
    by_shard = np.argsort(shard_ids, kind="stable")
    return unique_ngrams, keys[by_shard], shard_ids[by_shard]


def _build_requests(order: int, documents: pa.RecordBatch, block: Inbox) -> Columns:
    _, keys, shard_ids = _get_lookup_keys(
        _pad_texts(documents["text"], order)[0], order, block.peers
    )
    return build_packets(block.number, shard_ids, wanted=keys)


def _answer_requests(shard: Inbox) -> Columns:
    model = shard.rows.select(["gram", "share", "backoff"]).drop_null()
    requests = shard.open("wanted")
    matches = model.take(pc.index_in(requests["wanted"], model["gram"]))
    responses = {
        "share": matches["share"].fill_null(0),
        "backoff": matches["backoff"].fill_null(1),
    }
    return build_packets(shard.number, numbers(requests["origin"]), **responses)


def _score_documents(order: int, documents: pa.RecordBatch, block: Inbox) -> Columns:
    data, offsets = _pad_texts(documents["text"], order)
    unique_ngrams, keys, _ = _get_lookup_keys(data, order, block.peers)
    _, discounted_prob, backoff = map(numbers, block.open("share", "backoff").columns)
    index_of = pd.Index(keys).get_indexer
    probability = np.full(len(unique_ngrams), 1 / 256)
    for length in range(1, order + 1):
        ngrams = _suffixes(unique_ngrams, length)
        probability = (
            discounted_prob[index_of(ngrams)]
            + backoff[index_of(ngrams >> 8)] * probability
        )
    index_of = pd.Index(unique_ngrams).get_indexer
    surprisal = np.where(unique_ngrams & 0xFF == START, 0, -np.log(probability))
    totals = np.zeros(len(documents))
    for start, ngrams in _iter_ngrams(data, order):
        doc_slice = slice(
            offsets.searchsorted(start, "right") - 1,
            offsets.searchsorted(start + len(ngrams)),
        )
        totals[doc_slice] += np.add.reduceat(
            surprisal[index_of(ngrams)], np.maximum(offsets[doc_slice] - start, 0)
        )
    token_counts = np.diff(offsets) - (order - 1)
    passthrough = dict(zip(documents.column_names, documents.columns))
    return {
        **passthrough,
        "n_tokens": token_counts,
        "perplexity": np.exp(totals / token_counts),
    }


@dataclass(frozen=True)
class KneserNey:
    """A byte-level n-gram language model with interpolated modified Kneser-Ney smoothing.

    P(byte | context) = share(context + byte) + backoff(context) * P(byte | context without its first byte).

    ``entries`` has the columns ``gram``, ``share`` (the discounted probability) and ``backoff``, and
    can be saved and reloaded. It is never pruned, collected or broadcast.
    """

    entries: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> "KneserNey":
        """Fit the model on each row's full ``text``. Nulls are treated as empty; empty input gives a uniform model."""
        if not 2 <= order <= 7:
            raise ValueError("The order must be from 2 to 7.")
        partial_counts = project(docs, text=f"binary({TEXT_EXPR})").mapInArrow(
            partial(_count_ngrams, order), "gram bigint, n_sum bigint"
        )
        counts = settle(
            aggregate(
                partial_counts.where(f"gram & 255 != {START}"), ["gram"], n="sum(n_sum)"
            )
        )
        lengths = range(1, order + 1)
        count_exprs = {
            f"n_{size}_{n}": f"count_if(length = {size} AND n = {n})"
            for size in lengths
            for n in range(1, 5)
        }
        adjusted, counts_of_counts = materialize_and_measure(
            _adjusted_counts(counts, order), **count_exprs
        )
        discount_table = [
            discounts([counts_of_counts[f"n_{size}_{n}"] for n in range(1, 5)])
            for size in lengths
        ]
        discount_expr = f"{array_of(array_of(map(literal, row)) for row in discount_table)}[length - 1][int(least(n, 3)) - 1]"
        context_window = "OVER (PARTITION BY context)"
        estimates = derive(
            derive(adjusted, context="shiftright(gram, 8)", discount=discount_expr),
            own=f"(n - discount) / sum(n) {context_window}",
            passed_on=f"sum(discount) {context_window} / sum(n) {context_window}",
        )
        stacked = estimates.selectExpr(
            "stack(2, gram, own, 1D, context, 0D, passed_on) AS (gram, share, backoff)"
        )
        return cls(
            settle(
                aggregate(
                    stacked,
                    ["gram"],
                    share="float(max(share))",
                    backoff="float(min(backoff))",
                )
            ),
            order,
        )

    def perplexity(
        self, docs: DataFrame, *passthrough_cols: str, block_bytes: int = 24 << 20
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``doc_id``, ``n_tokens`` and per-token ``perplexity`` for each row.

        ``n_tokens`` counts the text's bytes plus its end marker. Each block of documents joins its
        distinct n-grams to the model shards. A null text is treated as empty, so only its end marker is scored.
        """
        df = texts(docs, *passthrough_cols)
        blocks = Blocks(df, block_bytes)
        requests = blocks.in_blocks(
            partial(_build_requests, self.order), packet_schema(wanted="bigint")
        )
        model = derive(
            self.entries,
            target=f"int(gram % {_MODULUS} * {_MULTIPLIER} % {_MODULUS} % {blocks.count})",
        )
        responses = blocks.in_shards(
            _answer_requests,
            packet_schema(share="float", backoff="float"),
            requests.unionByName(model, True),
        )
        columns = [
            *df.drop("text").dtypes,
            ("n_tokens", "bigint"),
            ("perplexity", "double"),
        ]
        return blocks.in_blocks(
            partial(_score_documents, self.order),
            ", ".join(map(" ".join, columns)),
            responses,
        )
