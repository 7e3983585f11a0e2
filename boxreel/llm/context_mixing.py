"""Score texts by the number of bits a context-mixing compressor would need to encode them.

Each bit is predicted from several contexts: the preceding bits of its byte, plus the previous
0, 1, 2 or more bytes. Contexts are identified only by hash. The model counts the bytes that follow
each hash in a Spark table that grows with the training data and is never pruned, collected or
broadcast. Bit counts are derived from a hash's 256 byte counts, and ``bit_mixer`` combines them.

A gram is a byte n-gram: one byte and its longest context, packed into an integer. N-grams repeat
often, so predictions are looked up once per distinct n-gram in a block. Only the final, adaptive
step scans the texts sequentially.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.llm.arrays import (
    ascii_lower,
    get_byte_buffer,
    distinct,
    sliding_uint64,
    numbers,
    lengths_to_offsets,
    mix64,
    rebatch_by_text_size,
)
from boxreel.llm.bit_mixer import (
    MIXING_WEIGHTS,
    Mixer,
    Predictions,
    adaptive_log_loss,
    confidence_level,
    gate_terms,
    log_odds,
)
from boxreel.llm.blocks import (
    Blocks,
    Columns,
    Inbox,
    Shards,
    pack_rows,
    packet_schema,
    build_packets,
)
from boxreel.llm.documents import TEXT_EXPR, texts
from boxreel.llm.scorers import BLOCK_BYTES, ScoringPlan, apply_scorers
from boxreel.llm.scratch import settle
from boxreel.llm.slot_tables import HashIndex, deduplicate_chunks
from boxreel.runtime import get_shuffle_partitions, write_and_measure

# These bytes never occur in UTF-8, so they are safe to use as start and end markers.
START, END = 0xFE, 0xFF

_CHUNK_BYTES = 128 << 10
_GRAMS_PER_LESSON, _GRAMS_AT_ONCE = 250_000, 2048
_PREDICTION_FIELDS = {"odds": "bigint", "confidence": "bigint"}


def _pad_texts(text: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffer(
        pc.binary_join_element_wise(bytes([START] * order), text, bytes([END]), b"")
    )
    return ascii_lower(data), offsets


def _iter_ngrams(data: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield n-grams of ``order + 1`` bytes in chunks. N-grams that span two texts end in ``START``."""
    for start in range(0, len(data) - order, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + order]
        yield (sliding_uint64(chunk, ">")[:-order] >> 8 * (7 - order)).view(np.int64)


def _context_keys(grams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield each predictor's lookup keys: the context hash, with the predicted byte in the low 8 bits."""
    for length in range(order + 1):
        context = (grams >> 8 & (1 << 8 * length) - 1) << 3 | length
        yield mix64(context.view(np.uint64)).view(np.int64) & ~0xFF | grams & 0xFF


def _iter_padded_batches(
    documents: pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _pad_texts(batch["text"], order)
        for batch in rebatch_by_text_size([documents], _CHUNK_BYTES // 2)
    )


def _iter_document_ngrams(
    documents: pa.RecordBatch, order: int
) -> Iterator[np.ndarray]:
    return (
        grams
        for data, _ in _iter_padded_batches(documents, order)
        for grams in _iter_ngrams(data, order)
    )


def _distinct_ngrams(documents: pa.RecordBatch, order: int) -> np.ndarray:
    return deduplicate_chunks(_iter_document_ngrams(documents, order))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 2 * BLOCK_BYTES):
        grams = _distinct_ngrams(batch, order)
        counts = np.zeros(len(grams), np.int64)
        for indices in map(HashIndex(grams).of, _iter_document_ngrams(batch, order)):
            np.add.at(counts, indices, 1)
        yield pa.record_batch({"key": grams, "n": counts})


def _count_contexts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, keys in map(
            pd.factorize, _context_keys(numbers(batch["gram"]), order)
        ):
            yield pa.record_batch(
                {
                    "key": keys,
                    "n": np.bincount(indices, numbers(batch["n"])).astype(np.int64),
                }
            )


def _get_lookup_keys(grams: np.ndarray, order: int) -> np.ndarray:
    return distinct(np.concatenate([*map(distinct, _context_keys(grams, order))]))


def _build_requests(grams: np.ndarray, order: int, requester: Inbox) -> Columns:
    lookup_keys = _get_lookup_keys(grams, order)
    return build_packets(
        requester.number, requester.owner_of(lookup_keys), wanted=lookup_keys
    )


def _predict_bits(leave_out: int, shard: Inbox) -> Columns:
    """Predict each requested byte's eight bits from its context, excluding ``leave_out`` occurrences of that byte."""
    model = shard.open("key", "n").sort_by("key")
    requests = shard.open("wanted")
    keys = numbers(model["key"])
    prefix_sums = lengths_to_offsets(numbers(model["n"]))
    indices, lookup_keys = pd.factorize(numbers(requests["wanted"]), sort=True)
    odds, confidence = np.zeros((2, len(lookup_keys), 8), np.int8)
    for bit, mask in enumerate(0x80 >> np.arange(8)):
        first_key = lookup_keys & -2 * mask
        is_set = lookup_keys & mask > 0
        low = prefix_sums[keys.searchsorted(first_key)]
        middle = prefix_sums[keys.searchsorted(first_key + mask)]
        high = prefix_sums[keys.searchsorted(first_key + (2 * mask - 1), "right")]
        zeros = middle - low - leave_out * ~is_set
        ones = high - middle - leave_out * is_set
        odds[:, bit], confidence[:, bit] = log_odds(zeros, ones), confidence_level(
            zeros + ones
        )
    responses = (
        per_bit.ravel().view(np.int64)[indices] for per_bit in (odds, confidence)
    )
    return build_packets(
        shard.number,
        numbers(requests["origin"]),
        **dict(zip(_PREDICTION_FIELDS, responses)),
    )


def _lookup_predictions(
    shards: Shards, requests: DataFrame, counts: DataFrame, leave_out: int = 0
) -> DataFrame:
    """Look up predictions for ``requests``. Sharding on a key's upper 32 bits co-locates all bytes of a context."""
    model = derive(
        counts,
        target=f"int(shiftright((shiftright(key, 32) + {2**31}L) * {shards.count}, 32))",
    )
    packets = requests.unionByName(pack_rows(model), allowMissingColumns=True)
    return shards.in_shards(
        partial(_predict_bits, leave_out), packet_schema(**_PREDICTION_FIELDS), packets
    )


class _Predictors:
    """A lookup table of the predictions returned for a set of n-grams."""

    def __init__(self, grams: np.ndarray, order: int, requester: Inbox):
        _, self._odds, confidence = map(
            numbers, requester.open(*_PREDICTION_FIELDS).columns
        )
        self._order = order
        self._places = HashIndex(_get_lookup_keys(grams, order))
        self._gate_terms = gate_terms(order + 1)[confidence.view(np.int8)].reshape(
            -1, 8
        )

    def on(self, grams: np.ndarray) -> Predictions:
        indices = self._places.of(
            np.concatenate([*_context_keys(grams, self._order)])
        ).reshape(-1, len(grams))
        gates = self._gate_terms.take(indices, axis=0).sum(axis=0, dtype=np.int16)
        return Predictions(
            grams.astype(np.uint8),
            self._odds.take(indices)[..., None].view(np.int8),
            gates,
        )


def _read_training_batch(inbox: Inbox) -> Iterator[np.ndarray]:
    return map(numbers, inbox.open("gram", "n").sort_by("gram").columns[1:])


def _learn(order: int, inbox: Inbox) -> Columns:
    (grams, counts), mixer = _read_training_batch(inbox), Mixer.untrained(order + 1)
    mixer.learn(_Predictors(grams, order, inbox).on(grams), counts)
    indices = np.arange(len(mixer.parameters))
    return {
        "place": indices,
        "value": mixer.parameters,
        "n": np.full(len(indices), counts.sum()),
    }


def _score_documents(mixer: Mixer, documents: pa.RecordBatch, block: Inbox) -> Columns:
    order = mixer.predictors - 1
    grams = _distinct_ngrams(documents, order)
    predictors = _Predictors(grams, order, block)
    costs = np.empty((len(grams), len(MIXING_WEIGHTS)), np.float32)
    for chunk in (
        slice(start, start + _GRAMS_AT_ONCE)
        for start in range(0, len(grams), _GRAMS_AT_ONCE)
    ):
        costs[chunk] = mixer.costs(predictors.on(grams[chunk]))
    costs[grams & 0xFF == START] = 0
    gram_index, nats = HashIndex(grams), []
    for data, offsets in _iter_padded_batches(documents, order):
        byte_costs = costs.take(
            np.concatenate([*map(gram_index.of, _iter_ngrams(data, order))]), axis=0
        )
        nats.append(
            adaptive_log_loss(byte_costs, offsets[:-1], np.diff(offsets) - order)
        )
    bits = np.concatenate(nats) / math.log(2)
    lengths = numbers(pc.binary_length(documents["text"])) + 1
    return {"n_bytes": lengths, "bits": bits, "bits_per_byte": bits / lengths}


@dataclass(frozen=True)
class ContextMixingModel:
    """``counts`` holds the frequency of each ``key`` (a context hash and a byte). ``mixer`` weights the contexts."""

    counts: DataFrame
    mixer: Mixer

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 5, lesson_grams: int = _GRAMS_PER_LESSON
    ) -> "ContextMixingModel":
        """Train on every full ``text``, ASCII-lowercased, using contexts of up to ``order`` bytes.

        N-grams are hash-partitioned into training batches of about ``lesson_grams``. Each batch trains a
        mixer online, and the parameters are averaged (Zinkevich et al., 2010). Leave-one-out counts keep
        the mixer from overfitting to the longest context. The model does not depend on row order or
        partitioning. Null text is treated as empty. With no input rows, each bit costs one bit to encode.
        """
        if not 1 <= order <= 6:
            raise ValueError("The longest context must have from 1 to 6 bytes.")

        def count_by_key(rows: DataFrame, counter: partial) -> DataFrame:
            """Sum counts by key. Batches are pre-aggregated, so skip Spark's map-side aggregation."""
            return aggregate(
                rows.mapInArrow(counter, "key bigint, n bigint").repartition("key"),
                ["key"],
                n="sum(n)",
            )

        grams = count_by_key(
            project(docs, text=f"binary({TEXT_EXPR})"), partial(_count_ngrams, order)
        )
        grams = project(grams.where(f"key & 255 != {START}"), "n", gram="key")
        grams, metrics = write_and_measure(settle, grams, grams="count(*)")
        counts = settle(count_by_key(grams, partial(_count_contexts, order)))
        mixer = Mixer.untrained(order + 1)
        if not metrics["grams"]:
            return cls(counts, mixer)

        shards = Shards(
            math.ceil(metrics["grams"] / lesson_grams),
            get_shuffle_partitions(docs.sparkSession),
        )
        batches = pack_rows(
            derive(grams, target=f"int(pmod(xxhash64(gram), {shards.count}))")
        )
        requests = shards.in_shards(
            lambda inbox: _build_requests(
                next(_read_training_batch(inbox)), order, inbox
            ),
            packet_schema(wanted="bigint"),
            batches,
        )
        training_data = batches.unionByName(
            _lookup_predictions(shards, requests, counts, leave_out=1),
            allowMissingColumns=True,
        )
        mixers = shards.in_shards(
            partial(_learn, order), "place int, value double, n bigint", training_data
        )
        mean = (
            settle(aggregate(mixers, ["place"], value="float(sum(value * n) / sum(n))"))
            .toArrow()
            .sort_by("place")
        )
        return cls(counts, Mixer(numbers(mean["value"]), mixer.predictors))

    def score(
        self, docs: DataFrame, *passthrough_cols: str, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``doc_id``, ``n_bytes``, ``bits`` and ``bits_per_byte`` for each row.

        ``n_bytes`` includes the end marker. ``bits`` is the negative log2 probability of the full text,
        regardless of length. Null text is treated as empty, so only its end marker is scored. Ids are
        only passed through, and identical texts get identical scores. Other columns are ignored, and
        empty input produces empty output.
        """
        return apply_scorers(
            texts(docs, *passthrough_cols), self.scorer, block_bytes=block_bytes
        )

    def scorer(self, blocks: Blocks) -> ScoringPlan:
        """Build the scoring plan used by ``score``, on blocks that can be shared with other models."""
        order = self.mixer.predictors - 1
        requests = blocks.in_blocks(
            lambda documents, block: _build_requests(
                _distinct_ngrams(documents, order), order, block
            ),
            packet_schema(wanted="bigint"),
        )
        columns = {"n_bytes": "bigint", "bits": "double", "bits_per_byte": "double"}
        return ScoringPlan(
            _lookup_predictions(blocks, requests, self.counts),
            partial(_score_documents, self.mixer),
            columns,
        )
