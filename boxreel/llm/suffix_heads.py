"""Truncate passage suffixes to the bytes needed to find their maximal repeats.

The total size of full suffixes is quadratic in the passage length. However, once all suffixes with a given
prefix follow the same byte, neither that prefix nor any extension is a maximal repeat, and their relative
order is irrelevant. Increasingly long prefixes of each suffix are therefore looked up by hash, and the suffix
is truncated at the first such prefix. Hash collisions can only leave a suffix longer than necessary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxreel.llm.arrays import (
    as_lists,
    get_byte_buffer,
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from boxreel.llm.blocks import (
    Blocks,
    Columns,
    Inbox,
    expand_rows,
    packet_schema,
    build_packets,
    document_schema,
)
from boxreel.llm.scratch import settle
from boxreel.llm.suffix_dedup import NO_BYTE, common_preceding_byte

_BLOCK_BYTES = 2 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSTHROUGH_COLUMNS = ("number", "copies", "first_id", "last_id")
_HEAD_SCHEMA = "number bigint, copies bigint, first_id bigint, last_id bigint, offset int, before bigint, suffix binary"


def _polynomial_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of substrings of ``data``, each in constant time regardless of length."""
    prefix_sums = np.full(len(data) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums[1:] *= mix64(np.arange(1, 257, dtype=np.uint64))[data]
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.uint64(pow(_HASH_BASE, -1, 1 << 64)) ** starts.astype(np.uint64)
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers
    ).view(np.int64)


class _Prefixes:
    """The proper prefixes of a block's suffixes, with lengths of 2, 4, 8, ... times ``least`` bytes."""

    def __init__(self, passages: pa.RecordBatch, least: int):
        data, bounds = get_byte_buffer(passages["text"])
        self.per_passage = numbers(pc.list_value_length(passages["offsets"]))
        passage_idx = parent_indices(self.per_passage)
        offset = numbers(passages["offsets"].flatten())
        start = bounds[passage_idx] + offset
        self.whole = bounds[passage_idx + 1] - start
        prefix_lengths = least << np.arange(1, 32)
        counts = prefix_lengths.searchsorted(self.whole)
        self.suffix = parent_indices(counts)
        self.length = prefix_lengths[concat_ranges(0, counts)]
        self.keys, self.key = np.unique(
            _polynomial_hashes(data, start[self.suffix], self.length),
            return_inverse=True,
        )
        self.before = np.where(offset > 0, data[start - 1], np.int16(NO_BYTE))[
            self.suffix
        ]


@dataclass(frozen=True)
class _SuffixTruncator:
    least: int

    def ask(self, passages: pa.RecordBatch, block: Inbox) -> Columns:
        prefixes = _Prefixes(passages, self.least)
        prev_bytes = common_preceding_byte(prefixes.key, prefixes.before)
        return build_packets(
            block.number,
            block.owner_of(prefixes.keys),
            key=prefixes.keys,
            before=prev_bytes,
        )

    def answer(self, shard: Inbox) -> Columns:
        origins, keys, prev_bytes = map(numbers, shard.open("key", "before").columns)
        _, key_idx = np.unique(keys, return_inverse=True)
        return build_packets(
            shard.number,
            origins,
            alike=(common_preceding_byte(key_idx, prev_bytes) != NO_BYTE)[key_idx],
        )

    def measure(self, passages: pa.RecordBatch, block: Inbox) -> Columns:
        prefixes = _Prefixes(passages, self.least)
        can_truncate = numbers(block.open("alike")["alike"])[prefixes.key]
        lengths = prefixes.whole
        np.minimum.at(
            lengths, prefixes.suffix[can_truncate], prefixes.length[can_truncate]
        )
        return dict(
            zip(passages.column_names, passages.columns),
            lengths=as_lists(lengths, prefixes.per_passage),
        )


def _iter_suffix_heads(passage: pa.StructScalar) -> Iterator[dict]:
    text = passage["text"].as_py()
    passthrough = {name: passage[name].as_py() for name in _PASSTHROUGH_COLUMNS}
    for offset, length in zip(
        *(numbers(passage[name].values).tolist() for name in ("offsets", "lengths"))
    ):
        prev_byte = text[offset - 1] if offset else NO_BYTE
        yield dict(
            passthrough,
            offset=offset,
            before=prev_byte,
            suffix=text[offset : offset + length],
        )


def suffix_heads(passages: DataFrame, least: int) -> DataFrame:
    """Explode the ``offsets`` of numbered passages into rows with the ``suffix`` and its preceding byte, ``before``.

    Each suffix is either complete or longer than every maximal repeat that it starts with.
    """
    docs = passages.withColumnsRenamed({"first_id": "doc_id", "content": "text"})
    blocks = Blocks(docs, _BLOCK_BYTES)
    truncator = _SuffixTruncator(least)
    requests = blocks.in_blocks(
        truncator.ask, packet_schema(key="bigint", before="smallint")
    )
    responses = blocks.in_shards(
        truncator.answer, packet_schema(alike="boolean"), requests
    )
    with_lengths = blocks.in_blocks(
        truncator.measure,
        document_schema(docs, text="binary", lengths="array<int>"),
        responses,
    )
    return expand_rows(
        settle(with_lengths).withColumnRenamed("doc_id", "first_id"),
        _iter_suffix_heads,
        _HEAD_SCHEMA,
    )
