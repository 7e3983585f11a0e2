"""Find and remove long substrings that also occur in an earlier document, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one worker. However, suffixes with a long common
prefix start in segments with the same anchor, so each shard can sort its own anchors' suffixes:

1. Count anchors per block of documents. Skip segments whose anchor occurs in only one document.
2. Deduplicate the remaining segments within each block and shuffle them by anchor. To avoid skew,
   segments with a very frequent anchor are split into single windows and spread across all shards.
3. In each shard, scan the interval tree of the suffix array for maximal repeats, and send all
   their occurrences back to the originating blocks.

Suffixes end at their segment boundary, so a repeat longer than a segment is found as a chain of
overlapping repeats. Together they cover exactly the same bytes, which is sufficient for removal.
``repeat_groups`` builds on this to recover the full-length repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxreel.functions.frames import project
from boxreel.llm.arrays import (
    as_binary,
    as_lists,
    get_byte_buffer,
    distinct,
    equi_join_indices,
    numbers,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    count_values,
)
from boxreel.llm.blocks import Blocks, Columns, Inbox, packet_schema, build_packets
from boxreel.llm.documents import MAX_ID
from boxreel.llm.scratch import settle
from boxreel.llm.segments import find_segments, substrings, window_hashes
from boxreel.llm.suffix_array import maximal_repeats

_BLOCK_BYTES = 8 << 20
_SUFFIXES_PER_BATCH = 1 << 17
_OCCURRENCES_PER_BATCH = 1 << 19
_REQUEST_FIELDS = {
    "piece": "int",
    "route": "bigint",
    "content": "binary",
    "first_id": "bigint",
    "last_id": "bigint",
}
_HIT_FIELDS = {"piece": "int", "offset": "int", "length": "int", "first_id": "bigint"}
_PASSAGE_REQUEST_FIELDS = {**_REQUEST_FIELDS, "before": "smallint"}
_PASSAGE_HIT_FIELDS = {
    "piece": "int",
    "offset": "smallint",
    "length": "smallint",
    "opens": "boolean",
}
# Sentinel for the preceding byte when a substring starts a text or its occurrences follow different bytes.
NO_BYTE = -1


def common_preceding_byte(group_ids: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the preceding byte shared by all members of each group, or ``NO_BYTE``. Group ids start at 0."""
    common = np.empty(group_ids.max(initial=-1) + 1, np.int16)
    common[group_ids] = prev_bytes
    common[group_ids[common[group_ids] != prev_bytes]] = NO_BYTE
    return common


def _deduplicate_content(
    content: pa.Array, first_ids: np.ndarray, last_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode ``content``. Return each row's code, and each value's representative row and min/max ids."""
    encoded = pc.dictionary_encode(content)
    codes = numbers(encoded.indices)
    count = len(encoded.dictionary)
    unique_idx = np.zeros(count, np.int64)
    min_ids = np.full(count, MAX_ID)
    max_ids = np.full(count, -MAX_ID - 1)
    unique_idx[codes] = np.arange(len(codes))
    np.minimum.at(min_ids, codes, first_ids)
    np.maximum.at(max_ids, codes, last_ids)
    return codes, unique_idx, min_ids, max_ids


def _is_needed_for_removal(
    requests: pa.Table,
    request_idx: np.ndarray,
    length: np.ndarray,
    first_id: np.ndarray,
) -> np.ndarray:
    """Return a mask of the hits needed for removal. A fully removed piece needs only its full-length hit."""
    sizes, min_ids, max_ids = map(
        numbers,
        (
            pc.binary_length(requests["content"]),
            requests["first_id"],
            requests["last_id"],
        ),
    )
    removes_piece = (length == sizes[request_idx]) & (first_id < min_ids[request_idx])
    is_unresolved = (
        np.bincount(request_idx[removes_piece], minlength=len(requests)) == 0
    )
    return removes_piece | is_unresolved[request_idx] & (
        first_id < max_ids[request_idx]
    )


def _longest_per_start(found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Merge nested repeats by (piece, offset), taking the maximum length and the logical OR of ``opens``."""
    piece, offset, length, is_left_maximal = found
    keys = piece << 32 | offset
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    merged = np.maximum.reduceat(length[order], starts), np.logical_or.reduceat(
        is_left_maximal[order], starts
    )
    return piece[order[starts]], offset[order[starts]], *merged


class _CandidateSegments:
    """A block's segments that may occur in other documents, and the deduplicated pieces that represent them."""

    def __init__(
        self, documents: pa.RecordBatch, block: Inbox, window: int, crowd: int
    ):
        self.data, self.offsets = get_byte_buffer(documents["text"])
        self.ids = numbers(documents["doc_id"].fill_null(MAX_ID))
        segments = find_segments(self.data, self.offsets, window)
        doc_freqs = numbers(block.open("total")["total"])[
            np.unique(segments.anchor, return_inverse=True)[1]
        ]
        self._segments = segments.take(doc_freqs > 1)
        doc_freqs = doc_freqs[doc_freqs > 1]
        doc_idx, start, window_counts, anchor = self._segments
        lengths = window_counts + window - 1
        content = substrings(self.data, start, lengths)
        self._kinds, unique_idx, min_ids, max_ids = _deduplicate_content(
            content, self.ids[doc_idx], self.ids[doc_idx]
        )
        prev_bytes = common_preceding_byte(
            self._kinds,
            np.where(
                start > self.offsets[doc_idx], self.data[start - 1], np.int16(NO_BYTE)
            ),
        )

        split_counts = np.where(
            doc_freqs[unique_idx] > crowd, window_counts[unique_idx], 1
        )
        self._cut_kind = parent_indices(split_counts)
        self._cut_offset = concat_ranges(0, split_counts)
        segment_idx = unique_idx[self._cut_kind]
        is_skewed = doc_freqs[segment_idx] > crowd
        starts = start[segment_idx] + self._cut_offset
        shard_keys = anchor[segment_idx]
        shard_keys[is_skewed] = window_hashes(self.data, starts[is_skewed], window)
        content = substrings(
            self.data, starts, np.where(is_skewed, window, lengths[segment_idx])
        )
        self._cut_piece, unique_idx, min_ids, max_ids = _deduplicate_content(
            content, min_ids[self._cut_kind], max_ids[self._cut_kind]
        )
        prev_bytes = common_preceding_byte(
            self._cut_piece,
            np.where(
                self._cut_offset, self.data[starts - 1], prev_bytes[self._cut_kind]
            ),
        )
        pieces = (
            np.arange(len(unique_idx)),
            shard_keys[unique_idx],
            content.take(unique_idx),
            min_ids,
            max_ids,
            prev_bytes,
        )
        self.pieces = dict(zip(_PASSAGE_REQUEST_FIELDS, pieces))

    def occurrences(
        self, block: Inbox, value_column: str
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the block positions of the repeats found in the pieces, with ``value_column``, in bounded batches."""
        _, piece, offset, length, values = map(
            numbers, block.open("piece", "offset", "length", value_column).columns
        )
        split_idx, hit_idx = equi_join_indices(self._cut_piece, piece)
        hits_per_segment = np.bincount(
            self._cut_kind[split_idx], minlength=len(self._kinds)
        )[self._kinds]
        for batch in [*slice_by_size(hits_per_segment, _OCCURRENCES_PER_BATCH)] or [
            slice(0)
        ]:
            segment_idx, match_idx = equi_join_indices(
                self._kinds[batch], self._cut_kind[split_idx]
            )
            yield {
                "text": self._segments.text[batch][segment_idx],
                "start": self._segments.start[batch][segment_idx]
                + self._cut_offset[split_idx[match_idx]]
                + offset[hit_idx[match_idx]],
                "length": length[hit_idx[match_idx]],
                value_column: values[hit_idx[match_idx]],
            }


@dataclass(frozen=True)
class _RepeatSearch:
    """Stages of a search for repeats of at least ``window`` bytes: all of them, or only those needed for removal."""

    window: int
    crowd: int
    for_removal: bool

    @property
    def request(self) -> dict[str, str]:
        return _REQUEST_FIELDS if self.for_removal else _PASSAGE_REQUEST_FIELDS

    @property
    def hit(self) -> dict[str, str]:
        return _HIT_FIELDS if self.for_removal else _PASSAGE_HIT_FIELDS

    def count_anchors(self, documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the document frequency of each anchor within a block."""
        segments = find_segments(*get_byte_buffer(documents["text"]), self.window)
        anchors_by_doc = np.split(segments.anchor, find_runs(segments.text)[0][1:])
        return count_values(
            np.concatenate([distinct(anchors) for anchors in anchors_by_doc])
        )

    def send_pieces(self, documents: pa.RecordBatch, block: Inbox) -> Columns:
        pieces = _CandidateSegments(documents, block, self.window, self.crowd).pieces
        return build_packets(
            block.number,
            block.owner_of(pieces["route"]),
            **{name: pieces[name] for name in self.request},
        )

    def _repeats(self, pieces: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the piece, offset, length and last ``hit`` column for each occurrence of a cross-document repeat.

        The last column is ``first_id`` or ``opens`` (left-maximal: the occurrences do not all follow the same byte).
        """
        shard_keys, min_ids, max_ids = (
            numbers(pieces[name]) for name in ("route", "first_id", "last_id")
        )
        data, offsets = get_byte_buffer(pieces["content"].combine_chunks())
        sizes, (run_starts, run_lengths) = np.diff(offsets), find_runs(shard_keys)
        # A piece with a unique shard key can only repeat in full. A piece in multiple documents is added twice.
        n_suffixes = np.where(
            np.repeat(run_lengths, run_lengths) > 1, sizes - self.window + 1, 1
        )
        n_extra = (min_ids < max_ids).astype(np.int64)
        for batch in slice_by_size(
            np.add.reduceat(n_suffixes, run_starts), _SUFFIXES_PER_BATCH
        ):
            rows = concat_ranges(run_starts[batch], run_lengths[batch])
            piece = rows[parent_indices(n_suffixes[rows] + n_extra[rows])]
            position = concat_ranges(-n_extra[rows], n_suffixes[rows] + n_extra[rows])
            offset = np.maximum(position, 0)
            lengths, counts, suffix_idx = maximal_repeats(
                data,
                offsets[piece] + offset,
                sizes[piece] - offset,
                offset == 0,
                self.window,
            )
            earliest = np.minimum.reduceat(
                min_ids[piece[suffix_idx]], lengths_to_offsets(counts)[:-1]
            )
            latest = np.maximum.reduceat(
                max_ids[piece[suffix_idx]], lengths_to_offsets(counts)[:-1]
            )
            is_hit = np.repeat(earliest < latest, counts) & (position[suffix_idx] >= 0)
            if self.for_removal:
                values = earliest
            else:
                prev_bytes = np.where(
                    offset > 0,
                    data[offsets[piece] + offset - 1],
                    numbers(pieces["before"])[piece],
                )
                values = (
                    common_preceding_byte(
                        parent_indices(counts), prev_bytes[suffix_idx]
                    )
                    == NO_BYTE
                )
            repeat_idx = parent_indices(counts)[is_hit]
            suffix_idx = suffix_idx[is_hit]
            yield piece[suffix_idx], offset[suffix_idx], lengths[repeat_idx], values[
                repeat_idx
            ]

    def find_repeats(self, shard: Inbox) -> Columns:
        requests = shard.open(*self.request).sort_by("route")
        codes, unique_idx, min_ids, max_ids = _deduplicate_content(
            requests["content"].combine_chunks(),
            numbers(requests["first_id"]),
            numbers(requests["last_id"]),
        )
        pieces = requests.select(["route", "content"]).take(unique_idx)
        pieces = pieces.append_column("first_id", [min_ids]).append_column(
            "last_id", [max_ids]
        )
        if self.for_removal:
            repeats = self._repeats(pieces)
        else:
            pieces = pieces.append_column(
                "before", [common_preceding_byte(codes, numbers(requests["before"]))]
            )
            repeats = map(_longest_per_start, self._repeats(pieces))
        piece, offset, length, values = map(np.concatenate, zip(*repeats))
        request_idx, hit_idx = equi_join_indices(codes, piece)
        if self.for_removal:
            is_needed = _is_needed_for_removal(
                requests, request_idx, length[hit_idx], values[hit_idx]
            )
            request_idx = request_idx[is_needed]
            hit_idx = hit_idx[is_needed]
        responses = (
            numbers(requests["piece"])[request_idx],
            offset[hit_idx],
            length[hit_idx],
            values[hit_idx],
        )
        return build_packets(
            shard.number,
            numbers(requests["origin"])[request_idx],
            **dict(zip(self.hit, responses)),
        )

    def list_passages(self, documents: pa.RecordBatch, block: Inbox) -> Columns:
        candidates = _CandidateSegments(documents, block, self.window, self.crowd)
        coverage = np.zeros(len(candidates.data) + 1, np.int32)
        is_repeat_start = np.zeros(len(candidates.data), bool)
        for hits in candidates.occurrences(block, "opens"):
            np.add.at(coverage, hits["start"], np.int32(1))
            np.add.at(
                coverage, hits["start"] + hits["length"] - self.window + 1, np.int32(-1)
            )
            is_repeat_start[hits["start"][hits["opens"]]] = True
        start, stop = (
            np.flatnonzero(
                np.diff(np.cumsum(coverage, out=coverage) > 0, prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        doc_idx = candidates.offsets.searchsorted(start, "right") - 1
        repeat_starts = np.flatnonzero(is_repeat_start)
        counts = np.diff(repeat_starts.searchsorted(start), append=len(repeat_starts))
        return {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": start - candidates.offsets[doc_idx],
            "content": [
                candidates.data[first : last + self.window - 1].tobytes()
                for first, last in zip(start, stop)
            ],
            "offsets": as_lists(repeat_starts - np.repeat(start, counts), counts),
        }

    def remove_later(self, documents: pa.RecordBatch, block: Inbox) -> Columns:
        candidates = _CandidateSegments(documents, block, self.window, self.crowd)
        coverage = np.zeros(len(candidates.data) + 1, np.int32)
        for hits in candidates.occurrences(block, "first_id"):
            is_duplicate = hits["first_id"] < candidates.ids[hits["text"]]
            np.add.at(coverage, hits["start"][is_duplicate], np.int32(1))
            np.add.at(
                coverage, (hits["start"] + hits["length"])[is_duplicate], np.int32(-1)
            )
        is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0
        bounds = distinct(
            np.concatenate(
                [np.flatnonzero(np.diff(is_removed)) + 1, candidates.offsets]
            )
        )
        start = bounds[:-1][is_removed[bounds[:-1]]]
        end = bounds[1:][is_removed[bounds[:-1]]]
        doc_idx = candidates.offsets.searchsorted(start, "right") - 1
        sizes = np.diff(candidates.offsets)
        spans = pa.StructArray.from_arrays(
            [start - candidates.offsets[doc_idx], end - candidates.offsets[doc_idx]],
            ["start", "end"],
        )
        return {
            "doc_id": documents["doc_id"],
            "n_bytes": sizes,
            "spans": as_lists(spans, np.bincount(doc_idx, minlength=len(sizes))),
            "kept": as_binary(
                candidates.data[~is_removed],
                sizes - np.bincount(doc_idx, end - start, len(sizes)).astype(int),
            ),
        }


def _start(search: _RepeatSearch, docs: DataFrame) -> tuple[Blocks, DataFrame]:
    """Partition the documents into blocks, and return the blocks with their anchor counts and repeat hits."""
    if not 8 <= search.window <= 1024:
        raise ValueError("The least length of a repeat must be from 8 to 1024 bytes.")
    blocks = Blocks(
        project(docs, doc_id="bigint(doc_id)", text="nvl(text, '')"), _BLOCK_BYTES
    )
    doc_freqs = settle(blocks.totals(search.count_anchors))
    requests = blocks.in_blocks(
        search.send_pieces, packet_schema(**search.request), doc_freqs
    )
    hits = blocks.in_shards(search.find_repeats, packet_schema(**search.hit), requests)
    return blocks, doc_freqs.unionByName(hits, allowMissingColumns=True)


def find_shared_passages(
    docs: DataFrame, min_bytes: int = 50, crowd: int = 4096
) -> DataFrame:
    """Find the maximal spans of each text in which every ``min_bytes`` window also occurs in another document.

    Returns ``doc_id``, ``start``, ``content``, and the ``offsets`` within it at which maximal
    repeats start. Arguments and edge cases are handled as in ``remove_repeats``.
    """
    search = _RepeatSearch(min_bytes, crowd, for_removal=False)
    blocks, responses = _start(search, docs)
    schema = "doc_id bigint, start bigint, content binary, offsets array<int>"
    return blocks.in_blocks(search.list_passages, schema, responses)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, crowd: int = 4096
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns, per input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end exclusive) and
    the ``kept`` bytes, which may contain partial characters. Substrings are matched on the original input,
    by bytes rather than by hash. Anchors in more than ``crowd`` documents are treated as skewed and
    spread across all shards, which affects performance but never the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id, including duplicate
    rows, are not deduplicated against each other, nor is a document against itself. Very long texts
    are searched in full. Other columns are ignored, and empty input produces empty output.
    """
    search = _RepeatSearch(min_bytes, crowd, for_removal=True)
    blocks, responses = _start(search, docs)
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return blocks.in_blocks(search.remove_later, schema, responses)
