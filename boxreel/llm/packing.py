"""Pack pieces into as few sequences as possible using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces and the gaps (free space in open sequences) together,
longest first. Assignment then reduces to bracket matching, where a gap opens a bracket and a piece
closes one: each piece matches the smallest gap it fits that no higher-ranked piece has taken. The
nesting depth is a distributed running total and matching pairs are adjacent at their depth, so the
work stays balanced across tasks. The remaining gaps carry over to the next iteration. Only length
histograms are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.llm.documents import hint_document_join, unwrap_rows, wrap_rows
from boxreel.llm.scratch import settle
from boxreel.operators.ordering import with_running_totals

# Only pieces longer than this fraction of the longest pending piece open new sequences; the rest wait for gaps.
_OPENING_SHARE = 1 / 3


def _reverse_cumsum(histogram: np.ndarray) -> np.ndarray:
    return np.cumsum(histogram[::-1])[::-1]


@dataclass(frozen=True)
class _Census:
    """Size histograms of pending pieces and open gaps."""

    waiting: np.ndarray
    gaps: np.ndarray

    @classmethod
    def take(cls, state: DataFrame, capacity: int) -> "_Census":
        clamped = derive(
            state.where("kind != 'placed'"), size=f"least(size, {capacity + 1})"
        )
        counts = {kind: np.zeros(capacity + 1, np.int64) for kind in ("waiting", "gap")}
        for kind, size, n in aggregate(
            clamped, ["kind", "size"], n="count(*)"
        ).collect():
            if size > capacity:
                raise ValueError(
                    f"{n} pieces are longer than the capacity of {capacity}."
                )
            counts[kind][size] = n
        return cls(counts["waiting"], counts["gap"])

    @property
    def lengths(self) -> np.ndarray:
        return np.flatnonzero(self.waiting)

    def sequences_to_open(self) -> int:
        """Return a lower bound, by count and by total length, on the new sequences the longest pieces need."""
        capacity = len(self.waiting) - 1
        cumulative_pieces = _reverse_cumsum(self.waiting)
        cumulative_gaps = _reverse_cumsum(self.gaps)
        excess = _reverse_cumsum((self.waiting - self.gaps) * np.arange(capacity + 1))
        lower_bound = 0
        for length in self.lengths[self.lengths > _OPENING_SHARE * self.lengths[-1]]:
            num_unmatched = (
                cumulative_pieces[length] - cumulative_gaps[length::length].sum()
            )
            lower_bound = max(
                lower_bound,
                -(-num_unmatched // (capacity // length)),
                -(-excess[length] // capacity),
            )
        return int(lower_bound)

    def slots_per_gap(self, num_new_sequences: int) -> int:
        """Return this iteration's limit on pieces per gap: as many as fit, unless fewer would place them all."""
        max_length = self.lengths[-1]
        cumulative_slots = np.cumsum(
            _reverse_cumsum(self.gaps)[max_length::max_length] + num_new_sequences
        )
        return int(cumulative_slots.searchsorted(self.waiting.sum())) + 1


def _split_gaps_into_slots(
    gaps: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Split each gap that fits several pieces of ``max_length`` into slots. The first slot gets the remainder."""
    slots = project(
        gaps,
        "id",
        room="size",
        slots=f"greatest(1, least(size DIV {max_length}, {max_slots}))",
    )
    slots = derive(slots, slot="explode(sequence(0, slots - 1))")
    size_expr = f"IF(slot = 0, room - (slots - 1) * {max_length}, {max_length})"
    return project(slots, "id", "room", "slot", n="1", size=size_expr)


def _assign_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Match pieces to slots, returning the placed pieces, the pieces still pending and the remaining gaps."""
    events = slots.unionByName(
        project(pending, "id", "size", room="NULL", slot="0", n="-1")
    )
    with_depth = with_running_totals(
        derive(events, rank="-2 * size - IF(n = 1, 1, 0)"), ["rank", "id", "slot"]
    )
    depth_window = (
        "OVER (PARTITION BY before + IF(n = 1, 1, 0) ORDER BY rank, id, slot)"
    )
    matched = project(
        with_depth,
        *("id", "size", "slot", "n"),
        sequence=f"IF(n = 1, id, lag(id) {depth_window})",
        free=f"IF(n = 1, room, lag(room) {depth_window})",
    ).where("slot = 0")
    # Give each unassigned piece a unique partition key to avoid skew on the null sequence.
    used_space_expr = "sum(IF(n = 1, 0, size)) OVER (PARTITION BY nvl(sequence, -1 - id) ORDER BY n, size DESC, id)"
    return project(
        derive(matched, left=f"free - {used_space_expr}"),
        *("id", "sequence", "left"),
        kind="CASE WHEN n = 1 THEN 'gap' WHEN sequence IS NULL THEN 'waiting' ELSE 'placed' END",
        size="IF(n = 1, left, size)",
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``. A sequence's pieces are contiguous from 0.

    Pieces are never split, and one longer than ``capacity`` raises ``ValueError``. The number of
    iterations is logarithmic in the capacity. Every iteration is checkpointed, so executor loss
    only requires recomputing one.

    Pieces of null or zero length are not packed and get null in both columns. Ties on length are
    broken by input order, and duplicate rows are placed separately. The new columns replace input
    columns with the same names; all others pass through. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    rows = settle(
        wrap_rows(pieces, id="monotonically_increasing_id()", size="bigint(length)")
    )
    state = project(
        rows.where("size > 0"), "id", "size", kind="'waiting'", sequence="0L", left="0L"
    )
    states, num_sequences = [state], 0
    while (histograms := _Census.take(state, capacity)).waiting.any():
        num_new = histograms.sequences_to_open()
        new_sequences = derive(
            spark.range(num_sequences, num_sequences + num_new), size=f"{capacity}L"
        )
        gaps = (
            state.where(f"kind = 'gap' AND size >= {histograms.lengths[0]}")
            .select("id", "size")
            .union(new_sequences)
        )
        slots = _split_gaps_into_slots(
            gaps, histograms.lengths[-1], histograms.slots_per_gap(num_new)
        )
        state = settle(_assign_pieces_to_slots(state.where("kind = 'waiting'"), slots))
        num_sequences = num_sequences + num_new
        states.append(state)
    placed = project(
        union_all(states).where("kind = 'placed'"),
        "id",
        "sequence",
        offset=f"{capacity} - left - size",
    )
    return unwrap_rows(
        rows.join(hint_document_join(placed), "id", "left"),
        sequence_id="sequence",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into training sequences with ``sequence_id``, ``ids`` and piece ``offsets``."""
    placed = packed.where("sequence_id IS NOT NULL")
    grouped = aggregate(
        placed, ["sequence_id"], pieces="sort_array(collect_list(struct(offset, ids)))"
    )
    concat_expr = "aggregate(pieces.ids, X'', (sequence, ids) -> concat(sequence, ids))"
    return project(grouped, "sequence_id", ids=concat_expr, offsets="pieces.offset")
