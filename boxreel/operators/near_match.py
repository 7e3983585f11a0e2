"""Fuzzy matching of dated strings within an edit distance of one and a date tolerance."""

from functools import partial

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.operators.joins import KeySpread, apply_bloom_filter, join_skewed
from boxreel.runtime import run_in_parallel, materialize

_NUM_SEGMENTS = 16


def _hash_halves(
    df: DataFrame, length_tolerance: int, day_tolerance: int, period_days: int
) -> DataFrame:
    """For each half of a string's segments and each nearby period, hash the opposite half and period into ``other``.

    The string is also split at the boundaries for every length within ``length_tolerance`` of its own.
    """
    lengths = f"sequence(greatest(length(text) - {length_tolerance}, 1), length(text) + {length_tolerance})"
    lengths_df = derive(df.select("text", "day"), size=f"explode({lengths})")
    halves = derive(
        derive(lengths_df, parts=f"least(size, {_NUM_SEGMENTS})"),
        is_first="explode(array(true, false))",
    )
    first_period, last_period = (
        f"floor((unix_date(day) + {days}) / {period_days})"
        for days in (-day_tolerance, day_tolerance)
    )
    midpoint = "int(size * (parts DIV 2) DIV parts)"
    other_half_hash = f"xxhash64(size, is_first, period, IF(is_first, right(text, size - {midpoint}), left(text, {midpoint})))"
    return derive(
        derive(halves, period=f"explode(sequence({first_period}, {last_period}))"),
        other=other_half_hash,
    )


def _compute_signatures(halves: DataFrame, shared: DataFrame) -> DataFrame:
    """Prefilter ``halves`` by the ``shared`` opposite-half hashes, then hash the text around each segment."""
    segment_indices = (
        "filter(sequence(0L, parts - 1), i -> (i < parts DIV 2) = is_first)"
    )
    candidates_df = materialize(
        apply_bloom_filter(halves, shared, ["other"]).drop("other").distinct()
    )
    segments_df = derive(candidates_df, i=f"explode({segment_indices})")
    prefix = "left(text, int(size * i DIV parts))"
    suffix = "right(text, int(size - size * (i + 1) DIV parts))"
    return project(
        segments_df,
        "text",
        "day",
        "period",
        signature=f"xxhash64(size, i, {prefix}, {suffix})",
    )


def find_near_matches(
    probes_df: DataFrame, targets_df: DataFrame, max_days: int
) -> DataFrame:
    """Fuzzy join two tables of non-empty (text, day), returning (text, day, target_text, target_day, edits).

    A single edit affects one segment of the target and leaves the surrounding text intact. That
    text and a date period form the blocking key for an equi-join, so only nearly identical
    strings are compared. The edit also leaves one half intact, so a string is only split into
    segments if one of its halves occurs on the other side.
    """
    period_days = 2 * max_days + 1
    halves_by_side = {
        "probe": _hash_halves(probes_df, 1, max_days, period_days),
        "target": _hash_halves(targets_df, 0, 0, period_days),
    }
    hashes_df = union_labelled(
        "side",
        {side: halves.select("other") for side, halves in halves_by_side.items()},
    )
    overlap_df = aggregate(
        hashes_df,
        ["other"],
        is_shared="bool_or(side = 'probe') AND bool_or(side = 'target')",
    )
    shared = materialize(overlap_df.where("is_shared").select("other"))
    left_df, right_df = run_in_parallel(
        shared.sparkSession,
        [
            partial(_compute_signatures, halves, shared)
            for halves in halves_by_side.values()
        ],
    )
    right_df = right_df.withColumnsRenamed({"text": "target_text", "day": "target_day"})
    # Size estimates do not account for explode, so force a sort-merge join to prevent a broadcast.
    join_keys = ["signature", "period"]
    candidates_df = join_skewed(
        left_df,
        right_df.hint("merge"),
        join_keys,
        spread=KeySpread.measure(left_df, join_keys),
    ).drop(*join_keys)
    within_tolerance_df = candidates_df.where(
        f"abs(datediff(day, target_day)) <= {max_days}"
    )
    return (
        derive(within_tolerance_df, edits="levenshtein(text, target_text, 1)")
        .where("edits >= 0")
        .distinct()
    )
