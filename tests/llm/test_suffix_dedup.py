import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from boxreel.llm.suffix_array import maximal_repeats
from boxreel.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, window):
    encoded = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for doc_id, rank, data in sorted(encoded, key=lambda row: row[1]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen_rank.setdefault(data[start : start + window], rank) < rank:
                removal_mask[start : start + window] = b"\1" * window
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (offsets[0], offsets[-1] + 1) for offsets in removed_runs
        ], deduplicated


def make_edge_case_corpus():
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(n % 9, 90, "cc" if n % 9 else "aa"), n, n % 4)
        for n in range(70)
    ]
    texts += [
        f"{generate_text(n, n % 11)} {generate_text(77, 30)} {generate_text(n + 1, n % 5)}"
        for n in range(70)
    ]
    texts += [
        "".join(rng.choices("a\0", [12, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    texts += [
        "ab" * 400,
        "ba" * 30,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "z" * 30,
        "z" * 30,
        None,
        "",
    ]
    texts += [
        generate_text(88, 60_000),
        generate_text(88, 60_000)[100_001:],
        generate_text(89, 40) * 3,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-9),
        (None, generate_text(77, 30)),
        (None, generate_text(66, 30)),
        *[(900, generate_text(55, 30))] * 2,
    ]


@pytest.mark.parametrize(("window", "crowd"), [(50, 4096), (50, 5), (11, 30)])
def test_matches_brute_force_with_edge_cases_and_skewed_anchors(spark, window, crowd):
    rows = make_edge_case_corpus()
    result = remove_repeats(make_documents(spark, rows), window, crowd).collect()
    actual = [
        (doc_id, size, [tuple(span) for span in spans], deduplicated)
        for doc_id, size, spans, deduplicated in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_removes_nothing_without_repeats(spark, rows):
    assert collect_sorted_rows(remove_repeats(make_documents(spark, rows))) == list(
        brute_force(rows, 50)
    )


@given(st.text("ab\0", min_size=1, max_size=30), st.integers(1, 3))
def test_maximal_repeats_match_brute_force(text, min_length):
    data = text.encode()
    starts = np.arange(len(text))
    offsets_by_substring = defaultdict(list)
    for start in range(len(data)):
        for end in range(start + min_length, len(data) + 1):
            offsets_by_substring[data[start:end]].append(start)
    expected = [
        (len(substring), offsets)
        for substring, offsets in offsets_by_substring.items()
        if len({data[max(offset - 1, 0) : offset] for offset in offsets}) > 1
        and len(
            {
                data[offset + len(substring) : offset + len(substring) + 1]
                for offset in offsets
            }
        )
        > 1
    ]
    suffixes = starts, len(data) - starts, starts == 0
    lengths, counts, members = maximal_repeats(
        np.frombuffer(data, np.uint8), *suffixes, min_length
    )
    groups = [
        sorted(group.tolist()) for group in np.split(members, np.cumsum(counts)[:-1])
    ]
    assert sorted(zip(lengths.tolist(), groups)) == sorted(expected)
