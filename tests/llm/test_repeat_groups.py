import random
from collections import defaultdict

import pytest
from boxreel.llm.repeat_groups import find_repeats
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import measure_counter_delta, collect_sorted_rows


def reference_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Find left- and right-maximal repeats across documents by extending each shared substring byte by byte."""
    windows, repeats = defaultdict(list), []
    for doc_id, data in ((doc_id, (text or "").encode()) for doc_id, text in rows):
        for start in range(len(data) - min_length + 1):
            windows[data[start : start + min_length]].append((doc_id, start, data))
    pending = [(min_length, occurrences) for occurrences in windows.values()]
    while pending:
        length, occurrences = pending.pop()
        preceding = {
            data[start - 1] if start else ("start", n)
            for n, (_, start, data) in enumerate(occurrences)
        }
        if len({doc_id for doc_id, _, _ in occurrences}) > 1 and len(preceding) > 1:
            following = defaultdict(list)
            for occurrence in occurrences:
                following[
                    occurrence[2][occurrence[1] + length : occurrence[1] + length + 1]
                ].append(occurrence)
            if following.pop(b"", None) or len(following) > 1:
                repeats.append(
                    (length, sorted(occurrence[:2] for occurrence in occurrences))
                )
            pending += [(length + 1, group) for group in following.values()]
    return sorted(repeats)


def group_occurrences(occurrences_df) -> list[tuple]:
    groups = defaultdict(list)
    for repeat_id, length, first_doc_id, *occurrence in collect_sorted_rows(
        occurrences_df
    ):
        groups[repeat_id, length, first_doc_id].append(tuple(occurrence))
    assert all(
        first_doc_id == occurrences[0][0]
        for (_, _, first_doc_id), occurrences in groups.items()
    )
    return sorted(
        (length, occurrences) for (_, length, _), occurrences in groups.items()
    )


def make_nested_corpus() -> list[tuple]:
    rng = random.Random(0)
    passage = generate_text(1, 300)[:1000]
    texts = [
        passage,
        passage,
        passage[333:660],
        passage[500:900],
        None,
        "",
        "ab" * 60,
        "ba" * 45,
        generate_text(2, 30) * 3,
    ]
    texts += [
        apply_random_edits(generate_text(3, 60, "cc"), n, n % 3) for n in range(12)
    ]
    texts += [
        f"{generate_text(n % 7, 2)} {generate_text(4, 20)} {generate_text(n % 5, 3)}"
        for n in range(40)
    ]
    texts += ["".join(rng.choices("a\0", [30, 1], k=90)) for _ in range(6)]
    return [*enumerate(texts), (0, passage), *[(900, generate_text(5, 30))] * 2]


@pytest.mark.parametrize(("crowd", "block_rows"), [(4096, 1024), (2, 7)])
def test_nested_and_overlapping_repeats_match_brute_force_regardless_of_partitioning(
    spark, crowd, block_rows
):
    rows = make_nested_corpus()
    repeats = find_repeats(make_documents(spark, rows), 50, crowd, block_rows)
    expected = reference_repeats(rows, 50)
    assert (1000, [(0, 0), (0, 0), (1, 0)]) in expected
    assert group_occurrences(repeats.occurrences()) == expected
    assert collect_sorted_rows(repeats.groups, "length", "n_occurrences") == sorted(
        (n, len(occurrences)) for n, occurrences in expected
    )


def test_long_passage_is_not_shuffled_once_per_nested_repeat(spark):
    def measure_shuffle_bytes(line_count: int) -> int:
        lines = [random.Random(n).randbytes(40).hex() for n in range(line_count)]
        docs = make_documents(spark, enumerate([*["\n".join(lines)] * 2, *lines]))
        results = []
        shuffle_bytes = measure_counter_delta(
            spark,
            "shuffleBytesWritten",
            lambda: results.append(find_repeats(docs).groups),
        )
        assert collect_sorted_rows(results[0], "length", "n_occurrences") == [
            *[(80, 3)] * line_count,
            (81 * line_count - 1, 2),
        ]
        return shuffle_bytes

    # Shuffling full suffixes would be quadratic: about 16x the bytes for 4x the text.
    assert measure_shuffle_bytes(1200) < 6 * measure_shuffle_bytes(300)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, generate_text(1, 50)), (3, generate_text(2, 50))]]
)
def test_returns_no_occurrences_without_repeats(spark, rows):
    assert find_repeats(make_documents(spark, rows)).occurrences().count() == 0
