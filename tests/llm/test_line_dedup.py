import random

import pytest
from boxreel.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import make_documents
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        non_blank, removed = [i for i, line in enumerate(lines) if line.strip()], set()
        for start in range(len(non_blank) - width + 1):
            window = tuple(lines[i].strip() for i in non_blank[start : start + width])
            if window in seen:
                removed.update(
                    range(non_blank[start], non_blank[start + width - 1] + 1)
                )
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduplicated_text,
            len(lines),
            len(removed),
        )
    return sort_rows(results[row] for row in rows)


def test_removes_repeated_windows_and_merges_overlapping_spans(spark):
    rows = [(2, "x\na\nb\nc\nd\ny\n\nb\n c\r\n\nd"), (1, "a\nb\nc\nd"), (3, "a\nb\nz")]
    result = remove_repeated_lines(make_documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text", "removed_spans", "spans") == [
        (1, "a\nb\nc\nd", [], "extra"),
        (2, "x\ny\n", [(1, 4), (7, 10)], "extra"),
        (3, "a\nb\nz", [], "extra"),
    ]
    assert not any(
        udf_marker in result._jdf.queryExecution().toString()
        for udf_marker in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_with_edge_cases_and_skew(spark, as_if_large, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", " d\t", "d", "é", "", " \x0b", "u", "b0"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(-5, 80)
    ]
    rows += [(n, f"own {n}\nsame\nold\nfooter") for n in range(100, 160)]
    rows += [
        (200, None),
        (201, ""),
        (None, "same\nold\nfooter\nmore"),
        (202, "p\nq\nr"),
        (202, "p\nq\nr"),
    ]
    rows += [(203, "\n".join(str(n % 7000) for n in range(20_000)))]
    result = remove_repeated_lines(make_documents(spark, rows), width)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == brute_force(rows, width)


def test_texts_with_same_id_keep_exactly_one_copy_of_shared_window(spark):
    rows = [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]
    first, second = (
        collect_sorted_rows(
            remove_repeated_lines(make_documents(spark, input_rows)), "text"
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and sorted(len(text) for (text,) in first) == [1, 7]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).count() == 0
