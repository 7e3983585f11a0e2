import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxreel.llm.duckdb_sql import NEAR_DUPLICATE_GROUPS_SQL
from boxreel.llm.jaccard_join import drop_near_duplicates, jaccard_components
from boxreel.llm.shingles import shingle_sets
from tests.llm.corpus import (
    connected_components,
    make_documents,
    apply_random_edits,
    min_id,
    generate_text,
)
from tests.support import sort_rows, measure_counter_delta, collect_sorted_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold_percent):
    doc_shingles = [shingles(text, width) for _, text in rows]
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    components = connected_components(len(rows), edges)
    return sort_rows(
        (
            row[0],
            len(doc_shingles[n]),
            min_id(rows[member][0] for member in components[n]),
        )
        for n, row in enumerate(rows)
    )


def make_edge_case_corpus():
    texts = [
        apply_random_edits(generate_text(n % 12, 15 + 25 * (n % 12)), n, n % 5)
        for n in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(99, 120), n, 1 + n % 3) for n in range(120)
    ]
    texts += [f"{generate_text(98, 100)} {generate_text(n, n % 14)}" for n in range(60)]
    texts += [
        " ".join(generate_text(97, 400).split()[4 * n : 4 * n + 100]) for n in range(40)
    ]
    texts += [
        generate_text(96, 45_000),
        apply_random_edits(generate_text(96, 45_000), 0, 200),
        generate_text(95, 12),
        generate_text(95, 11),
        generate_text(95, 14),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE\n",
        "É",
        "é",
        "one two",
        "one\x0btwo",
        "one\xa0two",
        "a a a a a a a",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, start=-3),
        (None, "one"),
        (None, "no id"),
        (None, "no id"),
        (900, "x"),
        (900, "x"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "group_size"), [(3, 90, 256), (5, 80, 24), (2, 70, 4)]
)
def test_matches_brute_force_with_transitive_matches_ties_and_skew(
    spark, as_if_large, width, percent, group_size
):
    rows = make_edge_case_corpus()
    result = jaccard_components(
        make_documents(spark, rows), width, percent / 100, group_size
    )
    assert collect_sorted_rows(result) == brute_force(rows, width, percent)


TEXT_GENERATORS = {
    "near copies": lambda n: apply_random_edits(generate_text(1, 120), n, 1),
    "copies on both sides of the threshold": lambda n: apply_random_edits(
        generate_text(1, 120), n, 3
    ),
    "a shared passage": lambda n: f"{generate_text(1, 72)} {generate_text(n + 2, 48)}",
    "pairs with a shared passage": lambda n: apply_random_edits(
        f"{generate_text(1, 72)} {generate_text(n // 2 + 2, 48)}", n, 1
    ),
}


@pytest.mark.parametrize("family", TEXT_GENERATORS)
def test_shuffle_size_scales_roughly_linearly_with_similar_documents(spark, family):
    def measure_shuffle_bytes(n_docs: int) -> int:
        docs = make_documents(
            spark, [(n, f"{TEXT_GENERATORS[family](n)} own{n}") for n in range(n_docs)]
        )
        return measure_counter_delta(
            spark, "shuffleBytesWritten", lambda: jaccard_components(docs).count()
        )

    assert measure_shuffle_bytes(8000) < 2.3 * measure_shuffle_bytes(4000)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 2)),
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = make_documents(spark, [*rows, (None, "only here")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "only here"),
        rows[1],
        (7, "alone"),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(make_documents(spark, [])).count() == 0


@given(st.lists(st.text("aAbZ@[ \n\x00é", max_size=40), min_size=1), st.integers(1, 4))
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    hashed = [
        set(tokens) for tokens in shingle_sets(pa.array(texts, pa.binary()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]
