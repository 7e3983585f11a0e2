import random
from collections import Counter

import pytest
from boxreel.llm.mixing import cyclic_weights, named_weights, plan_mix, word_counts
from boxreel.runtime import create_small_table
from tests.llm.corpus import make_documents, words
from tests.support import collect_sorted_rows

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_targets_match_hand_computed_values_with_cascading_source_caps(spark):
    sizes = {"B": 1000, "a": 10, "z": 170, "é": 0, "😀": 20, None: 200}
    df = create_small_table(
        spark, [(n, *row) for n, row in enumerate(sizes.items())], SIZE_SCHEMA
    )
    sources = plan_mix(df, cyclic_weights([1, 2, 3])).sources
    assert dict(collect_sorted_rows(sources, "source", "weight")) == dict(
        zip(sizes, [1, 2, 3, 1, 2, 3])
    )
    assert dict(collect_sorted_rows(sources, "source", "target")) == pytest.approx(
        dict(zip(sizes, [200, 30, 510, 0, 60, 600]))
    )


def test_thresholds_match_hash_order_and_samples_are_nested(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 else rng.choice(["a", "b", None]), rng.randrange(90))
        for n in range(30_000)
    ]
    df = create_small_table(spark, rows, SIZE_SCHEMA)
    weight_fn = named_weights({"hot": 1, "a": 2}, others=0.5)
    copies = []
    for fraction in (0.3, 0.6):
        mixed_df = plan_mix(df, weight_fn, fraction).with_copies(df)
        result = mixed_df.selectExpr(
            "*", "shiftrightunsigned(xxhash64(0L, doc_id), 4) AS hash"
        ).toPandas()
        for _, source in result.sort_values("hash").groupby("source", dropna=False):
            epochs, remainder = divmod(source.target.iloc[0], source["size"].sum())
            nearest = min(
                [0, *source["size"].cumsum()],
                key=lambda cumulative_size: abs(cumulative_size - remainder),
            )
            assert source.copies.is_monotonic_decreasing
            assert (
                source["size"] @ source.copies
                == epochs * source["size"].sum() + nearest
            )
        copies.append(result.set_index("doc_id").copies.sort_index())
    assert (copies[0] <= copies[1]).all()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "w " * 90_000, "unwanted"),
        (2, None, "empty"),
        (3, "", "empty"),
        (None, "a b", None),
    ]
    docs = make_documents(
        spark,
        [
            (doc_id, text, None, source)
            for doc_id, text, source in [*rows, *[(4, "a", "s")] * 2]
        ],
    )
    mixed_df = plan_mix(
        word_counts(docs), named_weights({"unwanted": 0}, others=1)
    ).apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "target")) == {
        (None, "extra"): 3,
        (4, "extra"): 6,
    }
    empty_df = make_documents(spark, [])
    assert (
        plan_mix(word_counts(empty_df), cyclic_weights([1])).apply(empty_df).count()
        == 0
    )
