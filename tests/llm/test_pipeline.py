import pytest

import corpus_pipeline
from boxreel.runtime import create_small_table
from boxreel.sources.store import Store
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import collect_sorted_rows


def write_corpus(spark, corpus_dir, rows):
    docs = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'extra' AS n_removed_lines"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, 1, 0) for n in range(100)] + [(100, None, None)] if rows else []
    create_small_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return docs


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    footer = "\n".join(generate_text(n, 8) for n in (900, 901, 902))
    texts = {n: generate_text(n, 150) for n in range(100)}
    texts |= {
        100: f"{generate_text(100, 90)}\n{footer}",
        101: f"{generate_text(101, 90)}\n{footer}",
        102: footer,
    }
    # The spam text is synthetic test data.
    texts |= {
        103: apply_random_edits(texts[7], 1, 1),
        104: "BUY!!! $$$ " * 40,
        105: None,
        106: "",
        107: generate_text(107, 9000),
    }
    rows = [(n, text, "aa", [None, "a", "b"][n % 3]) for n, text in texts.items()]
    docs = write_corpus(
        spark, tmp_path, [*rows, rows[0], (None, generate_text(999, 100), None, None)]
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/output"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], ("jaccard_join", raise_interrupt)]
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, raise_interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    stage_dfs = [Store(spark, output_dir).read(name) for name, _ in stages[:4]]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered_ids, line_dedup_ids, near_dedup_ids, mixed_ids = (
        [row[0] for row in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert filtered_ids == [None, 0, *range(104), 107]
    assert line_dedup_ids == [None, 0, *range(102), 103, 107]
    assert collect_sorted_rows(
        stage_dfs[1].where("doc_id = 101"), "text", "n_chars"
    ) == [(generate_text(101, 90), len(generate_text(101, 90)))]
    assert near_dedup_ids == [None, *range(102), 107]
    assert set(mixed_ids) < set(near_dedup_ids) and len(set(mixed_ids)) < len(mixed_ids)
    assert [
        row[0] for row in collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
    ] == mixed_ids


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("line_dedup", [None, 1, 2, 3, 4, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("source_mix", [None, 1, 2, 3, 4, 4]),
        ("best_fit_packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, stage, expected):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, generate_text(3, 20_000)),
        *[(4, "a\nb\nc")] * 2,
    ]
    docs = make_documents(spark, rows)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    if stage == "best_fit_packing":
        assert collect_sorted_rows(result.where("doc_id IN (1, 2)"), "length") == [
            (1,),
            (1,),
        ]
        result = result.where("piece = 0")
    else:
        assert result.columns == docs.columns and set(
            collect_sorted_rows(result, "doc_id", "text")
        ) == set(rows)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected


def test_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
