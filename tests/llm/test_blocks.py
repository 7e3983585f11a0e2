import pytest

from boxreel.llm.blocks import Blocks
from boxreel.llm.documents import texts
from boxreel.llm.jaccard_join import jaccard_components
from boxreel.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted_rows

DUPLICATED_TEXT = generate_text(1000, 200)


def make_skewed_corpus(spark, doc_id):
    """Build a corpus in which a third of the rows share the same ID and text."""
    return make_documents(
        spark,
        [(n, generate_text(n, 200)) for n in range(1000)]
        + [(doc_id, DUPLICATED_TEXT)] * 500,
    )


@pytest.mark.parametrize("doc_id", [None, 5000])
def test_duplicate_rows_do_not_skew_blocks(spark, doc_id):
    blocks = Blocks(texts(make_skewed_corpus(spark, doc_id)), block_bytes=100_000)
    sizes = [
        row.n
        for row in blocks.in_blocks(
            lambda rows, _: {"n": [len(rows)]}, "n bigint"
        ).collect()
    ]
    assert sum(sizes) == 1500
    assert max(sizes) < 2 * 1500 / blocks.count


def test_duplicate_row_results_are_correct_after_shuffle_file_loss(
    spark, losing_shuffle_files
):
    docs = make_skewed_corpus(spark, 5000).union(
        make_documents(spark, [(6000, DUPLICATED_TEXT)])
    )
    deduplicated = remove_repeats(docs).where("doc_id >= 5000")
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (5000, DUPLICATED_TEXT.encode())
    ] * 500 + [(6000, b"")]
    components = collect_sorted_rows(jaccard_components(docs), "doc_id", "component_id")
    assert components == [(n, n) for n in range(1000)] + [(5000, 5000)] * 500 + [
        (6000, 5000)
    ]
