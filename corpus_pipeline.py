"""Convert raw documents to packed training sequences in five stages, persisting the output of each.

    spark-submit corpus_pipeline.py /data/corpus --output /data/prepared

The input directory contains the ``documents`` and ``labels`` tables. Every stage except the last
preserves its input columns, and each processes the full output of the previous stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import derive
from boxreel.llm.documents import unwrap_rows, wrap_rows
from boxreel.llm.jaccard_join import drop_near_duplicates
from boxreel.llm.jobs import PACKING_TOKENIZER, SOURCE_WEIGHTS, trusted_ids
from boxreel.llm.line_dedup import remove_repeated_lines
from boxreel.llm.mixing import cyclic_weights, plan_mix, word_counts
from boxreel.llm.packing import pack
from boxreel.llm.quality_classifier import filter_by_quality
from boxreel.llm.tokens import tokenize_documents, get_tokenizer_path
from boxreel.runtime import scratch_scope
from boxreel.session import get_session
from boxreel.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the trusted documents.

    Null and empty texts are dropped, long texts are scored without truncation, and the threshold is inclusive.
    Null IDs and languages get no special handling, and duplicate rows get the same result. Extra columns
    pass through regardless of name. Empty input produces empty output.
    """
    return filter_by_quality(docs, trusted_ids(Store(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, update ``n_chars`` and drop documents that lose all their words.

    Null and empty texts are unchanged, and long texts are not truncated. Null IDs sort last, ties on ID
    are broken by text hash, and duplicate rows get the same result. Extra columns pass through
    regardless of name. Empty input produces empty output.
    """
    wrapped = wrap_rows(docs, doc_id="doc_id", text="text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduplicated = remove_repeated_lines(wrapped).where(
        r"n_removed_lines = 0 OR text RLIKE r'\S'"
    )
    length_update = (
        {"n_chars": "IF(n_removed_lines = 0, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unwrap_rows(deduplicated, text="text", **length_update)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts never match and are kept, and long texts are not truncated. Null IDs sort last.
    Distinct texts sharing a component's minimum ID are all kept, while duplicate rows are reduced to one.
    Extra columns pass through regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times, with the same ID) to match the target source weights.

    Null is treated as its own source. Null and empty texts have zero weight, and long texts are never split.
    Rows with the same source and ID, including duplicates, are sampled together. Extra columns
    pass through regardless of name. Empty input produces empty output.
    """
    return plan_mix(word_counts(docs), cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token chunks with their IDs and positions in packed 2048-token sequences.

    A null or empty text yields only the end token, and only texts longer than a sequence are split. Chunks of
    equal length are packed in input order, and duplicate rows are each packed. Extra columns are dropped.
    Empty input produces empty output.
    """
    return pack(
        derive(
            tokenize_documents(docs, get_tokenizer_path(PACKING_TOKENIZER)),
            ids_crc32="crc32(ids)",
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's result is committed to ``output`` under the stage name. If the input tables are
    unchanged, an interrupted run resumes after the last committed stage.
    """
    input_store = Store(spark, sf_dir)
    output_store = Store(spark, output)
    docs = input_store.read("documents")
    fingerprint = input_store.fingerprint(["documents", "labels"])
    completed_stages = (
        output_store.notes.get("stages_done", 0)
        if output_store.notes.get("inputs") == fingerprint
        else 0
    )
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        if stage_number > completed_stages:
            with scratch_scope(spark), output_store.new_version() as draft:
                draft.write(name, partial(stage, spark, docs, sf_dir))
                draft.notes.update(inputs=fingerprint, stages_done=stage_number)
        docs = output_store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("folder", help="holds the tables documents and labels")
    parser.add_argument(
        "--output", required=True, help="where each stage's table is published"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.folder, arguments.output)
