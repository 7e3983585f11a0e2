"""Score texts with a unigram model, a baseline for evaluating other language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.llm.arrays import distinct, numbers, lengths_to_offsets, count_values
from boxreel.llm.blocks import Blocks, Columns, Inbox, packet_schema, build_packets
from boxreel.llm.documents import texts
from boxreel.llm.scorers import Scorer, ScoringPlan, apply_scorers
from boxreel.llm.scratch import settle
from boxreel.llm.shingles import hash_words
from boxreel.llm.slot_tables import HashIndex
from boxreel.runtime import write_and_measure

_PSEUDO_COUNT = 0.5
# Sentinel hash for the end-of-text token.
_END_TOKEN = 0


def _iter_token_hashes(
    documents: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token hashes and per-document token counts in small batches."""
    for words, counts in hash_words(documents["text"]):
        yield np.insert(words.view(np.int64), np.cumsum(counts), _END_TOKEN), counts + 1


def _build_requests(documents: pa.RecordBatch, block: Inbox) -> Columns:
    tokens, lengths = map(np.concatenate, zip(*_iter_token_hashes(documents)))
    keys, counts = count_values(tokens)
    held_out_keys, held_out_counts = count_values(
        tokens[np.repeat(numbers(documents["held_out"]), lengths)]
    )
    counts[keys.searchsorted(held_out_keys)] -= held_out_counts
    return build_packets(block.number, block.owner_of(keys), key=keys, n=counts)


def _sum_counts(shard: Inbox) -> Columns:
    """Sum counts by key. Flag the first request for each in-vocabulary key so that it is counted only once."""
    origins, keys, counts = map(numbers, shard.open("key", "n").columns)
    _, first_idx, key_idx = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.bincount(key_idx, counts).astype(np.int64)[key_idx]
    is_first = first_idx[key_idx] == np.arange(len(keys))
    return build_packets(
        shard.number, origins, total=totals, is_first=is_first & (totals > 0)
    )


def _compute_document_stats(documents: pa.RecordBatch, block: Inbox) -> Columns:
    batches, (_, totals, is_first) = [*_iter_token_hashes(documents)], map(
        numbers, block.open("total", "is_first").columns
    )
    token_index = HashIndex(
        distinct(np.concatenate([distinct(tokens) for tokens, _ in batches]))
    )
    stats = []
    for tokens, lengths in batches:
        counts, starts = (
            totals.take(token_index.of(tokens)),
            lengths_to_offsets(lengths)[:-1],
        )
        sums = (
            np.add.reduceat(values, starts)
            for values in (np.sign(counts), np.log10(counts + _PSEUDO_COUNT))
        )
        stats.append((lengths, *sums))
    new_vocab_counts = np.where(np.arange(len(documents)) == 0, is_first.sum(), 0)
    return dict(
        zip(("n_tokens", "n_known", "log_counts"), map(np.concatenate, zip(*stats))),
        new_kinds=new_vocab_counts,
    )


def _make_scorer(blocks: Blocks) -> ScoringPlan:
    requests = blocks.in_blocks(_build_requests, packet_schema(key="bigint", n="int"))
    totals = blocks.in_shards(
        _sum_counts, packet_schema(total="bigint", is_first="boolean"), requests
    )
    columns = {
        "n_tokens": "bigint",
        "n_known": "bigint",
        "log_counts": "double",
        "new_kinds": "bigint",
    }
    return ScoringPlan(totals, _compute_document_stats, columns)


def compute_unigram_scores(docs: DataFrame, *extra_scorers: Scorer) -> DataFrame:
    """Score each full text with a unigram model trained on the rows that are not ``held_out``.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, followed by an end-of-text token.
    Returns ``held_out``, ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``log10_probability``, using add-0.5 smoothing over the vocabulary plus one
    out-of-vocabulary token. The columns of ``extra_scorers`` are computed in the same pass.

    Null text is treated as empty, and null ``held_out`` as false. Ids are passed through, and duplicate
    rows are each counted. Other columns are ignored, and empty input produces empty output.
    """
    input_df = derive(texts(docs, "held_out"), held_out="nvl(held_out, false)")
    scored_df, metrics = write_and_measure(
        settle,
        apply_scorers(input_df, _make_scorer, *extra_scorers),
        tokens="nvl(sum(IF(held_out, 0, n_tokens)), 0)",
        kinds="nvl(sum(new_kinds), 0)",
    )
    log_normalizer = (
        f"log10({metrics['tokens'] + _PSEUDO_COUNT * (metrics['kinds'] + 1)}D)"
    )
    result = derive(
        scored_df,
        train_tokens=f"{metrics['tokens']}L",
        log10_probability=f"log_counts - n_tokens * {log_normalizer}",
    )
    return result.drop("log_counts", "new_kinds")
