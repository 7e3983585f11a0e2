"""Score documents with multiple models while shuffling their text only once."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import union_all
from boxreel.llm.blocks import Blocks, Columns, Inbox, document_schema

BLOCK_BYTES = 16 << 20


class ScoringPlan(NamedTuple):
    """A model's per-block lookup results (``answers``), the ``score`` function that uses them, and its output ``columns``."""

    answers: DataFrame
    score: Callable[[pa.RecordBatch, Inbox], Columns]
    columns: Mapping[str, str]


Scorer = Callable[[Blocks], ScoringPlan]


def apply_scorers(
    docs: DataFrame, *scorers: Scorer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the documents with ``text`` replaced by the output columns of every scorer."""
    blocks = Blocks(docs, block_bytes, least_bytes=block_bytes // 4)
    lookup_results, score_funcs, output_columns = zip(
        *(scorer(blocks) for scorer in scorers)
    )

    def score_block(batch: pa.RecordBatch, inbox: Inbox) -> Columns:
        results = dict(zip(batch.column_names, batch.columns))
        for score_func in score_funcs:
            results |= score_func(batch, inbox)
        return results

    schema = document_schema(
        docs,
        **{name: dtype for columns in output_columns for name, dtype in columns.items()}
    )
    return blocks.in_blocks(
        score_block, schema, union_all(lookup_results, allow_missing=True)
    )
