"""What all corpus operators agree on: words, ids and how a document's other columns travel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import project

# SQL for a document's text. Null reads as empty, and bytes that are not UTF-8 as replacement characters.
TEXT_EXPR = "make_valid_utf8(nvl(text, ''))"
# SQL for the pattern of a word: anything between ASCII spaces, tabs and line breaks.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
# A document without an id comes after all others.
MAX_ID = 2**63 - 1
ORDERING_ID_EXPR = f"nvl(bigint(doc_id), {MAX_ID}L)"


def bind_once(name: str, value: str, formula: str) -> str:
    """SQL for ``formula`` with ``value`` computed once. A named column could be inlined into a lambda instead."""
    return f"transform(array({value}), {name} -> {formula})[0]"


def texts(docs: DataFrame, *others: str) -> DataFrame:
    """Only ``others``, ``doc_id`` and a text that is never null."""
    return project(docs, *others, doc_id="bigint(doc_id)", text=TEXT_EXPR)


def hint_document_join(facts: DataFrame) -> DataFrame:
    """Mark narrow rows that grow with the corpus for a join to its texts: never broadcast, and no sort of the texts."""
    return facts.hint("shuffle_hash")


def wrap_rows(docs: DataFrame, /, **formulas: str) -> DataFrame:
    """Each row as one column ``row`` beside the formulas, so that no working name can clash with the caller's."""
    return project(docs, row="struct(*)", **formulas)


def unwrap_rows(rows: DataFrame, /, **results: str | Column) -> DataFrame:
    """The columns that ``wrapped`` put away, with ``results`` added or in the place of their namesakes."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, F.expr(result) if isinstance(result, str) else result)
    return rows.select(row.alias("row")).select("row.*")
