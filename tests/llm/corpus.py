"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from boxreel.runtime import create_small_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
COLLIDING_COLUMNS = [
    "row",
    "id",
    "key",
    "hash",
    "size",
    "digest",
    "target",
    "high",
    "lines",
    "words",
    "spans",
    "kept",
    "a.b",
]
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu", "sa", "po", "ne", "vi", "da"],
    "bb": ["sch", "ung", "ber", "keit", "ö", "ach", "zu", "en", "ge", "pf"],
    "cc": ["да", "ни", "ско", "ро", "ва", "ем", "ть", "по", "ло", "ки"],
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, length: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_documents(spark, rows: Iterable[tuple], partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    df = create_small_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS))


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component containing each node."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
