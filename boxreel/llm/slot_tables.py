"""Direct-mapped hash tables. Lookups are vectorised over whole arrays, which is much faster than probing."""

from collections.abc import Iterable

import numpy as np

from boxreel.llm.arrays import distinct, mix64

_CACHE_SIZE = 1 << 18


def _hash_to_slots(values: np.ndarray, table: np.ndarray, level: int = 0) -> np.ndarray:
    """Map 64-bit values to slots with a multiplicative hash. The table size must be a power of two."""
    hashes = values.view(np.uint64) * (mix64(np.array([level + 1], np.uint64)) | 1)
    hashes >>= 65 - len(table).bit_length()
    return hashes.view(np.int64)


def deduplicate_chunks(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the distinct values across chunks with many duplicates. Values must be non-negative.

    Recently seen values are cached to avoid sorting them again.
    """
    cache, misses = np.full(_CACHE_SIZE, -1), []
    for values in chunks:
        misses.append(
            distinct(values[cache.take(_hash_to_slots(values, cache)) != values])
        )
        cache[_hash_to_slots(misses[-1], cache)] = misses[-1]
    return distinct(np.concatenate(misses))


class HashIndex:
    """Maps values to their indices in an array of distinct ``keys``. Colliding keys overflow to the next table."""

    def __init__(self, keys: np.ndarray):
        self._tables, pending = [], np.arange(len(keys))
        while len(pending):
            table = np.full(2 << len(pending).bit_length(), -1, np.int32)
            slots = _hash_to_slots(keys[pending], table, len(self._tables))
            table[slots] = pending
            table[slots[table[slots] != pending]] = -1
            self._tables.append(table)
            pending = pending[table[slots] < 0]

    def of(self, values: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the index of each value. All values must be present in the keys."""
        indices = self._tables[level].take(
            _hash_to_slots(values, self._tables[level], level)
        )
        if len(collisions := np.flatnonzero(indices < 0)):
            indices[collisions] = self.of(values[collisions], level + 1)
        return indices
