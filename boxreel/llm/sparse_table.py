"""Constant-time range minimum queries, using precomputed minima of all power-of-two-length windows."""

import numpy as np


class SparseTable:
    """Vectorised range minimum queries over a non-empty array (Bender and Farach-Colton, 2000)."""

    def __init__(self, values: np.ndarray):
        levels = [values]
        for half_width in 1 << np.arange(len(values).bit_length() - 1):
            levels.append(
                np.minimum(
                    levels[-1],
                    np.concatenate([levels[-1][half_width:], levels[-1][-half_width:]]),
                )
            )
        self._minima = np.stack(levels)

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._minima[level, first], self._minima[level, last + 1 - (1 << level)]
        )

    def next_below(self, indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Binary search for the first position at or after each index whose value is below its bound.

        The last value in the array must be below every bound.
        """
        for level in reversed(range(len(self._minima))):
            indices = indices + (self._minima[level, indices] >= bounds) * (1 << level)
        return indices

    def previous_below(self, indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Binary search for the last position at or before each index whose value is below its bound.

        The first value in the array must be below every bound.
        """
        for level in reversed(range(len(self._minima))):
            window_start = np.maximum(indices + 1 - (1 << level), 0)
            indices = indices - (self._minima[level, window_start] >= bounds) * (
                1 << level
            )
        return indices
