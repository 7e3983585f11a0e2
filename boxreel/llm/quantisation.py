"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into multi-index Hamming tables."""

import math
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 48

_COMPONENTS = 64
_TOLERANCE = 2e-4
_TRIAL_PAIRS = 5000
_POINTS_AT_ORIGIN = 32


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are left unchanged."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation for centred points by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    prev_objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
        if singular_values.sum() <= prev_objective * (1 + _TOLERANCE):
            return rotation
        prev_objective = singular_values.sum()


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _compute_centre(points: np.ndarray, cosine: float) -> np.ndarray:
    """Return the mean of the unit vectors, shrunk towards the origin.

    If the centre were close to the unit sphere, near-duplicates around it would get unrelated codes.
    """
    mean = points.sum(axis=0) / (len(points) + _POINTS_AT_ORIGIN)
    return mean * np.clip(
        (1 - math.acos(cosine)) / max(np.linalg.norm(mean), _TOLERANCE), 0, 1
    )


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as ``tables`` substrings of ``width`` bits. A collision in any table gives a candidate pair."""

    mean: np.ndarray
    projection: np.ndarray
    width: int
    tables: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_rows: int, cosine: float, miss_rate: float, seed: int
    ) -> "BinaryCoder":
        """Train on half of a sample of unit vectors, and use the held-out half to size an index for ``n_rows`` vectors.

        Substrings have about log2(n_rows) bits, so buckets stay sparse at any scale
        (Norouzi, Punjani and Fleet, 2012). Uses the fewest tables that miss at most ``miss_rate``
        of the trial pairs with similarity exactly ``cosine``. If ``MAX_TABLES`` is not enough,
        substrings are shortened, which adds comparisons but never reduces recall.
        """
        rng = np.random.default_rng(seed)
        training = sample[::2]
        max_width = n_rows.bit_length() + 2
        mean = _compute_centre(training, cosine)
        components = np.linalg.eigh((training - mean).T @ (training - mean))[1][
            :, -_COMPONENTS:
        ]
        points = (training - mean) @ components
        n_rotations = math.ceil(max_width * MAX_TABLES / components.shape[1])
        projection = np.hstack(
            [components @ learn_rotation(points, rng) for _ in range(n_rotations)]
        )
        queries = rng.choice(sample[len(sample) > 1 :: 2], _TRIAL_PAIRS)
        neighbours = _sample_at_cosine(queries, cosine, rng)
        for width in range(max_width, 0, -1):
            coder = cls(mean, projection, width, MAX_TABLES)
            collided = np.logical_or.accumulate(
                coder.substrings(queries) == coder.substrings(neighbours), axis=1
            )
            if (meets_recall := collided.mean(axis=0) >= 1 - miss_rate).any():
                return cls(mean, projection, width, int(meets_recall.argmax()) + 1)
        return cls(mean, projection, 0, 1)

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return one integer bucket key per unit vector and table."""
        bits = (vectors - self.mean) @ self.projection[
            :, : self.width * self.tables
        ] > 0
        return bits.reshape(len(vectors), self.tables, self.width) @ (
            1 << np.arange(self.width)
        )
