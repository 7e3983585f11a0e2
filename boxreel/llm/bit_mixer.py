"""Logistic mixing of bit predictions, learned online (Mahoney, 2005).

Each predictor outputs the log-odds of the next bit. A gate selects a weight set based on the predictors'
observation counts. The weighted sum gives the mixed log-odds, which an adaptive probability map then refines.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from boxreel.llm.arrays import parent_indices, concat_ranges

# Candidate per-document interpolation weights for the low-order contexts, which generalize better to unfamiliar text.
MIXING_WEIGHTS = np.float32([0, 0.15, 0.4, 0.8])

# Step size for quantizing log-odds to int8.
_LOG_ODDS_STEP = np.float32(1 / 12)
_PSEUDO_COUNT = 0.4
# Minimum observation count for each successive confidence level.
_CONFIDENCE_THRESHOLDS = (1, 3, 16, 128)
# The adaptive map has a knot at every integer log-odds value up to this magnitude.
_MAP_RANGE = 8
_KNOTS = 2 * _MAP_RANGE + 2
# For each byte value and bit position, the offset of the curve selected by the preceding bits.
_CURVE_OFFSETS = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)) * _KNOTS
_UPDATES_PER_TRAINING_BATCH = 1024
_WEIGHT_RATE = 0.03
_MAP_RATE = 0.05
_DAMPING = 4.0
_BYTES_PER_UPDATE = 64
# Log-odds are clipped here: the probability has saturated, but exp() is still far from overflowing.
_MAX_LOG_ODDS = np.float32(60)


def log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed, quantized log-odds of the next bit from the bit counts observed in its context."""
    scaled_logits = (
        np.log((one_counts + _PSEUDO_COUNT) / (zero_counts + _PSEUDO_COUNT))
        / _LOG_ODDS_STEP
    )
    return scaled_logits.round().clip(-127, 127).astype(np.int8)


def confidence_level(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_CONFIDENCE_THRESHOLDS, counts, "right").astype(np.int8)


def gate_terms(num_predictors: int) -> np.ndarray:
    """Return each confidence level's term in the gate index. The sum encodes how many predictors reach each level."""
    return np.cumsum(
        [0, *(num_predictors + 1) ** np.arange(len(_CONFIDENCE_THRESHOLDS))]
    ).astype(np.int16)


class Predictions(NamedTuple):
    """Target bytes (``symbols``) with the gate index (``gates``) and per-predictor log-odds (``odds``) of each bit."""

    symbols: np.ndarray
    odds: np.ndarray
    gates: np.ndarray

    def take(self, indices: np.ndarray) -> "Predictions":
        return Predictions(
            self.symbols[indices], self.odds[:, indices], self.gates[indices]
        )

    @property
    def bits(self) -> np.ndarray:
        return np.unpackbits(self.symbols[:, None], axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


class _Descent:
    """AdaGrad optimizer that updates ``values`` in place (Duchi, Hazan and Singer, 2011)."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self._values = values
        self._rate = learning_rate
        self._squares = np.full_like(values, _DAMPING)

    def step(self, indices: np.ndarray, sample_gradients: np.ndarray) -> None:
        gradient = np.bincount(
            indices.ravel(), sample_gradients.ravel(), len(self._values)
        )
        self._squares += gradient**2
        self._values += self._rate * gradient / np.sqrt(self._squares)


@dataclass(frozen=True)
class Mixer:
    """Gated logistic mixer.

    ``parameters`` stores the adaptive map (one curve per bit prefix of a byte), followed by each gate's weights.
    """

    parameters: np.ndarray
    predictors: int

    @classmethod
    def untrained(cls, num_predictors: int) -> "Mixer":
        weights = np.full(
            (gate_terms(num_predictors)[-1] * num_predictors + 1) * num_predictors,
            1.2 / num_predictors,
        )
        return cls(
            np.concatenate([np.zeros(256 * _KNOTS), weights]).astype(np.float32),
            num_predictors,
        )

    @property
    def _map(self) -> np.ndarray:
        return self.parameters[: 256 * _KNOTS]

    @property
    def _weights(self) -> np.ndarray:
        return self.parameters[256 * _KNOTS :].reshape(-1, self.predictors)

    def _mixed(self, predictions: Predictions) -> np.ndarray:
        weights = self._weights.take(predictions.gates, axis=0)
        return (
            np.einsum("nbk,knb->nb", weights, predictions.odds.astype(np.float32))
            * _LOG_ODDS_STEP
        )

    def _refined(
        self, predictions: Predictions, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the adaptive map and return the refined log-odds, lower knot indices and interpolation fractions."""
        position = mixed.clip(-_MAP_RANGE, _MAP_RANGE) + _MAP_RANGE
        knot = _CURVE_OFFSETS.take(predictions.symbols, axis=0) + position.astype(
            np.int64
        )
        fraction = position - np.floor(position)
        return (
            mixed
            + (1 - fraction) * self._map.take(knot)
            + fraction * self._map.take(knot + 1),
            knot,
            fraction,
        )

    def learn(self, training_batch: Predictions, counts: np.ndarray) -> None:
        """Train the weights and the adaptive map on shuffled minibatches of ``training_batch``.

        ``counts`` gives the number of times each sample occurs in the text. Frequent samples are
        repeated with their weight split across the repeats, so that no single update is too large.
        """
        repeats = np.ceil(counts / counts.mean()).astype(np.int64)
        sample_weights = counts / counts.mean() / repeats
        weight_optimizer = _Descent(self._weights.reshape(-1), _WEIGHT_RATE)
        map_optimizer = _Descent(self._map, _MAP_RATE)
        shuffled_indices = np.random.default_rng(0).permutation(parent_indices(repeats))
        for indices in np.array_split(
            shuffled_indices, min(_UPDATES_PER_TRAINING_BATCH, len(shuffled_indices))
        ):
            minibatch = training_batch.take(indices)
            mixed = self._mixed(minibatch)
            refined, knot, fraction = self._refined(minibatch, mixed)
            mixed_error, refined_error = (
                minibatch.bits - _sigmoid(np.stack([mixed, refined]))
            ) * sample_weights[indices, None]
            weight_indices = (
                minibatch.gates * np.int64(self.predictors)
                + np.arange(self.predictors)[:, None, None]
            )
            weight_optimizer.step(
                weight_indices, mixed_error * minibatch.odds * _LOG_ODDS_STEP
            )
            map_optimizer.step(
                np.stack([knot, knot + 1]),
                np.stack([1 - fraction, fraction]) * refined_error,
            )

    def costs(self, predictions: Predictions) -> np.ndarray:
        """Return each byte's log loss in nats for each of the ``MIXING_WEIGHTS``.

        The weights interpolate between the refined log-odds and the mean log-odds of the low-order contexts.
        """
        signs = 1 - 2 * predictions.bits.astype(np.float32)
        refined = signs * self._refined(predictions, self._mixed(predictions))[0]
        low_order = (
            signs
            * predictions.odds[: self.predictors // 2].mean(axis=0, dtype=np.float32)
            * _LOG_ODDS_STEP
        )
        error_logits = np.minimum(
            refined + MIXING_WEIGHTS[:, None, None] * (low_order - refined),
            _MAX_LOG_ODDS,
        )
        return np.einsum("lnb->nl", np.log1p(np.exp(error_logits)))


def adaptive_log_loss(
    byte_losses: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's log loss in nats from ``Mixer.costs``. Bytes between documents must have zero loss.

    The final mixing weight is chosen per document by follow-the-leader (Kalai and Vempala, 2005). Each
    document starts with the refined prediction alone and, after each block of bytes, switches to the weight
    with the lowest cumulative loss. There is no lookahead, so the result corresponds to a valid probability
    and is independent of other documents.
    """
    block_counts = -(-lengths // _BYTES_PER_UPDATE)
    doc_indices = parent_indices(block_counts)
    block_indices = concat_ranges(0, block_counts)
    block_starts = starts[doc_indices] + block_indices * _BYTES_PER_UPDATE
    block_losses = np.column_stack(
        [np.add.reduceat(column, block_starts) for column in byte_losses.T]
    ).astype(float)
    prior_losses = block_losses.cumsum(axis=0) - block_losses
    best_weight_indices = (
        prior_losses - prior_losses[block_indices == 0][doc_indices]
    ).argmin(axis=1)
    return np.bincount(
        doc_indices, block_losses[np.arange(len(block_losses)), best_weight_indices]
    )
