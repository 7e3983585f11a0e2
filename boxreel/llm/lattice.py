"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from boxreel.llm.arrays import get_byte_buffer, parent_indices, find_runs


class Vocabulary:
    """A trie of byte strings. It always includes all single bytes, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, which has a base64-encoded piece and its rank on each line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 if there is none."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1


class _Step(NamedTuple):
    """The arcs ending at the same offset within their words, with one contiguous run per target in ``states``."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    run_starts: np.ndarray
    states: np.ndarray


class Lattice:
    """A segmentation lattice for a batch of words, with one arc per occurrence of a vocabulary piece.

    Each word has a state before every byte and one at its end. Operations are vectorised across words
    and run in log space, so long words do not underflow.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = get_byte_buffer(words)
        word_ids = parent_indices(np.diff(offsets))
        matches = [np.zeros((3, 0), np.int64)]
        self._ends = offsets[1:] + np.arange(len(words))
        self._states = len(data) + len(words)
        starts, ends, nodes = (
            np.arange(len(data)),
            np.arange(len(data)),
            np.zeros(len(data), np.int64),
        )
        has_next_byte = np.append(np.diff(word_ids) == 0, False)
        while len(starts):
            nodes = vocabulary.step(nodes, data[ends])
            pieces = vocabulary.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((nodes > 0) & has_next_byte[ends])
            matches.append([starts[matched], ends[matched] + 1, pieces[matched]])
            starts, ends, nodes = starts[active], ends[active] + 1, nodes[active]
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        relative_ends = ends - offsets[word_ids[starts]]
        order = np.argsort(relative_ends << 32 | ends)
        sources, targets = (
            (positions + word_ids[starts])[order] for positions in (starts, ends)
        )
        pieces, self._steps = pieces[order], []
        for start, stop in pairwise([*find_runs(relative_ends[order])[0], len(order)]):
            arcs = sources[start:stop], targets[start:stop], pieces[start:stop]
            run_starts, _ = find_runs(targets[start:stop])
            self._steps.append(_Step(*arcs, run_starts, targets[start + run_starts]))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each state's forward log-probability, marginalised over all segmentations of its word prefix."""
        log_alpha = np.zeros(self._states)
        for sources, _, pieces, run_starts, states in self._steps:
            log_alpha[states] = np.logaddexp.reduceat(
                log_alpha.take(sources) + log_probs.take(pieces), run_starts
            )
        return log_alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word, given the probability of each piece."""
        return self._forward(np.log(probabilities, dtype=float))[self._ends]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected count of each piece and the total log-likelihood.

        Each word's count is propagated backward from its final state and split among incoming arcs in
        proportion to their contribution to the state's forward probability.
        """
        log_probs = np.log(probabilities, dtype=float)
        piece_counts = np.zeros(len(probabilities))
        log_alpha = self._forward(log_probs)
        state_counts = np.zeros(self._states)
        state_counts[self._ends] = word_counts
        for sources, targets, pieces, _, _ in reversed(self._steps):
            arc_counts = state_counts[targets] * np.exp(
                log_alpha[sources] + log_probs[pieces] - log_alpha[targets]
            )
            state_counts[sources] += arc_counts
            np.add.at(piece_counts, pieces, arc_counts)
        return piece_counts, float(word_counts @ log_alpha[self._ends])
