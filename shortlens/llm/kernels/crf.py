"""Linear-chain conditional random fields (Lafferty et al., 2001), vectorized over batches of sequences."""

from typing import NamedTuple

import numpy as np

from shortlens.llm.kernels.arrays import lengths_to_offsets, segment_ids, places
from shortlens.llm.kernels.descent import optimize_adam

UNLABELLED = -1


class SequenceBatch(NamedTuple):
    """A batch of token sequences to label. Tokens of the same type, such as identical words, share their features."""

    offsets: np.ndarray
    kinds: np.ndarray
    """The type ID of each token."""
    feature_kinds: np.ndarray
    features: np.ndarray
    """Feature IDs, parallel to ``feature_kinds``. Together they form sparse (token type, feature) pairs."""


class _PackedSequences:
    """Tokens in time-major order, longest sequences first, so that each time step is a contiguous slice."""

    def __init__(self, batch: SequenceBatch) -> None:
        positions = places(batch.offsets)
        length_rank = np.argsort(np.argsort(-np.diff(batch.offsets), kind="stable"))
        starts = lengths_to_offsets(np.bincount(positions))
        self.slots = starts[positions] + length_rank[segment_ids(batch.offsets)]
        self.kinds = np.empty_like(batch.kinds)
        self.kinds[self.slots] = batch.kinds
        starts = starts.tolist()
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(starts, starts[1:], starts[2:])
        ]


class Crf(NamedTuple):
    """A linear-chain CRF with emission weights per label and feature, and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute each token's marginal label probabilities with the forward-backward algorithm."""
        packed = _PackedSequences(batch)
        return self._forward_backward(packed, self._potentials(batch)[packed.kinds])[
            packed.slots
        ]

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Decode the most likely label path for each sequence. Ties go to the lower label."""
        packed = _PackedSequences(batch)
        best_scores = self._scores(batch)[packed.kinds]
        for prev, curr in packed.links:
            best_scores[curr] += (best_scores[prev, :, None] + self.transitions).max(
                axis=1
            )
        labels = best_scores.argmax(axis=1)
        for prev, curr in reversed(packed.links):
            labels[prev] = (
                best_scores[prev] + self.transitions.T[labels[curr]]
            ).argmax(axis=1)
        return labels[packed.slots]

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        label_count: int,
        feature_count: int,
        passes: int,
        l2_penalty: float = 1.0,
    ) -> "Crf":
        """Fit a CRF by L2-regularized maximum likelihood. ``UNLABELLED`` tokens may take any label."""
        active_features, feature_idx = np.unique(batch.features, return_inverse=True)
        batch = batch._replace(features=feature_idx)
        model = cls(
            np.zeros((label_count, len(active_features))),
            np.zeros((label_count, label_count)),
        )
        packed = _PackedSequences(batch)
        label_mask = np.empty((len(labels), label_count), np.float32)
        label_mask[packed.slots] = (labels[:, None] == np.arange(label_count)) | (
            labels[:, None] == UNLABELLED
        )

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            potentials = model._potentials(batch)[packed.kinds]
            expected_counts, observed_counts = np.zeros((2, label_count, label_count))
            emission_grad = model._forward_backward(packed, potentials, expected_counts)
            emission_grad -= model._forward_backward(
                packed, potentials * label_mask, observed_counts
            )
            weight_grad = [
                np.bincount(
                    batch.features,
                    np.bincount(packed.kinds, column)[batch.feature_kinds],
                    len(active_features),
                )
                for column in emission_grad.T
            ]
            return (
                weight_grad + l2_penalty * model.weights,
                expected_counts - observed_counts + l2_penalty * model.transitions,
            )

        optimize_adam(model, compute_gradients, passes, rate=0.2)
        weights = np.zeros((label_count, feature_count), np.float32)
        weights[:, active_features] = model.weights
        return cls(weights, model.transitions)

    def _scores(self, batch: SequenceBatch) -> np.ndarray:
        num_types = batch.kinds.max(initial=-1) + 1
        label_scores = [
            np.bincount(batch.feature_kinds, row[batch.features], num_types)
            for row in self.weights
        ]
        return np.stack(label_scores, axis=1, dtype=np.float64)

    def _potentials(self, batch: SequenceBatch) -> np.ndarray:
        """Exponentiate the emission scores, clipping them from below so that products do not underflow."""
        scores = self._scores(batch)
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -40),
            dtype=np.float32,
        )

    def _forward_backward(
        self,
        packed: _PackedSequences,
        potentials: np.ndarray,
        transition_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the marginals in packed order. Expected counts are added to ``transition_counts`` in place, if given."""
        transition_potentials = np.exp(self.transitions, dtype=np.float32)
        ones = np.ones_like(transition_potentials)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in packed.links:
            alpha = forward[curr]
            alpha *= forward[prev].dot(transition_potentials)
            alpha /= alpha.dot(ones)
        for prev, curr in reversed(packed.links):
            weighted_beta = potentials[curr] * backward[curr]
            weighted_beta /= weighted_beta.dot(ones)
            backward[prev] = weighted_beta.dot(transition_potentials.T)
            if transition_counts is not None:
                transition_counts += transition_potentials * (
                    forward[prev] / (forward[prev] * backward[prev]).dot(ones)
                ).T.dot(weighted_beta)
        forward *= backward
        forward /= forward.dot(ones)
        return forward
