"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` indexed by (feature, tag) and ``transitions`` indexed by (tag, next tag).

    Each sequence starts from an implicit ``OUTSIDE`` tag.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_features: int) -> Crf:
        """Return a zero-initialized model, which tags every token as ``OUTSIDE``."""
        return cls(
            np.zeros((num_features, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS)), np.float32),
        )

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag for each token, given one array of feature ids per template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(
        self, features: Iterable[np.ndarray], sequence_starts: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags for concatenated sequences that begin at the indices ``sequence_starts``."""
        emissions = self.emissions(features).T
        # Make scores relative to the all-OUTSIDE path, so that they stay small for sequences of any length.
        emissions = emissions - emissions[OUTSIDE]
        transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        scores = transitions[:, :, None] + np.ascontiguousarray(emissions)
        scores[:, :, sequence_starts] = scores[OUTSIDE][:, sequence_starts]
        return viterbi(scores)

    def gradient(self, features: np.ndarray, tags: np.ndarray) -> Crf:
        """Compute the gradient of the negative log-likelihood with the forward-backward algorithm.

        ``features`` is indexed by (template, position, sequence). ``tags`` is indexed by (position, sequence),
        with one extra leading position for the tag that precedes the sequence.
        """
        emissions = self.emissions(features).astype(np.float64)
        exp_emissions = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        one_hot_tags = np.eye(len(TAGS))[tags]
        forward = one_hot_tags.copy()
        backward = np.ones_like(one_hot_tags)
        for position in range(len(exp_emissions)):
            forward[position + 1] = _normalize(
                forward[position] @ exp_transitions * exp_emissions[position]
            )
            backward[-position - 2] = _normalize(
                (backward[-position - 1] * exp_emissions[-position - 1])
                @ exp_transitions.T
            )
        pair_marginals = (
            forward[:-1, :, :, None]
            * exp_transitions
            * (exp_emissions * backward[1:])[:, :, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
        residuals = (
            pair_marginals
            - one_hot_tags[:-1, :, :, None] * one_hot_tags[1:, :, None, :]
        )
        residuals_by_tag = np.tile(
            residuals.sum(axis=2).reshape(-1, len(TAGS)).T, len(features)
        )
        weight_grad = np.column_stack(
            [
                np.bincount(features.ravel(), tag_residuals, len(self.weights))
                for tag_residuals in residuals_by_tag
            ]
        )
        return Crf(weight_grad, residuals.sum(axis=(0, 1)))

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float = 0.5,
    ) -> None:
        """Train the model in place with AdaGrad, maximizing the likelihood of the batches."""
        squared_grads = Crf.untrained(len(self.weights))
        for features, tags in batches:
            for name, grad in vars(self.gradient(features, tags)).items():
                getattr(squared_grads, name)[:] += grad * grad
                getattr(self, name)[:] -= (
                    learning_rate * grad / np.sqrt(getattr(squared_grads, name) + 1)
                )


def viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence, where ``scores[a, b, i]`` scores tag ``b`` at token ``i`` after tag ``a``.

    The Viterbi recursion is a max-plus product of these matrices, so it is associative. Adjacent matrices
    are multiplied pairwise until one remains, and the best tags are recovered by backtracking through the levels.
    The total work is still linear, but takes only a logarithmic number of array operations.
    """
    levels = []
    while scores.shape[-1] > 1:
        even_length = scores.shape[-1] // 2 * 2
        left = scores[..., 0:even_length:2].copy()
        right = scores[..., 1:even_length:2].copy()
        levels.append((left, right))
        best_scores = left[:, OUTSIDE, None] + right[OUTSIDE]
        for mid_tag in (BEGIN, INSIDE):
            np.maximum(
                best_scores, left[:, mid_tag, None] + right[mid_tag], out=best_scores
            )
        scores = np.concatenate([best_scores, scores[..., even_length:]], axis=-1)
    end_tags = scores[OUTSIDE].argmax(axis=0)
    for left, right in reversed(levels):
        pair_indices = np.arange(left.shape[-1])
        prev_tags = np.append(OUTSIDE, end_tags)[pair_indices]
        next_tags = end_tags[pair_indices]
        mid_tag = (
            left[prev_tags, :, pair_indices] + right[:, next_tags, pair_indices].T
        ).argmax(axis=1)
        end_tags = np.append(
            np.column_stack([mid_tag, next_tags]), end_tags[len(pair_indices) :]
        )
    return end_tags


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
