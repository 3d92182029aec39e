"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF that scores a tag sequence as the sum of its feature and transition weights.

    Every sequence has implicit start and end tokens tagged ``OUTSIDE``.
    """

    weights: np.ndarray
    """Per-feature emission weights for ``BEGIN`` and ``INSIDE``, relative to ``OUTSIDE``."""
    transitions: np.ndarray
    """Transition weights indexed ``[from_tag, to_tag]``, relative to ``OUTSIDE`` -> ``OUTSIDE``."""

    @classmethod
    def fit(
        cls,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        feature_count: int,
        l2_penalty: float = 0.3,
        steps: int = 80,
        learning_rate: float = 0.3,
    ) -> "Crf":
        """Fit to (feature IDs per token, tags) sequences by maximum likelihood, using Adam."""
        features, tags = map(np.concatenate, zip(*sequences))
        lengths = np.array([len(seq_tags) for _, seq_tags in sequences])
        mask = np.arange(lengths.max() + 1) < lengths[:, None]
        observed_counts = np.zeros((len(TAGS), len(TAGS)))
        for _, seq_tags in sequences:
            np.add.at(
                observed_counts, (np.r_[OUTSIDE, seq_tags], np.r_[seq_tags, OUTSIDE]), 1
            )

        def unpack_params(theta: np.ndarray) -> "Crf":
            return cls(theta[:-9].reshape(-1, 2), theta[-9:].reshape(3, 3))

        def compute_gradient(model: "Crf") -> np.ndarray:
            marginals, counts = _forward_backward(
                model.scores(features.T), model.transitions, mask
            )
            residuals = [marginals[:, tag] - (tags == tag) for tag in (BEGIN, INSIDE)]
            weight_grads = [
                sum(
                    np.bincount(column, residual, feature_count)
                    for column in features.T
                )
                for residual in residuals
            ]
            counts -= observed_counts
            counts[OUTSIDE, OUTSIDE] = 0
            return np.r_[np.transpose(weight_grads).ravel(), counts.ravel()]

        theta, m, v = np.zeros((3, 2 * feature_count + 9))
        for step in range(1, steps + 1):
            grad = compute_gradient(unpack_params(theta)) + l2_penalty * theta
            m = 0.8 * m + 0.2 * grad
            v = 0.9 * v + 0.1 * grad**2
            denom = np.sqrt(v / (1 - 0.9**step)) + 1e-8
            theta = (
                theta
                - learning_rate * (1 - step / (steps + 1)) * m / (1 - 0.8**step) / denom
            )
        return unpack_params(theta)

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return per-token ``BEGIN`` and ``INSIDE`` scores from a feature ID array per template."""
        total = self.weights.take(features[0], axis=0)
        for ids in features[1:]:
            total += self.weights.take(ids, axis=0)
        return total

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for a sequence of any length.

        Most tokens are provably ``OUTSIDE`` on the best path. They split the sequence into
        independent segments, and :meth:`viterbi` only needs to run on those segments.
        """
        tags = np.full(len(scores), OUTSIDE, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, self._undecided(scores), False])
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            tags[start:end] = self.viterbi(scores[start:end])
        return tags

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """Return the highest-scoring tags by running the Viterbi algorithm over every token."""
        incoming = self.transitions.T.tolist()
        best, backpointers = [0.0, -np.inf, -np.inf], []
        for emissions in [*scores.tolist(), (-np.inf, -np.inf)]:
            candidates = [[a + b for a, b in zip(best, incoming[tag])] for tag in TAGS]
            backpointers.append([row.index(max(row)) for row in candidates])
            best = [
                max(row) + score for row, score in zip(candidates, (0.0, *emissions))
            ]
        path = [OUTSIDE]
        for prev_tags in reversed(backpointers[1:]):
            path.append(prev_tags[path[-1]])
        return path[:0:-1]

    def _undecided(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span whose upper-bound score beats tagging it all ``OUTSIDE``."""
        max_internal = self.transitions[BEGIN:, BEGIN:].max()
        max_entry = self.transitions[OUTSIDE, BEGIN:].max()
        max_exit = self.transitions[BEGIN:, OUTSIDE].max()
        prefix_sums = np.r_[
            0, np.cumsum(np.maximum(scores[:, 0], scores[:, 1]) + max_internal)
        ]
        prefix_min = np.minimum.accumulate(prefix_sums[:-1])
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - prefix_min + max_entry + max_exit - max_internal > -1e-6


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token tag marginals and expected transition counts for a batch of sequences.

    Sequences are padded with tokens constrained to ``OUTSIDE``, which changes no probabilities.
    """
    factors = np.zeros((*mask.shape, len(TAGS)))
    factors[:, :, OUTSIDE] = 1
    factors[mask, BEGIN:] = np.exp(scores)
    factors = factors.transpose(1, 2, 0).copy()
    transition_factors = np.exp(transitions)
    forward = np.zeros((len(factors) + 1, *factors.shape[1:]))
    forward[0, OUTSIDE] = 1
    for t, factor in enumerate(factors):
        unnormalized = transition_factors.T @ forward[t] * factor
        factor /= unnormalized.sum(axis=0)
        forward[t + 1] = unnormalized / unnormalized.sum(axis=0)
    marginals = np.empty_like(factors)
    expected_counts = np.zeros_like(transition_factors)
    backward = np.ones(factors.shape[1:])
    for t in reversed(range(len(factors))):
        marginals[t] = forward[t + 1] * backward
        weighted_backward = factors[t] * backward
        expected_counts += forward[t] @ weighted_backward.T * transition_factors
        backward = transition_factors @ weighted_backward
    return marginals.transpose(2, 0, 1)[mask], expected_counts
