"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3

EPOCHS = 6
BATCH_SIZE = 256
LEARNING_RATE = 0.3
L2_PENALTY = 0.3


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights[feature, tag]`` and ``transitions[tag, next tag]``. The initial state is ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag, given one row of feature ids per template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def viterbi(self, emissions: np.ndarray, sequence_starts: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for concatenated sequences that begin at ``sequence_starts``.

        Each step is a matrix of tag-to-tag scores. Adjacent steps are combined in a tree reduction and
        the path is backtracked down the tree, so even very long sequences need few array operations.
        """
        steps = self.transitions[:, :, None] + np.ascontiguousarray(emissions.T)
        steps[:, :, sequence_starts] = steps[OUTSIDE][:, sequence_starts]
        levels = [steps]
        while (count := steps.shape[2]) > 1:
            left, right = steps[:, :, 0 : count - 1 : 2], steps[:, :, 1::2]
            combined = np.maximum.reduce(
                [left[:, mid_tag, None] + right[mid_tag] for mid_tag in range(NUM_TAGS)]
            )
            levels.append(
                steps := np.concatenate(
                    [combined, steps[:, :, count - count % 2 :]], axis=2
                )
            )

        # At each level, ``tags`` holds the initial tag followed by the tag after each step.
        tags = np.array([OUTSIDE, *levels.pop()[OUTSIDE].argmax(axis=0)])
        for steps in reversed(levels):
            pairs = np.arange(steps.shape[2] // 2)
            mid_scores = (
                steps[tags[pairs], :, 2 * pairs]
                + steps[:, tags[pairs + 1], 2 * pairs + 1].T
            )
            parent_tags = tags
            tags = np.full(steps.shape[2] + 1, tags[-1])
            tags[0::2], tags[2 * pairs + 1] = parent_tags[
                : len(pairs) + 1
            ], mid_scores.argmax(axis=1)
        return tags[1:]

    def marginals(self, emissions: np.ndarray) -> np.ndarray:
        """Compute (previous tag, current tag) marginals for ``emissions[sequence, token]`` using forward-backward."""
        potentials = np.exp(
            self.transitions
            + (emissions - emissions.max(axis=2, keepdims=True))[:, :, None, :]
        )
        forward = np.zeros(emissions.shape)
        backward = np.ones(emissions.shape)
        forward[:, 0, OUTSIDE] = 1
        for token in range(1, emissions.shape[1]):
            forward[:, token] = _normalize(
                np.einsum(
                    "sa,sab->sb", forward[:, token - 1], potentials[:, token - 1]
                ),
                1,
            )
            backward[:, -token - 1] = _normalize(
                np.einsum("sab,sb->sa", potentials[:, -token], backward[:, -token]), 1
            )
        return _normalize(
            forward[:, :, :, None] * potentials * backward[:, :, None, :], (2, 3)
        )


def fit_crf(
    features: np.ndarray, tags: np.ndarray, feature_count: int
) -> LinearChainCRF:
    """Fit a CRF to ``tags[sequence, token]`` given ``features[template, ...]``.

    Maximizes the L2-regularized log-likelihood using mini-batch AdaGrad.
    """
    unique_features, features = np.unique(features, return_inverse=True)
    parameters, grad_sq_sum = np.zeros((2, len(unique_features) + NUM_TAGS, NUM_TAGS))
    model = LinearChainCRF(parameters[:-NUM_TAGS], parameters[-NUM_TAGS:])
    previous_tags = np.pad(tags[:, :-1], [(0, 0), (1, 0)], constant_values=OUTSIDE)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(tags)), -(-len(tags) // BATCH_SIZE)
        ):
            feature_ids = features[:, batch]
            observed = (
                np.eye(NUM_TAGS)[previous_tags[batch]][..., None]
                * np.eye(NUM_TAGS)[tags[batch]][..., None, :]
            )
            errors = observed - model.marginals(model.emissions(feature_ids))
            token_errors = np.tile(
                errors.sum(axis=2).reshape(-1, NUM_TAGS).T, len(feature_ids)
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(feature_ids.ravel(), error, len(unique_features))
                    for error in token_errors
                ]
            )
            penalty = L2_PENALTY * len(batch) / len(tags) * parameters
            gradient = np.vstack([weight_grad, errors.sum(axis=(0, 1))]) - penalty
            grad_sq_sum += gradient**2
            parameters += LEARNING_RATE * gradient / (np.sqrt(grad_sq_sum) + 1)
    weights = np.zeros((feature_count, NUM_TAGS), np.float32)
    weights[unique_features] = model.weights
    return LinearChainCRF(weights, model.transitions.copy())


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
