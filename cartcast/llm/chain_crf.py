"""A binary linear-chain conditional random field (Lafferty et al., 2001).

A label sequence's score is the sum of the feature weights at its positive positions, plus a
transition weight per pair of adjacent labels that depends on the edge type. Sequences start from an
implicit negative state. Training maximises the L2-regularised likelihood; decoding uses Viterbi.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from math import fsum, inf
from typing import NamedTuple

import numpy as np

from cartcast.llm.arrays import lengths_to_bounds, segment_ids, positions, split

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class FeatureSequence(NamedTuple):
    """The feature names and incoming edge type at each position of a sequence."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF model. ``transitions`` is indexed by edge type, previous label and current label."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the most likely labels. Unknown features are ignored; ties resolve to negative."""
        neg, pos, backpointers = 0.0, -inf, []
        for features, edge in zip(*sequence):
            (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[edge]
            to_neg = (neg + neg_to_neg, pos + pos_to_neg)
            to_pos = (neg + neg_to_pos, pos + pos_to_pos)
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            neg = max(to_neg)
            pos = max(to_pos) + fsum(map(self.weights.get, features, repeat(0.0)))
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


class CrfObjective:
    """The L2-regularised negative log-likelihood of labelled sequences, given a weight vector."""

    def __init__(
        self,
        examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
        num_edge_types: int,
        penalty: float,
    ) -> None:
        feature_lists = [
            features for sequence, _ in examples for features in sequence.features
        ]
        self.names = sorted({name for features in feature_lists for name in features})
        self.size = len(self.names) + 4 * num_edge_types
        self._penalty = penalty
        feature_ids = {name: i for i, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for x in feature_lists for name in sorted(x)], np.intp
        )
        self._place_of = segment_ids(
            lengths_to_bounds([len(features) for features in feature_lists])
        )
        self._edges = np.array(
            [edge for sequence, _ in examples for edge in sequence.edges], np.intp
        )

        timesteps = positions(
            lengths_to_bounds([len(labels) for _, labels in examples])
        )
        self._steps = list(
            split(
                np.argsort(timesteps, kind="stable"),
                lengths_to_bounds(np.bincount(timesteps)),
            )
        )
        labels = np.array(
            [label for _, labels in examples for label in labels], np.intp
        )
        self._observed = np.zeros((len(labels), 2, 2))
        self._observed[
            np.arange(len(labels)), np.roll(labels, 1) * (timesteps > 0), labels
        ] = 1
        self._is_first = timesteps == 0

    def model(self, weights: np.ndarray) -> ChainCrf:
        """Build a model from a flat weight vector."""
        feature_weights, transitions = np.split(weights, [len(self.names)])
        return ChainCrf(
            dict(zip(self.names, feature_weights.tolist())),
            transitions.reshape(-1, 2, 2).tolist(),
        )

    def __call__(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient, using forward-backward vectorised across all sequences."""
        transitions = weights[len(self.names) :].reshape(-1, 2, 2)
        scores = transitions[self._edges]
        emissions = np.bincount(self._place_of, weights[self._features], len(scores))
        scores[:, :, 1] += emissions[:, None]
        log_alpha = np.tile([0, -inf], (len(scores), 1))
        log_beta = np.zeros((len(scores), 2))
        for indices in self._steps[1:]:
            path_scores = log_alpha[indices - 1, :, None] + scores[indices - 1]
            log_alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in self._steps[:0:-1]:
            path_scores = scores[indices] + log_beta[indices, None, :]
            log_beta[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        log_joint = log_alpha[:, :, None] + scores + log_beta[:, None, :]
        log_z = np.logaddexp(*log_joint[self._is_first, 0].T)
        expected = np.exp(log_joint - log_z[self._is_first.cumsum() - 1, None, None])
        residuals = expected - self._observed
        emission_grad = residuals[:, 0, 1] + residuals[:, 1, 1]
        feature_grad = np.bincount(
            self._features, emission_grad[self._place_of], len(self.names)
        )
        transition_grad = [
            np.bincount(self._edges, x, len(transitions))
            for x in residuals.reshape(-1, 4).T
        ]
        loss = log_z.sum() - (scores * self._observed).sum()
        gradient = np.concatenate(
            [feature_grad, np.stack(transition_grad, axis=1).ravel()]
        )
        return (
            loss + self._penalty * (weights @ weights) / 2,
            gradient + self._penalty * weights,
        )


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
    num_edge_types: int,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit a CRF to labelled sequences. With no examples, all weights are zero."""
    objective = CrfObjective(examples, num_edge_types, penalty)
    return objective.model(_minimize_lbfgs(objective, np.zeros(objective.size)))


def _minimize_lbfgs(objective: CrfObjective, weights: np.ndarray) -> np.ndarray:
    """Minimise a convex objective by L-BFGS with backtracking line search until convergence."""
    (loss, gradient), history = objective(weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        weights = weights + step
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
