"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences."""

from dataclasses import dataclass

import numpy as np

from probewatch.llm.support.arrays import segment_offsets

_SWEEP_SPACING = 250
_ROUNDING_ERROR = 1e-14


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix for `count` distinct words: word `word[i]` has feature `feature[i]`."""

    word: np.ndarray
    feature: np.ndarray
    count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """For each word and label, sum the label's `weights` over the word's features."""
        label_scores = [
            np.bincount(self.word, row[self.feature], self.count) for row in weights
        ]
        return np.stack(label_scores, axis=1).astype(np.float64, copy=False)


def forward_backward(
    scores: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected transition counts.

    `tokens` are row indices into `scores` and form consecutive sequences of the given `lengths`.
    Sequences may be empty or very long.
    """
    is_boundary = np.zeros(len(tokens) + 1, bool)
    is_boundary[segment_offsets(lengths)] = True
    exp_trans = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(tokens, axis=0)
    forward_messages = _pass_messages(
        emissions, exp_trans, is_boundary[:-1], is_boundary[1:], step=1
    )
    backward = _pass_messages(
        emissions, exp_trans.T, is_boundary[1:], is_boundary[:-1], step=-1
    )
    backward *= emissions

    forward = np.multiply(emissions, forward_messages, out=emissions)[:-1]
    forward *= (
        ~is_boundary[1:-1] / np.einsum("ij,ij->i", forward @ exp_trans, backward[1:])
    )[:, None]
    marginals = forward_messages * backward
    marginals /= marginals @ ones
    return marginals, forward.T @ backward[1:] * exp_trans


def _pass_messages(
    emissions: np.ndarray,
    exp_trans: np.ndarray,
    is_first: np.ndarray,
    is_last: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each token's label probabilities given all preceding tokens in direction `step`.

    Sweeps start in parallel from the first token of every sequence and, with a uniform initial
    estimate, from evenly spaced interior tokens. Each sweep continues into the next one's segment
    and updates its messages until they converge. The recurrence then holds at every token, as it
    would after a single sequential pass, but takes only a few steps, each vectorised over many
    tokens.
    """
    messages = np.zeros_like(emissions)
    ones = np.ones((len(exp_trans), 1))
    is_sweep_start = is_first.copy()
    is_sweep_start[::_SWEEP_SPACING] = True
    positions = np.flatnonzero(is_sweep_start)
    messages[positions] = 1 / len(exp_trans)
    while len(positions := positions[~is_last[positions]]):
        outgoing = (
            messages.take(positions, axis=0) * emissions.take(positions, axis=0)
        ) @ exp_trans
        outgoing /= outgoing @ ones
        positions += step
        delta = np.abs(outgoing - messages.take(positions, axis=0)) @ ones
        messages[positions] = outgoing
        positions = positions[delta[:, 0] > _ROUNDING_ERROR]
    return messages


def fit_crf(
    features: Features,
    tokens: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    epochs: int,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return feature weights of the given (labels, features) `shape` and transition weights.

    Uses AdaGrad to maximise the L2-regularised conditional log-likelihood of `labels`.
    """
    num_labels, num_features = shape
    weights = np.zeros(shape)
    transitions = np.zeros((num_labels, num_labels))
    accumulators = [np.full_like(weights, 1.0), np.full_like(transitions, 1.0)]

    non_initial = np.setdiff1d(np.arange(len(tokens)), segment_offsets(lengths))
    observed = np.zeros_like(transitions)
    np.add.at(observed, (labels[non_initial - 1], labels[non_initial]), 1)

    for _ in range(epochs):
        marginals, expected = forward_backward(
            features.scores(weights), tokens, lengths, transitions
        )
        feature_grad = np.empty(shape)
        for label in range(num_labels):
            word_grad = np.bincount(
                tokens, (labels == label) - marginals[:, label], features.count
            )
            feature_grad[label] = np.bincount(
                features.feature, word_grad[features.word], num_features
            )
        grads = (
            feature_grad - l2_penalty * weights,
            observed - expected - l2_penalty * transitions,
        )
        for params, grad, accumulator in zip(
            (weights, transitions), grads, accumulators
        ):
            accumulator += grad**2
            params += learning_rate * grad / np.sqrt(accumulator)
    return weights, transitions
