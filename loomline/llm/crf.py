"""A linear-chain conditional random field with two labels, in numpy.

Sequences lie one after another in one feature matrix; ``lengths`` tells them apart.
Label 1 of an item scores ``features @ weights``, label 0 scores zero, and each pair
of neighbouring labels adds a transition score.  All sequences advance together,
one position per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    transitions: np.ndarray


def _steps(lengths: np.ndarray):
    """For every position the items that stand there, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max()) if len(lengths) else 0
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    return [starts[:k] + t for t, k in enumerate(alive)]


def _potentials(model: ChainModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    score = np.clip(features @ model.weights, -30, 30)
    return np.stack([np.exp(-score / 2), np.exp(score / 2)], axis=1), np.exp(model.transitions)


def forward_backward(model: ChainModel, features: np.ndarray, lengths: np.ndarray):
    """Marginals of both labels per item, expected transition counts and log-likelihood constant."""
    potential, move = _potentials(model, features)
    steps = _steps(lengths)
    forward, scale = np.empty_like(potential), np.ones(len(potential))
    for t, at in enumerate(steps):
        now = potential[at] if t == 0 else (forward[at - 1] @ move) * potential[at]
        scale[at] = now.sum(axis=1)
        forward[at] = now / scale[at][:, None]
    backward, pairs = np.ones_like(potential), np.zeros((2, 2))
    for t in range(len(steps) - 1, 0, -1):
        at = steps[t]
        ahead = potential[at] * backward[at] / scale[at][:, None]
        pairs += move * (forward[at - 1].T @ ahead)
        backward[at - 1] = ahead @ move.T
    return forward * backward, pairs, float(np.log(scale).sum())


def marginals(model: ChainModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every item."""
    return forward_backward(model, features, lengths)[0][:, 1] if len(features) else np.zeros(0)


def viterbi(model: ChainModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest label sequence of every chain; ties go to label 0."""
    labels = np.zeros(len(features), np.int8)
    if not len(features):
        return labels
    score = np.clip(features @ model.weights, -30, 30)
    emitted = np.stack([-score / 2, score / 2], axis=1)
    best, came = emitted.copy(), np.zeros((len(features), 2), np.int8)
    steps = _steps(lengths)
    for at in steps[1:]:
        options = best[at - 1][:, :, None] + model.transitions[None]
        came[at] = options.argmax(axis=1)
        best[at] = options.max(axis=1) + emitted[at]
    for t in range(len(steps) - 1, -1, -1):
        at = steps[t]
        ends = len(steps[t + 1]) if t + 1 < len(steps) else 0
        labels[at[ends:]] = best[at[ends:]].argmax(axis=1)
        if ends:
            after = at[:ends] + 1
            labels[at[:ends]] = came[after, labels[after]]
    return labels


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 200, rate: float = 0.1, ridge: float = 1e-3
) -> ChainModel:
    """Maximise the penalised conditional likelihood by adaptive gradient steps.

    Without items the model is all zeros, so every marginal is one half.
    """
    theta = np.zeros(features.shape[1] + 4)
    if not len(features):
        return ChainModel(theta[:-4], theta[-4:].reshape(2, 2))
    inner = np.ones(len(features), bool)
    inner[np.cumsum(lengths) - lengths] = False
    after = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[after - 1], labels[after]), 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        model = ChainModel(theta[:-4], theta[-4:].reshape(2, 2))
        both, pairs, _ = forward_backward(model, features, lengths)
        slope = np.concatenate([features.T @ (labels - both[:, 1]), (seen - pairs).ravel()]) / len(features) - ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ChainModel(theta[:-4], theta[-4:].reshape(2, 2))
