"""A linear-chain conditional random field with binary labels: bad (0) and good (1).

Chains are concatenated into one array, and ``offsets`` marks where each starts. With two labels,
a forward or backward message is a scalar: the log odds of good versus bad.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """A CRF with unary scores ``features @ weights`` for good items, plus transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, feature_blocks: Iterable[np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole chain."""
        unary = np.concatenate([features @ self.weights for features in feature_blocks])
        return _sigmoid(unary + sum(self.messages(unary, offsets)))

    def messages(
        self, unary: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each item's forward and backward messages from the unary scores."""
        lengths = np.diff(offsets)
        forward = _propagate_messages(unary, offsets[:-1], lengths, 1, self.transitions)
        backward = _propagate_messages(
            unary, offsets[1:] - 1, lengths, -1, self.transitions.T
        )
        return forward, backward


def fit_chains(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float = 1.0,
    max_iter: int = 100,
) -> ChainModel:
    """Fit a CRF by maximising the conditional log-likelihood with an L2 ``penalty``."""

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            build_model(params), features, labels, offsets
        )
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    return build_model(
        _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
    )


def negative_log_likelihood(
    model: ChainModel, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the weights, then the transitions."""
    unary = features @ model.weights
    forward, backward = model.messages(unary, offsets)
    transitions = model.transitions
    alpha = forward + unary
    is_last = np.zeros(len(unary), dtype=bool)
    is_last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    edge_starts = np.flatnonzero(~is_last)

    log_partition = np.logaddexp(
        transitions[0, 0], alpha[edge_starts] + transitions[1, 0]
    ).sum()
    log_partition += np.logaddexp(0, alpha[is_last]).sum()
    observed_counts = np.bincount(
        2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
    )
    loss = log_partition - unary @ labels - observed_counts @ transitions.ravel()

    left = alpha[edge_starts]
    right = (unary + backward)[edge_starts + 1]
    pairwise = np.stack(
        [np.zeros(len(edge_starts)), right, left, left + right]
    ) + transitions.reshape(4, 1)
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    expected_counts = (pairwise / pairwise.sum(axis=0)).sum(axis=1)
    residuals = _sigmoid(alpha + backward) - labels
    return float(loss), np.concatenate(
        [residuals @ features, expected_counts - observed_counts]
    )


def _propagate_messages(
    unary: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    transitions: np.ndarray,
) -> np.ndarray:
    """Pass messages one position at a time, vectorized across all chains."""
    messages = np.zeros(len(unary))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    for position, num_active in enumerate(active_counts.tolist()):
        idx = starts[:num_active] + step * position
        logits = messages[idx] + unary[idx]
        to_good = np.logaddexp(transitions[0, 1], logits + transitions[1, 1])
        messages[idx + step] = to_good - np.logaddexp(
            transitions[0, 0], logits + transitions[1, 0]
        )
    return messages


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= 1e-4 * (1 + loss):
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
