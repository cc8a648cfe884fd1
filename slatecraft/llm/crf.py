"""Inference and training for a binary linear-chain conditional random field (CRF).

A label sequence's score is the sum of `emissions` at positions labeled 1, plus `coupling` for each
adjacent pair with equal labels. Sequences are concatenated into one array and processed in
vectorized steps. Long sequences are split into blocks that are also processed together, so they do
not need one step per position.
"""

from collections.abc import Callable

import numpy as np

from slatecraft.llm.batches import lengths_to_offsets

_BLOCK = 512


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_transfer_matrices(
    emissions: np.ndarray, boundaries: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the 2x2 log-space transfer matrix across the block leading up to each boundary."""
    weights = np.tile([[0, -np.inf], [-np.inf, 0]], (len(boundaries), 1, 1))
    for lag in reversed(range(_BLOCK if len(boundaries) else 0)):
        weights = np.logaddexp(weights + coupling, weights[..., ::-1])
        weights[..., 1] += emissions[boundaries - lag, None]
    return weights


def _forward(emissions: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Compute the forward log odds at each block start, then at all remaining positions."""
    offsets = np.arange(len(emissions)) - np.repeat(
        lengths_to_offsets(lengths), lengths
    )
    indices = np.flatnonzero(offsets % _BLOCK == 0)
    log_odds = emissions.copy()
    boundaries = indices[offsets[indices] > 0]
    remaining = np.diff(indices, append=len(emissions))
    for boundary, (from_0, from_1) in zip(
        boundaries, _compute_transfer_matrices(emissions, boundaries, coupling)
    ):
        to_0, to_1 = np.logaddexp(from_0, from_1 + log_odds[boundary - _BLOCK])
        log_odds[boundary] = to_1 - to_0
    while (active := remaining > 1).any():
        previous = log_odds[indices[active]]
        indices = indices[active] + 1
        remaining = remaining[active] - 1
        log_odds[indices] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> list[np.ndarray]:
    """Return the forward and backward log odds at each position. Both include its emission."""
    return [
        _forward(emissions[::step], lengths[::step], coupling)[::step]
        for step in (1, -1)
    ]


def marginals(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the probability of label 1 at each position with the forward-backward algorithm."""
    forward, backward = _forward_backward(emissions, lengths, coupling)
    return _sigmoid(forward + backward - emissions)


def loss_and_gradient(
    parameters: np.ndarray,
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient.

    `parameters` holds the feature weights followed by the coupling.
    """
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, lengths, coupling)
    ends = np.cumsum(lengths) - 1
    pair_starts = np.delete(np.arange(len(labels)), ends)
    left = forward[pair_starts]
    right = backward[pair_starts + 1]
    n_equal = np.sum(labels[pair_starts] == labels[pair_starts + 1])
    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(forward[ends], 0).sum()
    )
    p_equal = _sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    errors = _sigmoid(forward + backward - emissions) - labels
    gradient = np.append(errors @ features, p_equal.sum() - n_equal)
    return log_partition - emissions @ labels - coupling * n_equal, gradient


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a low-dimensional, strictly convex function with BFGS, starting from zero."""
    point, inv_hessian = np.zeros(size), np.eye(size)
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-8:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        update = np.eye(size) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
    return point
