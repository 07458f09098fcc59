"""Binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

The score of a labelling is the sum of ``emissions`` at positions in state 1, plus ``transitions[a, b]`` for each
transition from state ``a`` to ``b``. Sequence ``i`` spans positions ``offsets[i]:offsets[i + 1]``. With two states,
each message is a scalar: the log-odds of state 1.
"""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _forward_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message to each position from all earlier positions in its sequence."""
    lengths = np.diff(offsets)
    starts_by_length = offsets[np.argsort(-lengths)]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))
    messages = np.zeros(len(emissions))
    for step in range(1, lengths.max(initial=0)):
        positions = starts_by_length[: n_active[step]] + step
        belief = messages[positions - 1] + emissions[positions - 1]
        state_scores = np.logaddexp(transitions[0], belief[:, None] + transitions[1])
        messages[positions] = state_scores[:, 1] - state_scores[:, 0]
    return messages


def _forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    backward = _forward_messages(
        emissions[::-1], offsets[-1] - offsets[::-1], transitions.T
    )[::-1]
    return _forward_messages(emissions, offsets, transitions), backward


def marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of state 1 at each position."""
    forward, backward = _forward_backward(emissions, offsets, transitions)
    return sigmoid(forward + emissions + backward)


def negative_log_likelihood(
    emissions: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for ``labels`` and its gradients with respect to the emissions and transitions."""
    forward, backward = _forward_backward(emissions, offsets, transitions)
    belief = forward + emissions
    is_last = np.isin(np.arange(1, len(emissions) + 1), offsets)
    steps = np.flatnonzero(~is_last)
    log_partition = (
        np.logaddexp(transitions[0, 0], belief[steps] + transitions[1, 0]).sum()
        + np.logaddexp(0, belief[is_last]).sum()
    )

    states = np.array([0, 1])
    left = belief[steps, None, None]
    right = (emissions + backward)[steps + 1, None, None]
    scores = (left * states[:, None] + transitions + right * states).reshape(-1, 4)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    expected_counts = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).sum(axis=0)
    observed_counts = np.bincount(2 * labels[steps] + labels[steps + 1], minlength=4)

    loss = log_partition - emissions @ labels - transitions.ravel() @ observed_counts
    return (
        loss,
        sigmoid(belief + backward) - labels,
        (expected_counts - observed_counts).reshape(2, 2),
    )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with backtracking line search.

    ``objective`` must be strictly convex and return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=history_size)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction = direction / np.linalg.norm(direction)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )

        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value < value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        value = new_value
        gradient = new_gradient
    return x
