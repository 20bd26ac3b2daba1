"""A bidirectional GRU that classifies every byte in fixed-width windows.

Arrays use the axis order (time, gate, direction, window, unit), omitting axes that do not apply.
Both directions are computed in the same step, with the second reading each window in reverse.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)
_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Per-gate input embeddings, recurrent weights, and the softmax layer's weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def initialize_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights such that padding leaves the hidden state unchanged."""
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
    inputs[_UPDATE] += np.linspace(-1, 3, hidden_size)
    inputs[_UPDATE, PADDING::_VOCAB_SIZE] = 50
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 0.1, (2, num_classes, hidden_size))
    params = (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
    return Weights(*[param.astype(np.float32) for param in params])


def probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (time, class, window) for tokens of shape (time, window)."""
    return _softmax_layer(
        weights,
        (
            step.state
            for step in _iter_forward_steps(weights, _to_bidirectional(windows))
        ),
    )


def compute_loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over non-padding positions and its gradient."""
    token_ids = _to_bidirectional(windows)
    steps = list(_iter_forward_steps(weights, token_ids))
    states = np.stack([step.state for step in steps])
    probs = _softmax_layer(weights, states)

    valid_mask = windows != PADDING
    loss_weights = (valid_mask / valid_mask.sum()).astype(probs.dtype)[:, None]
    one_hot = np.arange(len(weights.bias))[:, None] == labels
    loss = -np.sum(loss_weights * one_hot * np.log(np.maximum(probs, 1e-30)))
    d_logits = (probs - one_hot) * loss_weights
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ weights.outputs

    d_gates, d_recurrent = _backpropagate_through_time(
        weights.recurrent, steps, d_states
    )
    d_gates_flat = d_gates.transpose(1, 4, 0, 2, 3).reshape(-1, token_ids.size)
    token_grads = [
        np.bincount(token_ids.ravel(), row, 2 * _VOCAB_SIZE) for row in d_gates_flat
    ]
    d_inputs = np.reshape(token_grads, (3, -1, 2 * _VOCAB_SIZE)).swapaxes(1, 2)
    d_outputs = (d_direction_logits @ states).sum(axis=0)
    return float(loss), Weights(
        d_inputs, d_recurrent, d_outputs, d_logits.sum((0, 2))[:, None]
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> Weights:
    """Train with Adam and gradient clipping, using one (windows, labels) batch per learning rate."""
    weights = Weights(*[param.copy() for param in weights])
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), start=1):
        _, grads = compute_loss_and_gradient(weights, *batch)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        clip_factor = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (clip_factor * grad - m)
            v += 0.01 * (np.square(clip_factor * grad) - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _iter_forward_steps(
    weights: Weights, token_ids: np.ndarray
) -> Iterator[_StepCache]:
    """Yield each forward step. Uses in-place operations because it runs for every corpus byte."""
    state = np.zeros(
        (*token_ids.shape[1:], weights.inputs.shape[-1]), weights.inputs.dtype
    )
    for step_tokens in token_ids:
        gates = weights.inputs.take(step_tokens, axis=1)
        hidden_proj = state @ weights.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _StepCache(state, prev_state, gates, hidden_proj[_CANDIDATE])


def _softmax_layer(weights: Weights, states: Iterable[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack(
        [weights.outputs @ state.swapaxes(1, 2) for state in states]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _backpropagate_through_time(
    recurrent: np.ndarray, steps: list[_StepCache], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of each step's gate pre-activations and of the recurrent weights.

    The update and reset gates use s = (1 + tanh x) / 2 = sigmoid(2x), with derivative 2s(1 - s).
    """
    d_gates = np.empty((len(steps), *steps[0].gates.shape), recurrent.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for step, d_output, d_step_gates in zip(steps[::-1], d_states[::-1], d_gates[::-1]):
        update, reset, candidate = step.gates
        d_state += d_output
        d_step_gates[_UPDATE] = (
            d_state * (step.previous - candidate) * 2 * update * (1 - update)
        )
        d_step_gates[_CANDIDATE] = d_state * (1 - update) * (1 - candidate * candidate)
        d_step_gates[_RESET] = (
            d_step_gates[_CANDIDATE] * step.recalled * 2 * reset * (1 - reset)
        )
        d_hidden_proj = d_step_gates.copy()
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += step.previous.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent.swapaxes(2, 3)).sum(
            axis=0
        )
    return d_gates, d_recurrent
