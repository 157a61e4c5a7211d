"""A bidirectional gated recurrent unit (GRU) network that classifies every position of byte sequences.

Gates and candidate states use the softsign ``x / (1 + |x|)``, which NumPy evaluates several times faster than
``tanh``. Sequences are batched as the columns of a matrix, so each time step processes thousands of them at once.

A long sequence is batched the same way, by splitting it into consecutive segments. Each segment starts from an
estimate of the previous segment's final hidden state, and is recomputed whenever that estimate proves wrong. The
result matches a sequential pass. The influence of earlier bytes decays, so few segments need to be recomputed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Separator and padding symbol. It resets the hidden state, and its positions are never scored.
PAD = 256
# PAD's inputs to the update gate, reset gate and candidate state. They force update = 1, reset = 0 and candidate = 0.
_RESET_GATE_BIAS = np.array([[1e30], [-1e30], [0]])
# Hidden states within this tolerance differ by little more than rounding error.
_STATE_TOLERANCE = 1e-5
_SEGMENTS_PER_SLAB = 2048
_DIRECTIONS = (slice(None), slice(None, None, -1))


class BidirectionalGru(NamedTuple):
    """Network weights, indexed by direction.

    The second axis of ``inputs`` and ``recurrent`` selects the update gate, reset gate or candidate state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> BidirectionalGru:
    """Return a randomly initialized network with ``hidden_size`` units in each direction."""
    weights = (
        rng.normal(0, 0.5, (2, 3, PAD + 1, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)),
        np.zeros((num_classes, 1)),
    )
    weights[0][:, :, PAD] = _RESET_GATE_BIAS
    return BidirectionalGru(*(weight.astype(np.float32) for weight in weights))


def predict_position_probabilities(
    network: BidirectionalGru, symbols: np.ndarray, segment_length: int
) -> Iterator[np.ndarray]:
    """Yield (class, position) probabilities for a sequence of any length, one slab (batch of segments) at a time.

    Padding positions have probability 0. ``segment_length`` affects only performance. For upcoming slabs, only the
    backward hidden state at each boundary is kept in memory.
    """
    slab_size = segment_length * _SEGMENTS_PER_SLAB
    slabs = [
        symbols[start : start + slab_size]
        for start in range(0, len(symbols), slab_size)
    ]
    slabs[-1] = np.pad(
        slabs[-1], (0, -len(symbols) % segment_length), constant_values=PAD
    )
    forward_state, backward_states = 0, [0]
    for slab in slabs[:0:-1]:
        backward_states.append(
            _run_direction(
                network, slab.reshape(-1, segment_length).T, 1, backward_states[-1]
            )[1]
        )
    for slab in slabs:
        segments = slab.reshape(-1, segment_length).T
        logits, forward_state = _run_direction(network, segments, 0, forward_state)
        logits += _run_direction(network, segments, 1, backward_states.pop())[0]
        logits += network.bias
        yield _softmax(logits, segments).transpose(1, 2, 0).reshape(
            len(network.bias), -1
        )


def compute_loss_and_gradient(
    network: BidirectionalGru, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, BidirectionalGru]:
    """Return the mean cross-entropy loss and its gradient, using backpropagation through time.

    Every non-padding position is scored against the label of its sequence.
    """
    initial_state = np.zeros(
        (symbols.shape[1], network.inputs.shape[-1]), network.inputs.dtype
    )
    steps_by_direction = [
        list(_run(network, symbols[order], direction, initial_state))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    logits = network.bias
    for output_weights, order, steps in zip(
        network.outputs, _DIRECTIONS, steps_by_direction, strict=True
    ):
        logits = logits + np.stack(
            [output_weights @ step.state.T for step in steps[order]]
        )
    errors = _softmax(logits, symbols)
    non_pad_mask = symbols != PAD
    loss = -np.log(
        errors[:, labels, np.arange(len(labels))][non_pad_mask] + 1e-30
    ).mean()
    errors[:, labels, np.arange(len(labels))] -= non_pad_mask
    errors /= int(non_pad_mask.sum())
    gradient = BidirectionalGru(*map(np.zeros_like, network))
    gradient.bias[:, 0] = errors.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grad_inputs, grad_state = [], 0
        for step, error in zip(
            steps_by_direction[direction][::-1], errors[order][::-1], strict=True
        ):
            gradient.outputs[direction] += error @ step.state
            grad_state = grad_state + error.T @ network.outputs[direction]
            update_gate, reset_gate = step.gates
            grad_candidate = grad_state * update_gate * (1 - abs(step.proposal)) ** 2
            grad_gates = np.stack(
                [
                    grad_state * (step.proposal - step.before),
                    grad_candidate * step.recalled,
                ]
            )
            grad_gates *= (1 - abs(2 * step.gates - 1)) ** 2 / 2
            grad_inputs.append(np.stack([*grad_gates, grad_candidate]))
            grad_recurrent = np.stack([*grad_gates, grad_candidate * reset_gate])
            gradient.recurrent[direction] += step.before.T @ grad_recurrent
            grad_state = grad_state * (1 - update_gate) + (
                grad_recurrent @ network.recurrent[direction].mT
            ).sum(axis=0)
        flat_symbols = symbols[order][::-1].ravel().astype(np.intp)
        grad_by_unit = np.stack(grad_inputs).transpose(1, 3, 0, 2)
        for gate, unit in np.ndindex(grad_by_unit.shape[:2]):
            gradient.inputs[direction, gate, :, unit] = np.bincount(
                flat_symbols, grad_by_unit[gate, unit].ravel(), PAD + 1
            )
    gradient.inputs[:, :, PAD] = 0
    return float(loss), gradient


def train(
    network: BidirectionalGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.05,
) -> None:
    """Train the network in place on ``(symbols, labels)`` batches, using Adam with a learning rate that decays to zero."""
    first_moments, second_moments = (
        BidirectionalGru(*map(np.zeros_like, network)) for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradient = compute_loss_and_gradient(network, *next(batches))
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)


def _run_direction(
    network: BidirectionalGru,
    segments: np.ndarray,
    direction: int,
    initial_state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one direction over consecutive segments, and return its logits and final hidden state."""
    order = _DIRECTIONS[direction]
    output_weights = network.outputs[direction]
    segments = np.ascontiguousarray(segments[order, order])
    segment_length, num_segments = segments.shape
    logits = np.empty(
        (segment_length, len(output_weights), num_segments), output_weights.dtype
    )
    # Segment i starts in boundary_states[i] and ends in boundary_states[i + 1].
    boundary_states = np.zeros(
        (num_segments + 1, output_weights.shape[1]), output_weights.dtype
    )
    (warmup_step,) = deque(
        _run(
            network, segments[segment_length * 3 // 4 :], direction, boundary_states[1:]
        ),
        maxlen=1,
    )
    boundary_states[0], boundary_states[1:] = initial_state, warmup_step.state
    start_states = boundary_states[:-1].copy()
    stale = slice(None)
    while len(start_states[stale]):
        for step_logits, step in zip(
            logits,
            _run(network, segments[:, stale], direction, start_states[stale]),
            strict=True,
        ):
            step_logits[:, stale] = output_weights @ step.state.T
        boundary_states[1:][stale] = step.state
        stale = np.flatnonzero(
            np.abs(boundary_states[:-1] - start_states).max(axis=1) > _STATE_TOLERANCE
        )
        start_states[stale] = boundary_states[stale]
    return logits[order, :, order], boundary_states[-1]


def _run(
    network: BidirectionalGru, symbols: np.ndarray, direction: int, state: np.ndarray
) -> Iterator[_Step]:
    """Yield each time step of one direction, starting from ``state``. ``symbols`` must already be in that direction's order."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    for step_symbols in symbols:
        preactivations = input_weights.take(step_symbols, axis=1)
        recurrent_projection = state @ recurrent_weights
        preactivations[:2] += recurrent_projection[:2]
        gates = _softsign(preactivations[:2])
        gates += 1
        gates *= 0.5
        preactivations[2] += gates[1] * recurrent_projection[2]
        candidate = _softsign(preactivations[2])
        prev_state = state
        state = state + gates[0] * (candidate - state)
        yield _Step(prev_state, gates, recurrent_projection[2], candidate, state)


def _softmax(logits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Convert (position, class, sequence) logits to probabilities in place, masking out padding."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= ((symbols != PAD) / logits.sum(axis=1))[:, None]
    return logits


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation in place."""
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=values)
