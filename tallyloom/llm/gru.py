"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a text.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014.
Inputs are symbol arrays of shape ``(steps, lanes)``. In the weights and states, the three gates
(update, reset, candidate) and the two directions are leading axes, so operations vectorize over them.

A long stream is split into lanes, contiguous segments that run in parallel as a batch. Each lane is
then recomputed from the final state of the previous lane until the states converge. The result
matches a sequential byte-by-byte pass, even with long-range dependencies.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding resets the hidden state, so state does not leak between texts in the same lane.
PADDING = 256
_SYMBOLS = 257
_STATE_RESET_GATES = np.array([-1e4, -1e4, 0])[:, None, None]

_LANE_STEPS = 2048
_STEPS_PER_BLOCK = 32
# Number of state and probability values held in memory for one chunk, per direction.
_SLAB_VALUES = 1 << 23
# Two states are considered equal if they differ by no more than float32 rounding error.
_STATE_TOLERANCE = 2e-6


class Network(NamedTuple):
    inputs: np.ndarray  # (gate, direction and symbol, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, label, hidden)
    bias: np.ndarray  # (label, 1)


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(hidden_size: int, labels: int, rng: np.random.Generator) -> Network:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    inputs = init_weights(0.3, 3, 2 * _SYMBOLS, hidden_size)
    # Bias the update gate towards the previous state so long-range gradients flow from the start.
    inputs[0] += 1
    scale = hidden_size**-0.5
    recurrent = init_weights(scale, 3, 2, hidden_size, hidden_size)
    outputs = init_weights(scale, 2, labels, hidden_size)
    return Network(inputs, recurrent, outputs, init_weights(0, labels, 1))


def predict_probabilities(network: Network, stream: np.ndarray) -> Iterator[np.ndarray]:
    """Yield probabilities of shape ``(label, position)`` for consecutive chunks of a symbol stream."""
    hidden_size = network.inputs.shape[-1]
    n_labels = len(network.bias)
    n_lanes = -(-_SLAB_VALUES // (_LANE_STEPS * (hidden_size + n_labels)))
    chunks = list(_split_stream(stream, n_lanes * _LANE_STEPS))
    initial_states = np.zeros((len(chunks) + 1, 2, hidden_size), network.inputs.dtype)
    # When a text spans chunks, its backward state must first be propagated from the end.
    for i in range(len(chunks) - 1, 0, -1):
        if chunks[i - 1][-1] != PADDING:
            initial_states[i - 1, 1] = _compute_hidden_states(
                network, chunks[i], initial_states[i]
            )[-1, 1, -1]
    for i, chunk in enumerate(chunks):
        states = _compute_hidden_states(network, chunk, initial_states[i])
        initial_states[i + 1, 0] = states[-1, 0, -1]
        probs = _softmax(network, states, backward_lanes=-1)
        del states
        probs = probs.transpose(1, 2, 0).reshape(n_labels, -1)
        yield probs[:, : len(chunk)]


def loss_and_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy loss and its gradient, using backpropagation through time."""
    hidden_size = network.inputs.shape[-1]
    input_ids = _bidirectional_indices(symbols, symbols[::-1])
    initial_state = np.zeros((*input_ids.shape[1:], hidden_size), network.inputs.dtype)
    steps = list(_unroll(network, input_ids, initial_state))
    states = np.stack([step.after for step in steps])
    probs = _softmax(network, states)
    is_byte = symbols != PADDING
    loss_weight = (is_byte / is_byte.sum()).astype(probs.dtype)[:, None]
    one_hot = labels[:, None] == np.arange(len(network.bias))[:, None]
    loss = -float((np.log(probs + 1e-12) * one_hot * loss_weight).sum())

    d_logits = (probs - one_hot) * loss_weight
    d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_from_outputs = d_logits_by_direction.swapaxes(-1, -2) @ network.outputs
    d_gates = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(states[0])
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(-1, -2))
    for t, step in reversed(list(enumerate(steps))):
        d_state += d_state_from_outputs[t]
        d_tanh = d_state * (1 - step.update)
        d_candidate = d_tanh * (1 - step.candidate * step.candidate)
        d_candidate_proj = d_candidate * step.reset
        d_update = d_tanh * step.update * (step.before - step.candidate)
        d_reset = d_candidate_proj * step.recalled * (1 - step.reset)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate_proj])
        d_gates[:2, t], d_gates[2, t] = d_hidden_proj[:2], d_candidate
        d_recurrent += step.before.swapaxes(-1, -2) @ d_hidden_proj
        d_state = d_state * step.update + (d_hidden_proj @ recurrent_transposed).sum(
            axis=0
        )

    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    gate_grads = [
        np.bincount(flat_indices, d_gate.ravel(), network.inputs[0].size)
        for d_gate in d_gates
    ]
    d_inputs = np.stack(gate_grads).reshape(network.inputs.shape).astype(states.dtype)
    d_inputs[:, PADDING::_SYMBOLS] = 0
    d_bias = d_logits.sum(axis=(0, 2))[:, None]
    return loss, Network(
        d_inputs, d_recurrent, (d_logits_by_direction @ states).sum(axis=0), d_bias
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per learning rate, clipping the global gradient norm to 1."""
    params = [param.copy() for param in network]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(
        zip(learning_rates, batches, strict=False), start=1
    ):
        _, grads = loss_and_gradient(Network(*params), *batch)
        clip_divisor = max(
            1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grads, strict=True
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Network(*params)


def _split_stream(stream: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield chunks of at most ``size`` symbols, splitting at text boundaries where possible."""
    while len(stream):
        boundaries = np.flatnonzero(stream[:size] == PADDING)
        end = boundaries[-1] + 1 if len(boundaries) and len(stream) > size else size
        yield stream[:end]
        stream = stream[end:]


def _compute_hidden_states(
    network: Network, chunk: np.ndarray, entry: np.ndarray
) -> np.ndarray:
    """Return a chunk's hidden states by step, direction and lane, given initial state ``entry``.

    The backward direction has its steps and lanes reversed, so in both directions each lane
    continues from the previous one.
    """
    n_steps = min(_LANE_STEPS, len(chunk))
    symbols = (
        np.pad(chunk, (0, -len(chunk) % n_steps), constant_values=PADDING)
        .reshape(-1, n_steps)
        .T
    )
    input_ids = _bidirectional_indices(symbols, symbols[::-1, ::-1])
    initial_states = np.zeros((*input_ids.shape[1:], entry.shape[-1]), entry.dtype)
    initial_states[:, 0] = entry
    states = _fast_forward_pass(network, input_ids, initial_states)

    while len(
        stale_lanes := 1
        + np.flatnonzero(_states_differ(states[-1, :, :-1], initial_states[:, 1:]))
    ):
        state = initial_states[:, stale_lanes] = states[-1].take(
            stale_lanes - 1, axis=1
        )
        for start in range(0, n_steps, _STEPS_PER_BLOCK):
            block = slice(start, start + _STEPS_PER_BLOCK)
            recomputed = _fast_forward_pass(
                network, input_ids[block].take(stale_lanes, axis=2), state
            )
            has_changed = _states_differ(
                recomputed[-1], states[block][-1].take(stale_lanes, axis=1)
            )
            _as_records(states)[block, :, stale_lanes] = _as_records(recomputed)
            stale_lanes = stale_lanes[has_changed]
            state = recomputed[-1].compress(has_changed, axis=1)
            if not len(stale_lanes):
                break
    return states


def _fast_forward_pass(
    network: Network, input_ids: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Compute only the hidden states of :func:`_unroll`, using fewer operations.

    A gate is ``1 / (1 + exp(-x))``. The negation is folded into the weights, and the cell divides
    by the denominator instead of multiplying by the gate.
    """
    gate_scales = np.array([-1, -1, -2], state.dtype)[:, None, None]
    inputs = gate_scales * _input_weights_with_reset(network)
    recurrent = gate_scales[..., None] * network.recurrent
    states = np.empty((len(input_ids), *state.shape), state.dtype)
    gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
    (update, reset, candidate), sigmoid_gates = gates, gates[:2]
    sigmoid_proj = hidden_proj[:2]
    candidate_proj = hidden_proj[2]
    one = np.array(1, state.dtype)
    two = np.array(2, state.dtype)
    with np.errstate(over="ignore"):
        for step_ids, next_state in zip(input_ids, states, strict=True):
            inputs.take(step_ids, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent, out=hidden_proj)
            sigmoid_gates += sigmoid_proj
            np.exp(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += one
            candidate_proj /= reset
            candidate += candidate_proj
            np.exp(candidate, out=candidate)
            candidate += one
            np.divide(two, candidate, out=candidate)
            candidate -= one
            state = np.subtract(state, candidate, out=next_state)
            state /= update
            state += candidate
    return states


def _as_records(states: np.ndarray) -> np.ndarray:
    """View each state vector as a single element, which NumPy scatters several times faster."""
    return states.view(f"V{states.shape[-1] * states.itemsize}")[..., 0]


def _states_differ(states: np.ndarray, other_states: np.ndarray) -> np.ndarray:
    return (np.abs(states - other_states) > _STATE_TOLERANCE).any(axis=(0, 2))


def _bidirectional_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape ``(steps, direction, lanes)``."""
    return np.stack([forward, backward + _SYMBOLS], axis=1).astype(np.int32, order="C")


def _input_weights_with_reset(network: Network) -> np.ndarray:
    inputs = network.inputs.copy()
    inputs[:, PADDING::_SYMBOLS] = _STATE_RESET_GATES
    return inputs


def _unroll(
    network: Network, input_ids: np.ndarray, state: np.ndarray
) -> Iterator[_StepCache]:
    inputs = _input_weights_with_reset(network)
    for step_ids in input_ids:
        gates = inputs.take(step_ids, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        _scaled_sigmoid_inplace(sigmoid_gates, 1)
        candidate += sigmoid_gates[1] * hidden_proj[2]
        # Equivalent to np.tanh, but twice as fast.
        _scaled_sigmoid_inplace(candidate, 2)
        candidate -= 1
        next_state = state - candidate
        next_state *= sigmoid_gates[0]
        next_state += candidate
        yield _StepCache(
            state,
            sigmoid_gates[0],
            sigmoid_gates[1],
            hidden_proj[2],
            candidate,
            next_state,
        )
        state = next_state


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Replace each ``x`` with ``scale / (1 + exp(-scale * x))``."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _softmax(
    network: Network, states: np.ndarray, backward_lanes: int = 1
) -> np.ndarray:
    """Return probabilities of shape ``(step, label, lane)``.

    Set ``backward_lanes`` to -1 if the backward direction's lanes are in reverse order.
    """
    logits = np.tile(network.bias, (len(states), 1, states.shape[2]))
    for start in range(0, len(states), _STEPS_PER_BLOCK):
        block = slice(start, start + _STEPS_PER_BLOCK)
        forward, backward = (network.outputs @ states[block].swapaxes(-1, -2)).swapaxes(
            0, 1
        )
        logits[block] += forward
        logits[::-1][block] += backward[..., ::backward_lanes]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
