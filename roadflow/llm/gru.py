"""A bidirectional GRU (Cho et al., 2014) with attention pooling, implemented in NumPy.

Arrays have shape (step, direction, unit, window), so one matrix product advances both directions.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(rng: np.random.Generator, input_size: int, units: int) -> Weights:
    """Return random weights. Each direction's rows are update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, units**-0.5, 2 * units),
        "output": rng.normal(0, units**-0.5, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _flip_backward_direction(by_direction: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's steps, converting between processing and text order."""
    return np.stack([by_direction[:, 0], by_direction[::-1, 1]], axis=1)


@dataclass(frozen=True)
class ForwardPass:
    """Forward pass output: one logit per window and the activations needed for backpropagation."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run the forward pass on inputs of shape (step, feature, window)."""
    seq_len, _, n_windows = inputs.shape
    units = weights["recurrent"].shape[2]
    states = np.empty((seq_len, 2, units, n_windows), inputs.dtype)
    state, step_cache = np.zeros_like(states[0]), []
    for step in range(seq_len):
        x = np.stack([inputs[step], inputs[-1 - step]])
        x_proj = weights["input"] @ x + weights["gate_bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
        update, reset = gates[:, :units], gates[:, units:]
        candidate = np.tanh(x_proj[:, -units:] + reset * h_proj[:, -units:])
        if remember:
            step_cache.append((x, state, update, reset, candidate, h_proj[:, -units:]))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state

    states = states.reshape(seq_len, 2 * units, n_windows)
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardPass(
        (attention * step_logits).sum(axis=0) + weights["bias"],
        step_cache,
        states,
        attention,
        step_logits,
    )


def backward(
    weights: Weights, outputs: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients. Requires a forward pass run with ``remember=True``."""
    d_step_logits = outputs.attention * d_logits
    d_scores = d_step_logits * (outputs.votes - (outputs.logits - weights["bias"]))
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["bias"] = d_logits.sum(keepdims=True)
    gradients["output"] = np.einsum("tuw,tw->u", outputs.states, d_step_logits)
    gradients["attention"] = np.einsum("tuw,tw->u", outputs.states, d_scores)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = _flip_backward_direction(
        d_states.reshape(len(outputs.steps), 2, -1, len(d_logits))
    )

    d_state, d_inputs = 0, []
    for step, d_step_output in zip(reversed(outputs.steps), d_states[::-1]):
        x, prev_state, update, reset, candidate, h_proj_candidate = step
        d_state = d_state + d_step_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * h_proj_candidate * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_x_proj @ x.mT
        gradients["recurrent"] += d_h_proj @ prev_state.mT
        gradients["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_inputs.append(weights["input"].mT @ d_x_proj)
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
    return gradients, _flip_backward_direction(np.stack(d_inputs[::-1])).sum(axis=1)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the paper's defaults. Updates weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one gradient update with learning rate ``rate``."""
        self.steps += 1
        step_size = rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            denominator = np.sqrt(self.squares[name]) + 1e-8
            self.weights[name] -= step_size * self.means[name] / denominator
