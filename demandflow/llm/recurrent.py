"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (time, feature, window), so that every step works on long contiguous rows.
The GRU cell follows Cho et al. (2014); the pooling follows Yang et al., "Hierarchical Attention
Networks for Document Classification" (2016).
"""

import numpy as np

Weights = dict[str, np.ndarray]

# Time step order for the forward and reverse directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights. Each direction's rows stack the update gate, reset gate and candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each window's logit. `mask` (time, window) must mark at least one word per window."""
    states = _compute_hidden_states(weights, inputs, mask, None)
    return (
        weights["output"] @ _attention_pool(weights, states, mask)[1]
        + weights["output_bias"]
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    tape = []
    states = _compute_hidden_states(weights, inputs, mask, tape)
    attn_weights, pooled = _attention_pool(weights, states, mask)
    d_logits = (
        sigmoid(weights["output"] @ pooled + weights["output_bias"]) - labels
    ) / len(labels)
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attn_weights * np.einsum("tfw,fw->tw", states - pooled, d_pooled)
    d_states = (
        attn_weights[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )

    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    grads["attention"] = np.einsum("tfw,tw->f", states, d_scores)
    grads["output"] = pooled @ d_logits
    grads["output_bias"] = d_logits.sum(keepdims=True)
    d_inputs = np.zeros_like(inputs)
    d_states_by_direction = np.split(d_states, 2, axis=1)
    d_hidden_next = [0, 0]
    for (
        direction,
        t,
        prev_hidden,
        update,
        reset,
        recurrent_candidate,
        candidate,
    ) in reversed(tape):
        d_hidden = d_states_by_direction[direction][t] + d_hidden_next[direction]
        masked_update = update * mask[t]
        d_candidate = d_hidden * masked_update * (1 - candidate**2)
        d_update = d_hidden * (candidate - prev_hidden) * masked_update * (1 - update)
        d_reset = d_candidate * recurrent_candidate * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        grads["input"][direction] += d_input_proj @ inputs[t].T
        grads["recurrent"][direction] += d_hidden_proj @ prev_hidden.T
        grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
        d_inputs[t] += weights["input"][direction].T @ d_input_proj
        d_hidden_next[direction] = (
            d_hidden * (1 - masked_update)
            + weights["recurrent"][direction].T @ d_hidden_proj
        )
    return grads, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights, decay: float) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= learning_rates[name] * (
                mean / rms + self._decay * self._weights[name]
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return both directions' hidden states at each step. Masked steps keep the previous state."""
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2, hidden_size, n_windows), inputs.dtype)
    for direction, step_order in enumerate(_DIRECTIONS):
        hidden = np.zeros((hidden_size, n_windows), inputs.dtype)
        for t in range(n_steps)[step_order]:
            input_proj = (
                weights["input"][direction] @ inputs[t]
                + weights["gate_bias"][direction]
            )
            hidden_proj = weights["recurrent"][direction] @ hidden
            gates = sigmoid(
                input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size]
            )
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            recurrent_candidate = hidden_proj[2 * hidden_size :]
            candidate = np.tanh(
                input_proj[2 * hidden_size :] + reset * recurrent_candidate
            )
            if tape is not None:
                tape.append(
                    (
                        direction,
                        t,
                        hidden,
                        update,
                        reset,
                        recurrent_candidate,
                        candidate,
                    )
                )
            hidden = states[t, direction] = hidden + update * mask[t] * (
                candidate - hidden
            )
    return states.reshape(n_steps, 2 * hidden_size, n_windows)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-step attention weights and the weighted average of the states."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attn_weights = np.exp(scores - scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    return attn_weights, np.einsum("tfw,tw->fw", states, attn_weights)
