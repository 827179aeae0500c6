"""A bidirectional GRU with attention pooling, including backpropagation.

The cells follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have the shape
(step, feature, batch). Both directions are computed together on an extra axis before the features.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize a network with ``hidden_size`` units per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_size, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of sequences, producing one logit per sequence.

    ``mask`` is true at non-padding steps; every sequence needs at least one.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        n_steps, _, batch_size = inputs.shape
        units = weights["recurrent"].shape[-1]
        self._weights = weights
        self._size = units
        self._trace = []
        self._inputs = np.stack((inputs, inputs[::-1]), axis=1)
        step_mask = np.stack((mask, mask[::-1]), axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self._states = np.empty((n_steps, 2 * units, batch_size), inputs.dtype)
        state = np.zeros((2, units, batch_size), inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self._inputs[step]
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            update = gates[:, :units] * step_mask[step]
            reset = gates[:, units:]
            candidate = np.tanh(
                input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
            )
            if training:
                self._trace.append(
                    (state, update, reset, candidate, hidden_proj[:, 2 * units :])
                )
            state = state + update * (candidate - state)
            self._states[step, :units], self._states[-1 - step, units:] = state
        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self._shares = np.exp(scores - scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)  # Attention weights
        self._votes = weights["output"] @ self._states  # Per-step logits
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the weights and the inputs."""
        weights = self._weights
        units = self._size
        states = self._states
        d_step_logits = self._shares * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack((d_states[:, :units], d_states[::-1, units:]), axis=1)
        d_input_proj = np.empty(
            (len(states), 2, 3 * units, states.shape[-1]), states.dtype
        )
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for step in reversed(range(len(states))):
            prev_state, update, reset, candidate, hidden_proj = self._trace[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                (d_update, d_reset, d_candidate), axis=1
            )
            d_hidden_proj = np.concatenate(
                (d_update, d_reset, d_candidate * reset), axis=1
            )
            d_recurrent += d_hidden_proj @ prev_state.mT
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        d_inputs = weights["input"].mT @ d_input_proj
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "attention": (d_keys @ states.mT).sum(axis=0),
            "query": np.einsum("tfb,tb->f", self._keys, d_scores),
            "output": np.einsum("tfb,tb->f", states, d_step_logits),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
