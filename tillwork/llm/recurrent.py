"""Forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Inputs have shape (step, batch, feature). Internally, both directions are computed together in the layout (step,
direction, feature, batch), which keeps each gate contiguous.
"""

import numpy as np

from tillwork.llm.training import Model, sigmoid


def init_weights(input_size: int, hidden_size: int, rng: np.random.Generator) -> Model:
    """Initialise small random weights. Rows of the first three arrays are ordered: update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "gate_bias": (2, 3 * hidden_size, 1),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "bias": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


class GruForwardPass:
    """Forward pass over a padded batch. ``mask`` marks non-padding steps; ``logits`` holds one value per sequence."""

    def __init__(self, weights: Model, inputs: np.ndarray, mask: np.ndarray):
        seq_len, batch_size = mask.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights = weights
        self._inputs = _stack_directions(inputs, inputs)
        self._live = _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        self._gates = []
        for step, state in enumerate(self._states[:-1]):
            input_proj = (
                weights["input"] @ self._inputs[step].swapaxes(1, 2)
                + weights["gate_bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            self._states[step + 1] = state + self._live[step] * update * (
                candidate - state
            )
            self._gates.append((update, reset, candidate_proj, candidate))

        self._outputs = np.concatenate([self._states[1:, 0], self._states[:0:-1, 1]], 1)
        attn_scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(0))
        self._attention /= self._attention.sum(0)
        self._values = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._values).sum(0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Model, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        grad_values = grad_logits * self._attention
        grad_attn_scores = grad_values * (self._values - self._pooled)
        grad_outputs = weights["output"][:, None] * grad_values[:, None]
        grad_outputs += weights["attention"][:, None] * grad_attn_scores[:, None]
        grad_states = _stack_directions(*np.split(grad_outputs, 2, 1))
        grad_input_proj = []
        grad_hidden_proj = []
        grad_carry = 0
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_states[step] + grad_carry
            masked_update = self._live[step] * update
            grad_candidate = grad_state * masked_update * (1 - candidate**2)
            grad_update = (
                grad_state
                * masked_update
                * (1 - update)
                * (candidate - self._states[step])
            )
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], 1)
            )
            grad_hidden_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate * reset], 1)
            )
            grad_carry = (
                grad_state * (1 - masked_update)
                + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj[-1]
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs).sum(0),
            "recurrent": (grad_hidden_proj @ self._states[:-1].swapaxes(2, 3)).sum(0),
            "gate_bias": grad_input_proj.sum((0, 3))[..., None],
            "attention": np.einsum("ts,tfs->f", grad_attn_scores, self._outputs),
            "output": np.einsum("ts,tfs->f", grad_values, self._outputs),
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = grad_input_proj.swapaxes(2, 3) @ weights["input"]
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], 1)
