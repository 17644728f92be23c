"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per sequence of vectors.

Inputs have shape ``(step, sequence, feature)``. Internal arrays use ``(direction, feature, sequence)``, so both
directions are computed in one matrix multiplication and each gate is a contiguous block.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.learning import sigmoid


class _Step(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    inputs: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class AttentiveGru:
    """A bidirectional GRU classifier with attention pooling. All logits are 0 before training."""

    def __init__(self, features: int, hidden: int, random: np.random.Generator):
        self.hidden = hidden
        initial_params = {
            "input": random.normal(0, features**-0.5, (2, 3 * hidden, features)),
            "recurrent": random.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
            "bias": np.zeros((2, 3 * hidden, 1)),
            "attention": np.zeros(2 * hidden),
            "output": np.zeros(2 * hidden),
            "offset": np.zeros(1),
        }
        self.parameters = {
            name: values.astype(np.float32) for name, values in initial_params.items()
        }

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._pool(self._states(inputs))[0]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to each parameter and the inputs."""
        cache: list[_Step] = []
        states = self._states(inputs, cache)
        logits, attention, step_logits = self._pool(states)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
        grads = {
            "offset": d_logits.sum(keepdims=True),
            "output": np.einsum("ts,tfs->f", d_step_logits, states),
            "attention": np.einsum("ts,tfs->f", d_scores, states),
        }
        d_states = (
            self.parameters["output"][:, None] * d_step_logits[:, None]
            + self.parameters["attention"][:, None] * d_scores[:, None]
        )
        recurrent_grads, d_inputs = self._unroll(cache, d_states)
        return grads | recurrent_grads, d_inputs

    def _states(
        self, inputs: np.ndarray, cache: list[_Step] | None = None
    ) -> np.ndarray:
        """Return hidden states of shape ``(step, feature, sequence)``, with forward features before backward ones."""
        num_steps, batch_size, _ = inputs.shape
        size = self.hidden
        states = np.empty((num_steps, 2 * size, batch_size), inputs.dtype)
        state = np.zeros((2, size, batch_size), inputs.dtype)
        for step in range(num_steps):
            step_inputs = inputs[[step, -1 - step]]
            input_proj = self.parameters["input"] @ step_inputs.mT
            input_proj += self.parameters["bias"]
            hidden_proj = self.parameters["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            candidate = np.tanh(
                input_proj[:, 2 * size :] + reset * hidden_proj[:, 2 * size :]
            )
            if cache is not None:
                cache.append(
                    _Step(
                        step_inputs, state, gates, hidden_proj[:, 2 * size :], candidate
                    )
                )
            state = state + update * (candidate - state)
            states[step, :size], states[-1 - step, size:] = state
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling. Return the pooled logits, the attention weights and the per-step logits."""
        scores = self.parameters["attention"] @ states
        step_logits = self.parameters["output"] @ states
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * step_logits).sum(axis=0) + self.parameters["offset"],
            attention,
            step_logits,
        )

    def _unroll(
        self, cache: list[_Step], d_states: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate through time and return the parameter and input gradients."""
        size = self.hidden
        grads = {
            name: np.zeros_like(self.parameters[name])
            for name in ("input", "recurrent", "bias")
        }
        d_inputs = np.zeros((len(cache), *cache[0].inputs.shape[1:]), d_states.dtype)
        d_hidden = np.zeros_like(cache[0].previous)
        for step, (step_inputs, prev_state, gates, hidden_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_hidden[0] += d_states[step, :size]
            d_hidden[1] += d_states[-1 - step, size:]
            update, reset = gates[:, :size], gates[:, size:]
            d_candidate = d_hidden * update * (1 - candidate * candidate)
            d_gates = np.concatenate(
                [d_hidden * (candidate - prev_state), d_candidate * hidden_proj], axis=1
            )
            d_gates *= gates * (1 - gates)
            d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
            grads["input"] += d_input_proj @ step_inputs
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            d_forward, d_backward = d_input_proj.mT @ self.parameters["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_hidden = (
                d_hidden * (1 - update)
                + self.parameters["recurrent"].mT @ d_hidden_proj
            )
        return grads, d_inputs
