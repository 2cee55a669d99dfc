"""Forward and backward passes of a bidirectional GRU with attention pooling.

A batch of windows has shape (steps, features, windows), so that every gate is one contiguous
block. Both directions are stacked along a leading axis and computed in the same operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Weights of both directions' update, reset and candidate gates, the attention ``query`` and the output layer."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Weights:
        def init_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        gates = (
            init_normal(2, 3 * hidden_size, input_size),
            init_normal(2, 3 * hidden_size, hidden_size),
            np.zeros((2, 3 * hidden_size, 1), np.float32),
        )
        return cls(
            *gates,
            init_normal(2 * hidden_size),
            init_normal(2 * hidden_size),
            np.zeros(1, np.float32),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass that computes the windows' ``logits``. Attention is masked to the ``present`` steps."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        present: np.ndarray,
        *,
        for_training: bool = False,
    ):
        num_steps, _, batch_size = inputs.shape
        hidden_size = weights.from_state.shape[-1]
        self._weights = weights
        self._inputs = _stack_directions(inputs, inputs)
        self._steps = []
        self._states = np.empty((num_steps, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(num_steps):
            input_proj = weights.from_input @ self._inputs[step] + weights.gate_bias
            state_proj = weights.from_state @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            if for_training:
                self._steps.append((state, update, reset, recurrent_term, candidate))
            state = candidate + update * (state - candidate)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )
        attention_scores = np.where(present, weights.query @ self._states, -1e9)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,shw->hw", self._attention, self._states)
        self.logits = weights.output @ self._pooled + weights.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        attention = self._attention
        d_pooled = weights.output[:, None] * d_logits
        d_attention = np.einsum("hw,shw->sw", d_pooled, self._states)
        d_attention_scores = attention * (
            d_attention - (attention * d_attention).sum(axis=0)
        )
        d_states = (
            attention[:, None] * d_pooled
            + d_attention_scores[:, None] * weights.query[:, None]
        )
        d_states = _stack_directions(*np.split(d_states, 2, axis=1))

        d_state, d_from_state, d_input_proj = 0, 0, []
        for d_step_output, (
            prev_state,
            update,
            reset,
            recurrent_term,
            candidate,
        ) in zip(d_states[::-1], self._steps[::-1]):
            d_state = d_state + d_step_output
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_from_state = d_from_state + d_state_proj @ prev_state.mT
            d_state = d_state * update + weights.from_state.mT @ d_state_proj
        d_input_proj = np.stack(d_input_proj[::-1])
        d_inputs = weights.from_input.mT @ d_input_proj
        d_weights = Weights(
            from_input=(d_input_proj @ self._inputs.mT).sum(axis=0),
            from_state=d_from_state,
            gate_bias=d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            query=np.einsum("sw,shw->h", d_attention_scores, self._states),
            output=self._pooled @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for param, gradient, (first_moment, second_moment) in zip(
            self._weights, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-6)
            )


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Stack the forward sequence with the time-reversed backward sequence."""
    return np.stack([forward, backward[::-1]], axis=1)
