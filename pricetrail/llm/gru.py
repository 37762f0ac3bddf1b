"""A bidirectional GRU for per-byte classification, and its training loop.

Inputs are token ID matrices with one column per window: byte values, right-padded with `PAD_TOKEN_ID`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD_TOKEN_ID = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepState(NamedTuple):
    """Activations for one direction at one time step."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class ByteGRU(NamedTuple):
    """GRU weights. `inputs` and `recurrent` are indexed by direction and gate, `outputs` by direction and class."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGRU":
        """Initialize random weights. Padding saturates the update gate, so it never changes the hidden state."""
        inputs = rng.normal(0, 0.1, (2, 3, PAD_TOKEN_ID + 1, hidden_size))
        inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, hidden_size)
        inputs[:, _UPDATE, PAD_TOKEN_ID] = 1e4
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
            )
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities, indexed by position, class and window."""
        return self._classify(
            tokens,
            [
                self._run(direction, tokens[order])
                for direction, order in enumerate(_DIRECTIONS)
            ],
        )

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "ByteGRU":
        """Compute the gradient of the mean per-byte cross-entropy loss using backpropagation through time."""
        passes = [
            list(self._run(direction, tokens[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits, token_mask = self._classify(tokens, passes), tokens != PAD_TOKEN_ID
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= token_mask[:, None] / token_mask.sum()
        direction_grads = (
            self._run_back(
                direction, tokens[order], passes[direction], grad_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        )
        return ByteGRU(
            *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _run(self, direction: int, tokens: np.ndarray) -> Iterator[_StepState]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((tokens.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_tokens in tokens:
            prev_state = state
            gates = inputs.take(step_tokens, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield _StepState(prev_state, gates, hidden_proj[_CANDIDATE], state)

    def _classify(
        self, tokens: np.ndarray, passes: list[Iterable[_StepState]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(tokens), 1, tokens.shape[1]))
        for outputs, order, steps in zip(self.outputs, _DIRECTIONS, passes):
            for step_scores, step in zip(scores[order], steps):
                step_scores += outputs @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _run_back(
        self,
        direction: int,
        tokens: np.ndarray,
        steps: list[_StepState],
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through one direction and return the gradients of `inputs`, `recurrent` and `outputs`."""
        recurrent_t = np.ascontiguousarray(self.recurrent[direction].transpose(0, 2, 1))
        grad_recurrent = np.zeros_like(recurrent_t)
        grad_outputs = np.zeros_like(self.outputs[direction])
        grad_gates = np.empty(
            (3, *tokens.shape, recurrent_t.shape[-1]), grad_logits.dtype
        )
        grad_next = 0
        for position, step in reversed(list(enumerate(steps))):
            reset, update, candidate = step.gates
            grad_state = grad_next + grad_logits[position].T @ self.outputs[direction]
            grad_step_gates = grad_gates[:, position]
            grad_candidate = grad_state * (1 - update)
            grad_step_gates[_CANDIDATE] = grad_candidate * (1 - candidate * candidate)
            grad_step_gates[_UPDATE] = (
                2 * grad_candidate * update * (step.before - candidate)
            )
            grad_step_gates[_RESET] = (
                2 * grad_step_gates[_CANDIDATE] * step.recalled * reset * (1 - reset)
            )
            grad_hidden_proj = grad_step_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += step.before.T @ grad_hidden_proj
            grad_outputs += grad_logits[position] @ step.state
            grad_next = grad_state * update + (grad_hidden_proj @ recurrent_t).sum(
                axis=0
            )

        embedding = self.inputs[direction, _RESET]
        flat_idx = (
            tokens[..., None].astype(np.intp) * embedding.shape[1]
            + np.arange(embedding.shape[1])
        ).ravel()
        grad_inputs = np.stack(
            [
                np.bincount(flat_idx, grad.ravel(), embedding.size).reshape(
                    embedding.shape
                )
                for grad in grad_gates
            ]
        )
        return grad_inputs.astype(embedding.dtype), grad_recurrent, grad_outputs


def train(
    model: ByteGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train `model` in place on (tokens, labels) batches using Adam with gradient clipping and learning rate decay."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
    for step, (tokens, labels) in zip(range(1, steps + 1), batches):
        grads = model.gradient(tokens, labels)
        norm = max(
            1.0, sum(float(np.square(param_grad).sum()) for param_grad in grads) ** 0.5
        )
        step_size = learning_rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(model, grads, moments):
            exp_avg += 0.1 * (grad / norm - exp_avg)
            exp_avg_sq += 0.01 * (np.square(grad / norm) - exp_avg_sq)
            weights -= (
                step_size
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
