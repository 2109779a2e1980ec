"""A bidirectional gated recurrent unit (GRU) network with attention pooling, applied to batches of windows.

Each direction encodes a window's word embeddings (Cho et al., EMNLP 2014). Additive attention weights the
concatenated hidden states (Yang et al., NAACL 2016), and a linear layer maps their weighted mean to a logit.

Inputs have shape (steps, windows, features). Internally, the batch of windows is the last axis so that each gate is
a contiguous block, and the two directions are stacked and computed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.kernels.calibration import logistic

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The logits from a forward pass and the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    joined: np.ndarray
    views: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. GRU rows are ordered as update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "view": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    for_training: bool = True,
) -> ForwardCache:
    """Compute a logit per window. Attention ignores steps where ``attention_mask`` is false, unless all are masked."""
    n_steps, batch_size, _ = inputs.shape
    hidden_size = len(weights["query"])
    states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].transpose(0, 2, 1)
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = logistic(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if for_training:
            gates.append((update, reset, candidate_proj, candidate))
    concat_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_keys = np.tanh(weights["view"] @ concat_states)
    attention_scores = np.where(attention_mask, weights["query"] @ attention_keys, -1e9)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ concat_states
    logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return ForwardCache(
        logits,
        inputs,
        states,
        gates,
        concat_states,
        attention_keys,
        attention,
        step_logits,
    )


def backward(
    weights: Weights, cache: ForwardCache, logit_grads: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``logit_grads`` and return the gradients with respect to the weights and the inputs."""
    step_logit_grads = cache.attention * logit_grads
    score_grads = step_logit_grads * (
        cache.votes - (cache.logits - weights["output_bias"])
    )
    key_grads = score_grads[:, None] * weights["query"][:, None] * (1 - cache.views**2)
    concat_grads = (
        step_logit_grads[:, None] * weights["output"][:, None]
        + weights["view"].T @ key_grads
    )
    forward_grads, reverse_grads = np.split(concat_grads, 2, axis=1)
    state_grads = np.stack([forward_grads, reverse_grads[::-1]], axis=1)

    input_proj_history = []
    hidden_proj_history = []
    recurrent_grad = 0
    for step, (update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(cache.gates))
    ):
        state_grad = state_grads[step] + recurrent_grad
        candidate_grad = state_grad * (1 - update) * (1 - candidate**2)
        update_grad = (
            state_grad * (cache.states[step] - candidate) * update * (1 - update)
        )
        reset_grad = candidate_grad * candidate_proj * reset * (1 - reset)
        input_proj_history.append(
            np.concatenate([update_grad, reset_grad, candidate_grad], axis=1)
        )
        hidden_proj_history.append(
            np.concatenate([update_grad, reset_grad, candidate_grad * reset], axis=1)
        )
        recurrent_grad = (
            state_grad * update + weights["recurrent"].mT @ hidden_proj_history[-1]
        )
    input_proj_grads = np.stack(input_proj_history[::-1])
    hidden_proj_grads = np.stack(hidden_proj_history[::-1])
    weight_grads = {
        "input": (
            input_proj_grads @ np.stack([cache.inputs, cache.inputs[::-1]], axis=1)
        ).sum(axis=0),
        "recurrent": (hidden_proj_grads @ cache.states[:-1].mT).sum(axis=0),
        "bias": input_proj_grads.sum(axis=(0, 3))[..., None],
        "view": (key_grads @ cache.joined.mT).sum(axis=0),
        "query": (cache.views * score_grads[:, None]).sum(axis=(0, 2)),
        "output": (cache.joined * step_logit_grads[:, None]).sum(axis=(0, 2)),
        "output_bias": logit_grads.sum(keepdims=True),
    }
    input_grads = input_proj_grads.mT @ weights["input"]
    return weight_grads, input_grads[:, 0] + input_grads[::-1, 1]
