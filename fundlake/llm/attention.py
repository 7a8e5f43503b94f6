"""Gated-attention multiple instance learning over bags of passages (Ilse, Tomczak and Welling, 2018).

Each passage's features x are encoded as h = tanh(xE + e). Its attention weight is the per-document softmax of
w . (tanh(hV) * sigmoid(hU)). The document score is a logistic function of the attention-weighted sum of h. Labels are
at the document level, so the network learns which passages are predictive.
"""

from __future__ import annotations

import numpy as np

from fundlake.llm.batches import expand_counts

Weights = dict[str, np.ndarray]

_HIDDEN, _GATES = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_DECAY = 1e-4
# Keeps standardization from amplifying features that are nearly constant in training but vary at inference.
_MIN_STDDEV = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every initial score is 0.5."""
    return {
        "encoder": rng.normal(0, n_features**-0.5, (n_features, _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        "relevance": rng.normal(0, _GATES**-0.5, _GATES),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def encode(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Return the hidden representation of each passage."""
    return np.tanh(features @ weights["encoder"] + weights["encoder_bias"])


class AttentionPooling:
    """Forward pass that computes per-passage `attention` and per-bag `scores`, given the bag sizes."""

    def __init__(self, weights: Weights, encoded: np.ndarray, bag_sizes: np.ndarray):
        self.firsts = np.cumsum(bag_sizes) - bag_sizes
        self.bags = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        self.content = np.tanh(encoded @ weights["content"])
        self.gate = _sigmoid(encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["relevance"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, self.firsts)[self.bags]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self.firsts)[self.bags]
        )
        self.pooled = np.add.reduceat(self.attention[:, None] * encoded, self.firsts)
        self.scores = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean per-bag cross-entropy loss with respect to each weight."""
    encoded = encode(weights, features)
    forward = AttentionPooling(weights, encoded, bag_sizes)
    errors = (forward.scores - labels) / len(labels)
    weighted_errors = errors[forward.bags] * forward.attention
    d_relevance = weighted_errors * (
        (encoded - forward.pooled[forward.bags]) @ weights["output"]
    )
    d_product = np.outer(d_relevance, weights["relevance"])
    d_content = d_product * forward.gate * (1 - forward.content**2)
    d_gate = d_product * forward.content * forward.gate * (1 - forward.gate)
    d_encoded = (
        np.outer(weighted_errors, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": (forward.content * forward.gate).T @ d_relevance,
        "output": forward.pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def fit(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Train with Adam on standardized features, and return weights rescaled to apply to the raw features."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    if not len(labels):
        return weights
    mean = features.mean(axis=0, dtype=float)
    scale = np.maximum(
        [column.astype(float).std() for column in features.T], _MIN_STDDEV
    )
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        sampled_bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        bag_indices, positions = expand_counts(bag_sizes[sampled_bags])
        batch = (
            features[bag_offsets[sampled_bags][bag_indices] + positions] - mean
        ) / scale
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, batch, bag_sizes[sampled_bags], labels[sampled_bags]
        ).items():
            grad = grad + _DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    weights["encoder"] /= scale[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return weights
