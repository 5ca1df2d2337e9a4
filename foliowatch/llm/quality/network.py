"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from foliowatch.llm.common.learning import Weights, optimize_with_adam

CALIBRATION_SHARE = 0.2
WEIGHT_DECAY = 1e-3
BATCH_ROWS = 256
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with feature standardization, one ReLU hidden layer and temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            inputs @ self.weights["first"] + self.weights["first_bias"], 0
        )
        return (
            inputs,
            hidden,
            hidden @ self.weights["second"] + self.weights["second_bias"],
        )

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss, including weight decay."""
        inputs, hidden, logits = self.layers(features)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.weights["second"]) * (hidden > 0)
        return {
            "first": inputs.T @ hidden_grads + WEIGHT_DECAY * self.weights["first"],
            "first_bias": hidden_grads.sum(axis=0),
            "second": hidden.T @ logit_grads + WEIGHT_DECAY * self.weights["second"],
            "second_bias": logit_grads.sum(keepdims=True),
        }


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 1500,
    seed: int = 0,
) -> Network:
    """Fit the weights on 80% of the rows and the temperature on the rest. With no rows, every prediction is 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = {
        "first": rng.normal(0, 1 / np.sqrt(num_features), (num_features, hidden_size)),
        "first_bias": np.zeros(hidden_size),
        "second": np.zeros(hidden_size),
        "second_bias": np.zeros(1),
    }
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    network = Network(
        features.mean(axis=0, dtype=np.float64),
        features.std(axis=0, dtype=np.float64) + 1e-3,
        weights,
    )
    calibration_indices, train_indices = np.split(
        rng.permutation(len(labels)), [int(CALIBRATION_SHARE * len(labels))]
    )

    def compute_batch_gradients() -> Weights:
        indices = rng.choice(train_indices, BATCH_ROWS)
        return network.gradients(features[indices], labels[indices])

    optimize_with_adam(weights, compute_batch_gradients, steps, rate=0.005)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[calibration_indices])[-1],
            labels[calibration_indices],
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 for empty input.

    Labels are smoothed as if each class had one extra misclassified row. Otherwise a small, perfectly
    classified sample would push the probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.where(labels == 1, 1 - smoothing, smoothing)
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
