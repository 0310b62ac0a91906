"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from typing import NamedTuple

import numpy as np

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_INPUT_NOISE = 0.5
_CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int, target_std=1.0
) -> Network:
    """Train on 80% of each class and fit the temperature on the held-out 20%.

    Each feature is scaled to the standard deviation ``target_std``.
    If a class is missing, skip training and always predict the Laplace-smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    input_weights = rng.normal(0, n_features**-0.5, (n_features, hidden))
    weights = [input_weights, np.zeros(hidden), np.zeros(hidden), np.log([prior_odds])]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = 1
    network = Network(features.mean(0), (features.std(0) + 1e-4) / target_std, weights)
    inputs = (features[~is_holdout] - network.centre) / network.spread
    _train_with_adam(weights, inputs, labels[~is_holdout], rng)
    logits = network.logits(features[is_holdout])
    return network._replace(temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Targets are Laplace-smoothed so that perfect accuracy does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _train_with_adam(
    weights: list, inputs: np.ndarray, labels: np.ndarray, rng
) -> None:
    """Minimise log loss with Adam. Input noise reduces overfitting on small samples."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = inputs[rows] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, inputs.shape[1])
        )
        hidden, logits = _forward(weights, batch)
        grad_logits = (_sigmoid(logits) - labels[rows]) / _BATCH_ROWS
        grad_hidden = np.outer(grad_logits, weights[2]) * (hidden > 0)
        gradients = (
            batch.T @ grad_hidden + _WEIGHT_DECAY * weights[0],
            grad_hidden.sum(0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * weights[2],
            grad_logits.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _forward(weights: list, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
