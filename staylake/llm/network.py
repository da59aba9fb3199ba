"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from staylake.functions.numeric import DEFAULT_SEED

_TEMPERATURES = np.geomspace(0.2, 20, 201)
_BATCH_SIZE = 256


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """An MLP with centred and scaled inputs, one hidden ReLU layer and a single output."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum sums in the same order regardless of a row's position in the batch.
        projected = np.einsum(
            "ij,jk->ik", (features - self.mean) / self.scale, self.hidden
        )
        return (np.maximum(projected + self.hidden_bias, 0) * self.output).sum(
            1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for minimising log loss with Adam. The temperature is fitted on out-of-fold logits."""

    hidden_units: int = 32
    steps: int = 1000
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    folds: int = 3
    seed: int = DEFAULT_SEED


def train_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Fit and calibrate a network, falling back to the smoothed prior if a class is missing."""
    num_positives = int(labels.sum())
    num_features = features.shape[1]
    if num_positives in (0, len(labels)):
        odds = np.array([(num_positives + 1) / (len(labels) - num_positives + 1)])
        zero_weights = np.zeros((num_features, 1)), np.zeros(1), np.zeros(1)
        return Network(np.zeros(num_features), 1.0, *zero_weights, np.log(odds))

    fold_ids = np.empty(len(labels), int)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % config.folds
    logits = np.empty(len(labels))
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        network = _fit(features[~held_out], labels[~held_out], config)
        logits[held_out] = network.logits(features[held_out])
    return replace(
        _fit(features, labels, config), temperature=fit_temperature(logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled ``logits``.

    Labels are smoothed by class count to avoid overconfidence on a perfectly classified sample.
    """
    num_positives = labels.sum()
    soft_labels = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(np.logaddexp(0, scaled) - soft_labels * scaled)

    return float(min(_TEMPERATURES, key=log_loss))


def _fit(features: np.ndarray, labels: np.ndarray, config: TrainingConfig) -> Network:
    rng = np.random.default_rng(config.seed)
    # Use one scale for all features, since scaling up low-variance ones would only amplify noise.
    mean = features.mean(0)
    scale = float(features.std(0).max()) or 1.0
    hidden_units = config.hidden_units
    num_features = features.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _gradients(
            (features[batch_idx] - mean) / scale, labels[batch_idx], weights, config
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weight -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return Network(mean, scale, *weights)


def _gradients(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: list[np.ndarray],
    config: TrainingConfig,
) -> list[np.ndarray]:
    hidden, hidden_bias, output, output_bias = weights
    activations = np.maximum(inputs @ hidden + hidden_bias, 0)
    output_errors = (sigmoid(activations @ output + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, output) * (activations > 0)
    return [
        inputs.T @ hidden_errors + config.weight_decay * hidden,
        hidden_errors.sum(0),
        activations.T @ output_errors + config.weight_decay * output,
        output_errors.sum(keepdims=True),
    ]
