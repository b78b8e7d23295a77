"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001


@dataclass(frozen=True, eq=False)
class MLPClassifier:
    """Binary classifier with input standardization, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = (
            inputs - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_mlp(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 64,
    steps: int = 4000,
    seed: int = 0,
) -> MLPClassifier:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    If the training split does not contain both classes, return a constant model that predicts the
    positive rate with add-one (Laplace) smoothing.
    """
    n_features = inputs.shape[1]
    is_holdout = np.arange(len(labels)) % 5 == 4
    if len(np.unique(labels[~is_holdout])) < 2:
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        empty_hidden_layer = np.zeros((n_features, 0)), np.zeros(0), np.zeros(0)
        return MLPClassifier(
            np.zeros(n_features), np.ones(n_features), *empty_hidden_layer, log_odds
        )
    model = _train(
        inputs[~is_holdout],
        labels[~is_holdout],
        hidden_size,
        steps,
        np.random.default_rng(seed),
    )
    temperature = fit_temperature(model.logits(inputs[is_holdout]), labels[is_holdout])
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss, by bisection on the sign of the gradient.

    Labels are smoothed as in Platt scaling, so that perfect separation does not drive it to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    low, high = 0.05, 20.0
    for _ in range(40):
        mid = np.sqrt(low * high)
        is_overconfident = logits @ (_sigmoid(logits / mid) - targets) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(mid)


def _train(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimize log loss with Adam on random mini-batches, using linear learning rate decay."""
    mean = inputs.mean(axis=0, dtype=np.float64)
    std = inputs.std(axis=0, dtype=np.float64)
    scale = np.where(std > 1e-6, std, 1.0)
    n_features = inputs.shape[1]
    params = [
        rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, 0.3 / np.sqrt(hidden_size), hidden_size),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = (inputs[batch_indices] - mean) / scale
        activations = np.maximum(batch @ params[0] + params[1], 0)
        logit_grad = (
            _sigmoid(activations @ params[2] + params[3]) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, params[2]) * (activations > 0)
        grads = (
            batch.T @ hidden_grad + _WEIGHT_DECAY * params[0],
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad + _WEIGHT_DECAY * params[2],
            logit_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MLPClassifier(mean, scale, *params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
