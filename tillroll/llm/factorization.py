"""A second-order factorization machine for binary features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for factor rank, optimisation and regularisation."""

    rank: int = 8
    steps: int = 1000
    batch_size: int = 512
    learning_rate: float = 0.1
    # Penalties apply to the summed log loss, so their effect shrinks as the training set grows.
    # The L1 penalty scales with the square root of feature frequency, as for standardised features.
    weight_l1: float = 1.0
    factor_l2: float = 0.5
    # Feature dropout rate, so that features that usually co-occur are also predictive on their own.
    dropout: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, linear weights and pairwise dot products of factors.

    The interaction term is normalised by the number of active features, as is usual for these
    models. Otherwise the many feature pairs in a long text would dominate the prediction.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a binary feature matrix."""
        squared_sums = np.square(feature_matrix @ self.factors).sum(axis=1)
        interactions = (
            squared_sums - feature_matrix @ np.square(self.factors).sum(axis=1)
        ) / 2
        log_odds = (
            self.bias
            + feature_matrix @ self.weights
            + interactions / _feature_counts(feature_matrix)
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    settings: FitSettings,
) -> FactorizationMachine:
    """Fit a model by minimising the regularised log loss with Adam.

    Each row of ``packed_features`` holds one bit per feature. With no training examples, the model
    predicts a probability of 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(
        np.array([np.log(positive_rate / (1 - positive_rate))]),
        np.zeros(num_features),
        rng.normal(0, 0.01, (num_features, settings.rank)),
    )
    if not len(labels):
        return model
    bias_optimizer = _Adam(model.bias)
    weight_optimizer = _Adam(model.weights)
    factor_optimizer = _Adam(model.factors)
    for step in range(settings.steps):
        batch_indices = rng.choice(
            len(labels), min(settings.batch_size, len(labels)), replace=False
        )
        batch = np.unpackbits(
            packed_features[batch_indices], axis=1, count=num_features
        ).astype(float)
        batch[batch > 0] = rng.random(np.count_nonzero(batch)) >= settings.dropout
        errors = (model.probabilities(batch) - labels[batch_indices]) / len(
            batch_indices
        )
        l1_penalty = settings.weight_l1 / len(labels) * np.sqrt(batch.mean(axis=0))
        weight_grad = errors @ batch + l1_penalty * np.sign(model.weights)
        interaction_errors = (errors / _feature_counts(batch))[:, None]
        factor_grad = batch.T @ (interaction_errors * (batch @ model.factors))
        factor_grad += (
            settings.factor_l2 / len(labels) - batch.T @ interaction_errors
        ) * model.factors

        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        bias_optimizer.descend(errors.sum(), learning_rate)
        weight_optimizer.descend(weight_grad, learning_rate)
        factor_optimizer.descend(factor_grad, learning_rate / settings.rank)
    return model


def _feature_counts(feature_matrix: np.ndarray) -> np.ndarray:
    return np.maximum(feature_matrix.sum(axis=1), 1)


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the paper's defaults. Updates parameters in place."""

    def __init__(self, params: np.ndarray):
        self._values, self._steps = params, 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (np.square(gradient) - self._square)
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        self._values -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
