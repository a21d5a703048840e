"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", ICDM 2010).

Each feature has a linear weight and a latent factor vector, and two features interact through the dot product of
their vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so
scoring a row is linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from mastwatch.llm.arrays import RaggedArray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam on the log loss. ``penalty`` is the L2 regularisation strength."""

    rank: int = 8
    steps: int = 500
    batch_rows: int = 64
    learning_rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with one ``parameters`` column per feature: the linear weight in row 0, followed by the latent factors."""

    bias: float
    parameters: np.ndarray

    def logits(self, features: RaggedArray, values: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for rows of feature indices and their values. Rows must be non-empty."""
        return self._forward(features, values)[0]

    def gradient(
        self, features: RaggedArray, values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean log loss with respect to ``parameters``."""
        logits, terms, sums = self._forward(features, values)
        scale = (
            np.repeat((sigmoid(logits) - labels) / len(labels), features.sizes) * values
        )
        partials = np.repeat(sums, features.sizes, axis=1) - terms
        partials[0] = 1
        return np.stack(
            [
                np.bincount(features.values, partial * scale, self.parameters.shape[1])
                for partial in partials
            ]
        )

    def _forward(
        self, features: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(features.values, axis=1) * values
        sums = np.add.reduceat(terms, features.offsets[:-1], axis=1)
        sum_of_squares = features.with_values(np.square(terms[1:]).sum(axis=0)).reduce()
        return (
            self.bias
            + sums[0]
            + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            terms,
            sums,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_machine(
    features: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    config: TrainingConfig,
) -> FactorisationMachine:
    """Fit a model to 0/1 ``labels``. The bias is the smoothed log odds, and unseen features have no effect."""
    rng = np.random.default_rng(config.seed)
    is_seen = np.bincount(features.values, minlength=feature_count) > 0
    parameters = rng.normal(0, 0.01, (config.rank + 1, feature_count)) * is_seen
    model = FactorisationMachine(
        math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), parameters
    )
    if not len(labels):
        return model

    row_values = features.with_values(values)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(labels), size=config.batch_rows)
        gradient = model.gradient(
            features.take(batch), row_values.take(batch).values, labels[batch]
        )
        gradient += config.penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (np.square(gradient) - second_moment)
        # Decay the learning rate linearly to zero so that noise from the last batches does not persist in the model.
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        parameters -= (
            lr
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-4)
        )
    return model
