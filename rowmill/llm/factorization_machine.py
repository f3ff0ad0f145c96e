"""A factorization machine (Rendle, 2010) over binary features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rowmill.llm.learning import Adam, sigmoid

NUM_FACTORS = 4
TRAINING_STEPS = 400
BATCH_SIZE = 1024
WEIGHT_LEARNING_RATE = 0.3
FACTOR_LEARNING_RATE = 0.03
# Regularisation strengths, relative to the summed loss. L1 penalties favour a few predictive
# features over the many that are merely correlated with them.
WEIGHT_PENALTY = 0.1
FACTOR_PENALTY = 5


class Presence(NamedTuple):
    """A sparse binary matrix in COO format: the row and feature index of each nonzero entry."""

    height: int
    rows: np.ndarray
    features: np.ndarray

    @classmethod
    def of_bits(cls, packed: np.ndarray) -> "Presence":
        """Build the matrix from bit-packed rows with eight features per byte."""
        return cls(len(packed), *np.unpackbits(packed, axis=1).view(bool).nonzero())

    def as_bits(self, num_features: int) -> np.ndarray:
        """Convert to bit-packed rows. Feature indices must be below ``num_features``."""
        dense = np.zeros((self.height, num_features), dtype=bool)
        dense[self.rows, self.features] = True
        return np.packbits(dense, axis=1)

    def row_sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product."""
        return np.bincount(self.rows, feature_values[self.features], self.height)

    def feature_sums(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Compute the vector-matrix product."""
        return np.bincount(self.features, row_values[self.rows], num_features).astype(
            float, copy=False
        )


@dataclass
class FactorizationMachine:
    """Models log-odds as a bias plus feature weights plus pairwise dot products of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        num_features: int,
        factors: int = NUM_FACTORS,
    ) -> "FactorizationMachine":
        """Fit the model by minimising the L1-regularised log loss.

        The examples must be packed by ``Presence.as_bits`` and include both classes.
        """
        rng = np.random.default_rng(0)
        log_odds = np.log(labels.mean() / (1 - labels.mean()))
        model = cls(
            log_odds,
            np.zeros(num_features),
            rng.normal(0, 0.05, (factors, num_features)),
        )
        bias_optimizer, weight_optimizer, factor_optimizer = map(
            Adam, (WEIGHT_LEARNING_RATE, WEIGHT_LEARNING_RATE, FACTOR_LEARNING_RATE)
        )
        for step in range(TRAINING_STEPS):
            batch_indices = rng.choice(
                len(labels), min(BATCH_SIZE, len(labels)), replace=False
            )
            feature_matrix = Presence.of_bits(examples[batch_indices])
            probabilities, factor_sums = model._forward(feature_matrix)
            errors = (probabilities - labels[batch_indices]) / len(batch_indices)
            weight_grads = feature_matrix.feature_sums(errors, num_features)
            factor_grads = [
                feature_matrix.feature_sums(errors * sums, num_features)
                for sums in factor_sums
            ]
            factor_grads = (
                np.reshape(factor_grads, (factors, num_features))
                - weight_grads * model.factors
            )

            lr_scale = 1 - step / TRAINING_STEPS
            weight_grads += WEIGHT_PENALTY / len(labels) * np.sign(model.weights)
            factor_grads += FACTOR_PENALTY / len(labels) * np.sign(model.factors)
            model.bias -= lr_scale * bias_optimizer.step(errors.sum())
            model.weights -= lr_scale * weight_optimizer.step(weight_grads)
            model.factors -= lr_scale * factor_optimizer.step(factor_grads)
        return model

    def probabilities(self, feature_matrix: Presence) -> np.ndarray:
        """Predict each row's positive-class probability, in time linear in its nonzero features."""
        return self._forward(feature_matrix)[0]

    def _forward(self, feature_matrix: Presence) -> tuple[np.ndarray, list[np.ndarray]]:
        factor_sums = [feature_matrix.row_sums(factor) for factor in self.factors]
        linear_terms = feature_matrix.row_sums(
            self.weights - 0.5 * (self.factors**2).sum(axis=0)
        )
        log_odds = self.bias + linear_terms + 0.5 * sum(sums**2 for sums in factor_sums)
        return sigmoid(log_odds), factor_sums
