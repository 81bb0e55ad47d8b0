"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature i has a weight w_i and a latent vector v_i, and each pair of features has the
interaction weight <v_i, v_j>. The pairs are never enumerated, because

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2,

which takes time linear in the number of non-zero features in a row.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from commerce_mart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

_BATCH_ROWS = 64
_EPOCHS = 3
_MIN_STEPS = 400
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.01
_WEIGHT_DECAY, _FACTOR_DECAY = 1e-5, 1e-2


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(
            self.offsets[row_indices] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return type(self)(
            self.features[value_indices], self.values[value_indices], offsets
        )


@dataclass(frozen=True)
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, feature_count: int, rank: int
    ) -> Self:
        """Minimise the log loss with Adagrad. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(0)
        init_stddev = 0.01 if len(labels) else 0
        model = cls(
            bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
            weights=np.zeros(feature_count, np.float32),
            factors=rng.normal(0, init_stddev, (feature_count, rank)).astype(
                np.float32
            ),
        )
        if not len(labels):
            return model
        parameters = (model.bias, model.weights, model.factors)
        learning_rates = (_WEIGHT_RATE, _WEIGHT_RATE, _FACTOR_RATE)
        accumulators = [np.full_like(param, 1e-4) for param in parameters]
        for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
            for param, rate, accumulator, gradient in zip(
                parameters, learning_rates, accumulators, gradients
            ):
                accumulator += gradient**2
                param -= rate * gradient / np.sqrt(accumulator)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows, self._pooled(rows)))

    def log_odds(self, rows: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        squared_norms = np.einsum("ij,ij->i", self.factors, self.factors)
        feature_terms = rows.values * (
            self.weights[rows.features] - rows.values * squared_norms[rows.features] / 2
        )
        return (
            self.bias
            + sum_segments(feature_terms, rows.offsets)
            + (factor_sums**2).sum(axis=1) / 2
        )

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bias, weight and factor gradients of the L2-regularised mean log loss."""
        factor_sums = self._pooled(rows)
        errors = (_sigmoid(self.log_odds(rows, factor_sums)) - labels) / len(labels)
        row_indices = offsets_to_segment_ids(rows.offsets)
        weighted_errors = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights)).astype(
                np.float32
            )

        interaction_gradients = np.column_stack(
            [
                sum_by_feature(weighted_errors * sums[row_indices])
                for sums in factor_sums.T
            ]
        )
        self_interaction_coeffs = sum_by_feature(weighted_errors * rows.values)[:, None]
        return (
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors) + _WEIGHT_DECAY * self.weights,
            interaction_gradients
            + (_FACTOR_DECAY - self_interaction_coeffs) * self.factors,
        )

    def _pooled(self, rows: SparseRows) -> np.ndarray:
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        return sum_segments(scaled_factors, rows.offsets)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
