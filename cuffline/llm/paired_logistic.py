"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class WeightedSparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with a sample weight for each row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], len(self.weight))

    def weighted_sum(self, factors: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the rows, scaling each by its sample weight and its entry in `factors`."""
        return np.bincount(
            self.column, self.value * (factors * self.weight)[self.row], num_features
        )

    def curvature(self, num_features: int) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix `X.T @ W @ X`."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.weighted_sum(
            abs_matrix.times(np.ones(num_features)), num_features
        )


@dataclass(frozen=True)
class RegularizationConfig:
    """Penalties added to the summed log loss: `pairing` times half the squared logit difference
    between each sentence and its counterfactual, and an elastic net on the coefficients.
    """

    pairing: float = 5.0
    lasso: float = 0.2
    ridge: float = 0.02
    iterations: int = 600


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    examples: WeightedSparseMatrix,
    labels: np.ndarray,
    pair_diffs: WeightedSparseMatrix,
    l1_weights: np.ndarray,
    config: RegularizationConfig,
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept by accelerated proximal gradient descent with restarts.

    Each row of `pair_diffs` is a sentence's features minus those of its counterfactual. `l1_weights`
    scales the L1 penalty per feature. The intercept is an extra feature with no L1 penalty.
    """
    intercept_entries = (
        np.arange(len(labels)),
        np.full(len(labels), len(l1_weights)),
        np.ones(len(labels)),
    )
    examples = WeightedSparseMatrix(
        *map(np.append, examples[:3], intercept_entries), examples.weight
    )
    num_features = len(l1_weights) + 1
    curvature = examples.curvature(
        num_features
    ) / 4 + config.pairing * pair_diffs.curvature(num_features)
    step_size = 1 / (curvature + config.ridge)
    shrinkage = step_size * config.lasso * np.append(l1_weights, 0)

    coefs = np.zeros(num_features)
    lookahead = np.zeros(num_features)
    momentum = 0
    for _ in range(config.iterations):
        gradient = (
            examples.weighted_sum(
                sigmoid(examples.times(lookahead)) - labels, num_features
            )
            + config.pairing
            * pair_diffs.weighted_sum(pair_diffs.times(lookahead), num_features)
            + config.ridge * lookahead
        )
        updated = lookahead - step_size * gradient
        prev_coefs = coefs
        coefs = updated - updated.clip(-shrinkage, shrinkage)
        should_restart = ((lookahead - coefs) / step_size) @ (coefs - prev_coefs) > 0
        momentum = 0 if should_restart else momentum + 1
        lookahead = coefs + momentum / (momentum + 3) * (coefs - prev_coefs)
    return coefs[:-1], float(coefs[-1])
