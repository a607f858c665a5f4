"""Logistic regression with sparse, non-negative weights and a logit pairing penalty."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waypulse.llm.arrays import offsets_to_segment_ids

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0
# A small L2 penalty spreads the weight across features that always co-occur.
_L2_PENALTY = 0.05


class SparseRows(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int
    width: int

    @classmethod
    def of_lists(cls, indices: pa.ListArray, width: int) -> "SparseRows":
        """Build a matrix from each row's list of non-zero column indices."""
        return cls(
            offsets_to_segment_ids(indices.offsets.to_numpy()),
            indices.flatten().to_numpy(),
            len(indices),
            width,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns], self.height)

    def by_column(self) -> list[np.ndarray]:
        """Return the row indices of the non-zero entries in each column."""
        ends = np.cumsum(np.bincount(self.columns, minlength=self.width))
        return np.split(self.rows[np.argsort(self.columns, kind="stable")], ends)[:-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    matrix: SparseRows,
    labels: np.ndarray,
    original_indices: np.ndarray,
    pair_penalty: float,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model by coordinate descent with Newton steps and return ``(weights, bias)``.

    A row whose entry in ``original_indices`` points to itself contributes its log loss. Any other row is a variant of
    the row it points to, and contributes ``pair_penalty`` times half the squared difference between their logits.
    ``l1_penalty`` is the L1 regularization strength.
    """
    is_original = original_indices == np.arange(matrix.height)
    originals = np.flatnonzero(is_original)
    variants = np.flatnonzero(~is_original)
    coordinates = []
    for rows in matrix.by_column():
        has_feature = np.bincount(rows, minlength=matrix.height)
        feature_diffs = has_feature[variants] - has_feature[original_indices[variants]]
        coordinates.append(
            (
                rows[is_original[rows]],
                np.flatnonzero(feature_diffs),
                feature_diffs[feature_diffs != 0],
            )
        )

    weights, bias, logits, logit_diffs = (
        np.zeros(matrix.width),
        0.0,
        np.zeros(matrix.height),
        np.zeros(len(variants)),
    )

    def newton_step(
        rows: np.ndarray, penalty_grad: float, penalty_hess: float
    ) -> float:
        probs = sigmoid(logits[rows])
        step = -((probs - labels[rows]).sum() + penalty_grad) / (
            probs @ (1 - probs) + penalty_hess
        )
        return min(max(step, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)

    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        bias_step = newton_step(originals, 0.0, _L2_PENALTY)
        bias, logits = bias + bias_step, logits + bias_step
        for feature, (rows, pairs, signs) in enumerate(coordinates):
            penalty_grad = (
                l1_penalty
                + _L2_PENALTY * weights[feature]
                + pair_penalty * (logit_diffs[pairs] @ signs)
            )
            step = max(
                newton_step(
                    rows, penalty_grad, _L2_PENALTY + pair_penalty * len(pairs)
                ),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs
        if (
            np.abs(weights - prev_weights).max(initial=abs(bias_step))
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, float(bias)
