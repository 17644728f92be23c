"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each pairwise feature interaction is the dot product of the two features' latent factors. The sum over all pairs is
half the difference between the squared sum and the sum of squares, so scoring a row is linear in its feature count.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.learning import sigmoid, sum_by
from millrace.llm.words import counts_to_group_ids, concat_ranges


class SparseRows(NamedTuple):
    """A sparse matrix with ``size`` rows in coordinate (COO) format. Features are unique within a row."""

    size: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


class FactorizationMachine:
    def __init__(self, features: int, rank: int):
        self.bias = 0.0
        self.weights = np.zeros(features, np.float32)
        self.factors = np.zeros((features, rank), np.float32)

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        seed: int = 0,
        steps: int = 1200,
        batch_size: int = 32,
        learning_rate: float = 0.5,
        weight_decay: float = 2e-4,
    ) -> None:
        """Minimise logistic loss with mini-batch SGD, decaying the learning rate linearly to zero.

        Unseen features keep zero factors, so they never affect a score. With no training rows, all logits stay 0.
        """
        if not rows.size:
            return
        rng = np.random.default_rng(seed)
        batch_size = min(batch_size, rows.size)
        seen_features = np.unique(rows.feature)
        self.factors[seen_features] = rng.normal(
            0, 0.03, (len(seen_features), self.factors.shape[1])
        )
        row_order = np.argsort(rows.row, kind="stable")
        counts = np.bincount(rows.row, minlength=rows.size)
        starts = np.cumsum(counts) - counts
        for step in range(steps):
            row_idx = rng.integers(rows.size, size=batch_size)
            entry_idx = row_order[concat_ranges(starts[row_idx], counts[row_idx])]
            batch = SparseRows(
                batch_size,
                counts_to_group_ids(counts[row_idx]),
                rows.feature[entry_idx],
                rows.value[entry_idx],
            )
            self._descend(
                batch, labels[row_idx], learning_rate * (1 - step / steps), weight_decay
            )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each entry's factors scaled by its value, and the per-row sums of the scaled factors."""
        scaled = self.factors.take(rows.feature, axis=0) * rows.value[:, None]
        sums = sum_by(rows.row, scaled, rows.size)
        entry_terms = self.weights[rows.feature] * rows.value - 0.5 * np.einsum(
            "ij,ij->i", scaled, scaled
        )
        return (
            self.bias
            + np.bincount(rows.row, entry_terms, rows.size)
            + 0.5 * (sums * sums).sum(axis=1),
            scaled,
            sums,
        )

    def _descend(
        self,
        batch: SparseRows,
        labels: np.ndarray,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        logits, scaled, sums = self._forward(batch)
        errors = (sigmoid(logits) - labels) / batch.size
        grads = (errors[batch.row] * batch.value).astype(np.float32)
        active_idx, inverse = np.unique(batch.feature, return_inverse=True)
        factor_grads = sum_by(
            inverse, grads[:, None] * (sums[batch.row] - scaled), len(active_idx)
        )
        self.bias -= learning_rate * errors.sum()
        self.weights[active_idx] -= learning_rate * (
            np.bincount(inverse, grads) + weight_decay * self.weights[active_idx]
        )
        self.factors[active_idx] -= learning_rate * (
            factor_grads + weight_decay * self.factors[active_idx]
        )
