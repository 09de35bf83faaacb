"""Linear support vector machines on sparse rows, trained by dual coordinate descent (Hsieh et al., ICML 2008)."""

from typing import NamedTuple

import numpy as np

from perplake.llm.texts import offsets_to_segment_ids

MAX_ITERATIONS = 200
TOLERANCE = 0.01


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` stores its distinct `features` and their `values` at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each weight vector, with one column per row of `weights`."""
        row_ids = offsets_to_segment_ids(self.bounds)
        num_rows = len(self.bounds) - 1
        products = [
            np.bincount(row_ids, class_weights[self.features] * self.values, num_rows)
            for class_weights in weights
        ]
        return np.reshape(products, (len(weights), num_rows)).T

    def select(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows where `row_mask` is true."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        return SparseRows(
            np.append(0, sizes[row_mask].cumsum()),
            self.features[entry_mask],
            self.values[entry_mask],
        )


def fit_svm(
    rows: SparseRows, labels: np.ndarray, num_features: int, cost: float
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus `cost` times the squared hinge loss.

    `labels` are 1 or -1. Class weights are balanced, so each class counts as half of the rows. There is no bias term.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    diag_shift = class_sizes / (cost * len(labels))
    hessian_diag = (
        np.bincount(offsets_to_segment_ids(rows.bounds), rows.values**2, len(labels))
        + diag_shift
    )
    features, values = (
        np.split(column, rows.bounds[1:-1])
        for column in (rows.features, rows.values.astype(float))
    )
    weights = np.zeros(num_features)
    alphas = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(MAX_ITERATIONS):
        max_violation = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (weights[features[row]] @ values[row])
                - 1
                + diag_shift[row] * alphas[row]
            )
            if step := max(-gradient / hessian_diag[row], -alphas[row]):
                alphas[row] += step
                weights[features[row]] += step * labels[row] * values[row]
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
        if max_violation < TOLERANCE:
            break
    return weights


def margin_to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to the positive-class probabilities implied by the squared hinge loss."""
    return np.clip((1 + margins) / 2, 0, 1)
