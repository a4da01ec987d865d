"""A linear support vector machine, fitted by dual coordinate descent (Hsieh et al., 2008)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_PASSES = 30
_TOLERANCE = 0.05


class SparseVector(NamedTuple):
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseVector:
        indices = np.flatnonzero(dense)
        return cls(indices.astype(np.int32), dense[indices].astype(np.float32))


def fit_linear_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus `cost` times the squared hinge loss.

    Class weights are balanced, so both classes have the same total cost regardless of size. No intercept is fitted.
    """
    class_counts = np.where(
        labels > 0, np.count_nonzero(labels > 0), np.count_nonzero(labels < 0)
    )
    ridge_terms = class_counts / (cost * len(labels))
    hessian_diag = ridge_terms + [values @ values for _, values in vectors]
    weights = np.zeros(n_features)
    dual_coefs = np.zeros(len(labels))
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in random.permutation(len(labels)):
            indices, values = vectors[row]
            gradient = (
                labels[row] * (weights.take(indices) @ values)
                - 1
                + ridge_terms[row] * dual_coefs[row]
            )
            if step := max(-gradient / hessian_diag[row], -dual_coefs[row]):
                dual_coefs[row] += step
                weights[indices] += step * labels[row] * values
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
        if max_violation < _TOLERANCE:
            break
    return weights
