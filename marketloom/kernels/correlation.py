"""Pearson correlations between two blocks of series, using pairwise-complete observations."""

from __future__ import annotations

import numpy as np

_PAIRS_PER_CHUNK = 1024
# Below this fraction of the sum of squares, one-pass variance suffers catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-3


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping date count and correlation for each pair of series.

    Inputs have shape [series, date] and outputs [left, right]. NaN marks a missing value or an
    undefined correlation. Most pairs use the one-pass formula; pairs with a near-constant series
    are centred individually and recomputed. Identical series get exactly equal results.
    """
    left_mask, right_mask = (
        np.isfinite(block).astype(float) for block in (left, right)
    )
    a = np.where(left_mask, left, 0)
    b = np.where(right_mask, right, 0)
    counts = left_mask @ right_mask.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_a = _dot_products(a, right_mask)
        sum_b = _dot_products(left_mask, b)
        sum_sq_a = _dot_products(a**2, right_mask)
        sum_sq_b = _dot_products(left_mask, b**2)
        sq_dev_a = sum_sq_a - sum_a**2 / counts
        sq_dev_b = sum_sq_b - sum_b**2 / counts
        correlations = (_dot_products(a, b) - sum_a * sum_b / counts) / np.sqrt(
            sq_dev_a * sq_dev_b
        )

        nearly_constant = (
            np.fmin(sq_dev_a / sum_sq_a, sq_dev_b / sum_sq_b) < _MIN_VARIANCE_RATIO
        )
        pairs = np.argwhere(nearly_constant)
        for start in range(0, len(pairs), _PAIRS_PER_CHUNK):
            row, column = pairs[start : start + _PAIRS_PER_CHUNK].T
            correlations[row, column] = _rowwise_correlation(left[row], right[column])
    return counts.astype(int), np.clip(correlations, -1, 1)


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of every pair of rows.

    Unlike BLAS, einsum gives bitwise-identical results for equal rows regardless of position.
    """
    return np.einsum("ld,rd->lr", left, right)


def _rowwise_correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mask = np.isfinite(left) & np.isfinite(right)
    a = _center_rows(left, mask)
    b = _center_rows(right, mask)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _center_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row where `mask` is true. Shifting first makes constant rows exactly 0."""
    first = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    shifted = np.where(mask, values - first, 0)
    return (shifted - (shifted.sum(axis=1) / mask.sum(axis=1))[:, None]) * mask
