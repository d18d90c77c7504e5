"""Gaussian naive Bayes, as an example of a custom classifier for `learning.own`."""

from __future__ import annotations

import numpy as np


class GaussianNaiveBayes:
    """Models features as independent Gaussians per class, adding `smoothing` to each variance."""

    def __init__(self, smoothing: float = 1e-6) -> None:
        self.smoothing = smoothing

    def fit(self, x: np.ndarray, label: np.ndarray) -> GaussianNaiveBayes:
        """Estimate the class priors and the per-class feature means and variances."""
        by_label = [x[label == 0], x[label == 1]]
        self.priors = np.array([len(rows) / len(x) for rows in by_label])
        self.means = np.array([rows.mean(axis=0) for rows in by_label])
        self.variances = (
            np.array([rows.var(axis=0) for rows in by_label]) + self.smoothing
        )
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the most probable label for each row, or 0 on a tie."""
        nll_terms = (x[:, None] - self.means) ** 2 / self.variances + np.log(
            self.variances
        )
        return (np.log(self.priors) - 0.5 * nll_terms.sum(axis=2)).argmax(axis=1)
