"""Newton's method for L2-regularized logistic regression, using sums aggregated over rows."""

from __future__ import annotations

import warnings

import numpy as np

from marketloom.kernels.numeric import ConvergenceWarning, newton_step

# Stop after a step whose predicted decrease is below this fraction of the objective. Convergence
# is quadratic, so the remaining error is at the level of floating-point precision.
_STEP_TOLERANCE = 1e-11


def log_loss_sums(
    x: np.ndarray, label: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Sum the log loss, gradient and Hessian over rows. The intercept is the last coefficient."""
    signed_x = np.column_stack([x, np.ones(len(x))]) * (2.0 * label[:, None] - 1)
    losses = np.logaddexp(0, -signed_x @ coefficients)
    error_prob = -np.expm1(-losses)
    hessian = (signed_x.T * (error_prob * (1 - error_prob))) @ signed_x
    return np.concatenate([[losses.sum()], -error_prob @ signed_x, hessian.ravel()])


class LogisticSolver:
    """Minimizes 0.5 * |w|^2 + c * the sum of log losses. The intercept is not regularized."""

    def __init__(self, num_features: int, c: float, max_passes: int) -> None:
        self.coefficients = np.zeros(num_features + 1)
        self.converged = False
        self._penalty = np.append(np.full(num_features, 1 / c), 0)
        self._passes_left = max_passes
        self._accepted = self.coefficients
        self._objective = np.inf

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the `log_loss_sums` evaluated at `coefficients`.

        If the objective increased, backtrack by halving the previous step instead.
        """
        self._step(sums)
        self._passes_left -= 1
        if self.finished and not self.converged:
            warnings.warn(
                "a logistic fit has run out of passes", ConvergenceWarning, stacklevel=2
            )

    @property
    def finished(self) -> bool:
        """Whether the fit has converged or reached the maximum number of passes."""
        return self.converged or self._passes_left <= 0

    def _step(self, sums: np.ndarray) -> None:
        current = self.coefficients
        (loss,), gradient, hessian = np.split(sums, [1, 1 + len(current)])
        objective = loss + 0.5 * self._penalty @ current**2
        if objective > self._objective * (1 + _STEP_TOLERANCE):
            self.coefficients = (current + self._accepted) / 2
            return
        gradient = gradient + self._penalty * current
        hessian = hessian.reshape(len(current), -1) + np.diag(self._penalty)
        step = newton_step(hessian, gradient)
        self._accepted, self._objective, self.coefficients = (
            current,
            objective,
            current - step,
        )
        self.converged = step @ gradient <= _STEP_TOLERANCE * objective
