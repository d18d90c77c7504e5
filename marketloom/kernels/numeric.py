"""Numerically stable helpers for inputs of widely varying magnitude."""

from __future__ import annotations

import numpy as np

# Added to the numerator and denominator of the odds, so that 0 and 1 have finite log-odds.
PROBABILITY_EPSILON = 1e-3


class ConvergenceWarning(UserWarning):
    """Issued when a solver stops before meeting its convergence criterion."""


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, smoothed by `PROBABILITY_EPSILON`."""
    return np.log(
        (probability + PROBABILITY_EPSILON) / (1 - probability + PROBABILITY_EPSILON)
    )


def newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve ``hessian @ step = gradient``, rescaling to a unit diagonal for scale invariance."""
    scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).eps))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudo-random 64-bit values without collisions."""
    # Constants from SplitMix64 (Steele, Lea and Flood, 2014).
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
