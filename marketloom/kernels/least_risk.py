"""Long-only minimum-variance weights for a batch of equally sized baskets.

Implements the primal active-set method for convex quadratic programs (Nocedal and Wright,
Numerical Optimization, section 16.5), vectorized across all problems in the batch.
"""

from __future__ import annotations

import numpy as np

# Mean returns closer than this differ only by floating-point error.
_RETURN_TOLERANCE = 1e-15
# These two apply after scaling returns to [0, 1] and the largest variance to 1. The ridge term
# keeps the systems nonsingular when members are risk-free or duplicates of each other.
_RIDGE = 1e-13
_TOLERANCE = 1e-12
_STEPS_PER_MEMBER = 20


def efficient_frontier_weights(
    means: np.ndarray, covariances: np.ndarray, num_points: int
) -> np.ndarray:
    """Return weights[basket, point, member] for evenly spaced target returns.

    Targets span the members' mean returns. The endpoints are solved first, then the intervals are
    bisected. Interpolating two solutions meets the target between them, and is optimal if both
    hold the same members, so only the few points near an active-set change need a solve. Weights
    that did not converge are NaN.
    """
    num_baskets, num_members = means.shape
    low = means.min(axis=1, keepdims=True)
    high = means.max(axis=1, keepdims=True)
    scaled_means = (means - low) / np.maximum(high - low, _RETURN_TOLERANCE)
    scale = covariances.max(axis=(1, 2), keepdims=True)
    scaled_cov = covariances / np.where(scale > 0, scale, 1) + _RIDGE * np.eye(
        num_members
    )

    weights = np.empty((num_baskets, num_points, num_members))
    for point, target_return in ((0, low), (num_points - 1, high)):
        allowed = np.abs(means - target_return) <= _RETURN_TOLERANCE
        initial_weights = allowed / allowed.sum(axis=1, keepdims=True)
        weights[:, point] = _minimize_variance(
            scaled_cov, np.zeros_like(means), initial_weights, allowed
        )

    left = np.array([0])
    right = np.array([num_points - 1])
    while (has_gap := right - left > 1).any():
        left, right = left[has_gap], right[has_gap]
        middle = (left + right) // 2
        left_weights = weights[:, left]
        right_weights = weights[:, right]
        mid_weights = left_weights + ((middle - left) / (right - left))[:, None] * (
            right_weights - left_weights
        )
        basket, interval = np.nonzero(
            ((left_weights > 0) != (right_weights > 0)).any(axis=2)
        )
        excess_returns = scaled_means[basket] - middle[interval, None] / (
            num_points - 1
        )
        excess_returns[np.abs(excess_returns) < _TOLERANCE] = 0
        all_allowed = np.ones_like(excess_returns, dtype=bool)
        mid_weights[basket, interval] = _minimize_variance(
            scaled_cov[basket],
            excess_returns,
            mid_weights[basket, interval],
            all_allowed,
        )
        weights[:, middle] = mid_weights
        left = np.concatenate([left, middle])
        right = np.concatenate([middle, right])
    return weights


def _minimize_variance(
    cov: np.ndarray,
    excess_returns: np.ndarray,
    weights: np.ndarray,
    allowed: np.ndarray,
) -> np.ndarray:
    """Minimize portfolio variance in place, starting from feasible `weights`.

    The weights keep summing to 1, and the weighted mean of `excess_returns` (the returns in excess
    of the target) stays 0.
    """
    is_held = weights > 0
    pending = np.flatnonzero(is_held.any(axis=1))
    for _ in range(_STEPS_PER_MEMBER * weights.shape[1]):
        if not pending.size:
            break
        current = weights[pending]
        candidate, multipliers = _solve_active_set(
            cov[pending], excess_returns[pending], is_held[pending]
        )
        step_limits = np.divide(
            current,
            current - candidate,
            out=np.ones_like(current),
            where=candidate < -_TOLERANCE,
        )
        step = step_limits.min(axis=1)
        weights[pending] = np.clip(
            current + step[:, None] * (candidate - current), 0, 1
        )

        gain = np.where(allowed[pending] & ~is_held[pending], -multipliers, 0)
        blocked = step < 1
        improvable = ~blocked & (gain.max(axis=1) > _TOLERANCE)
        is_held[pending[blocked], step_limits.argmin(axis=1)[blocked]] = False
        is_held[pending[improvable], gain.argmax(axis=1)[improvable]] = True
        weights[pending] *= is_held[pending]
        pending = pending[blocked | improvable]
    weights[pending] = np.nan
    return weights


def _solve_active_set(
    cov: np.ndarray, excess_returns: np.ndarray, is_held: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the KKT system for the held members, with short sales allowed.

    Returns the weights and the Lagrange multipliers: the marginal risk of adding each other member.
    """
    num_problems, num_members = is_held.shape
    constraints = np.stack([np.ones_like(excess_returns), excess_returns], axis=2)
    gradient = np.concatenate([cov, constraints], axis=2)
    kkt = np.zeros((num_problems, num_members + 2, num_members + 2))
    kkt[:, :num_members] = gradient
    kkt[:, num_members:, :num_members] = constraints.transpose(0, 2, 1)
    # The return constraint is redundant if every held member's return equals the target.
    mask = np.column_stack(
        [is_held, np.ones(num_problems, bool), (excess_returns * is_held).any(axis=1)]
    )
    kkt = np.where(mask[:, :, None] & mask[:, None, :], kkt, np.eye(num_members + 2))
    rhs = np.eye(num_members + 2)[num_members]
    try:
        solution = np.linalg.solve(kkt, rhs)
    except np.linalg.LinAlgError:
        solution = np.linalg.pinv(kkt) @ rhs
    return solution[:, :num_members], np.einsum("pij,pj->pi", gradient, solution)
