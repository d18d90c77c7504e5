"""Brute-force reference implementations of the numerical results, independent of the library."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

FEATURE_COLUMNS = ["volatility", "momentum", "moving_avg"]


def least_risk(means: np.ndarray, covariance: np.ndarray, num_points: int = 100):
    """Return minimum-variance frontier targets, risks and weights by trying every asset subset."""
    targets = np.linspace(means.min(), means.max(), num_points)
    variances = np.full(num_points, np.inf)
    weights = np.zeros((num_points, len(means)))
    for size in range(1, len(means) + 1):
        for subset in map(list, itertools.combinations(range(len(means)), size)):
            constraints = np.array([np.ones(size), means[subset]])
            subset_cov = covariance[np.ix_(subset, subset)]
            kkt_matrix = np.block(
                [[subset_cov, constraints.T], [constraints, np.zeros((2, 2))]]
            )
            rhs = np.vstack(
                [np.zeros((size, num_points)), np.ones(num_points), targets]
            )
            solution = np.linalg.lstsq(kkt_matrix, rhs)[0][:size]
            variance = (solution * (subset_cov @ solution)).sum(axis=0)
            residual = abs(constraints @ solution - rhs[size:]).max(axis=0)
            feasible = (solution.min(axis=0) > -1e-11) & (residual < 1e-11)
            improved = np.flatnonzero(feasible & (variance < variances))
            variances[improved], weights[improved] = variance[improved], 0
            weights[np.ix_(improved, subset)] = solution.T[improved]
    return targets, np.sqrt(np.maximum(variances, 0)), weights


def compute_annual_moments(
    wide_returns: pd.DataFrame, rebalance_date
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the size, annualised means and covariances of a five-year return sample [date, stock]."""
    end = pd.Timestamp(rebalance_date)
    sample = wide_returns.dropna().loc[pd.Timestamp(end.year - 5, end.month, 1) : end]
    if len(sample) < 2:
        return len(sample), np.empty(0), np.empty((0, 0))
    return len(sample), 12 * sample.mean().to_numpy(), 12 * sample.cov().to_numpy()


def pivot_returns(returns: pd.DataFrame) -> pd.DataFrame:
    """Pivot long-format returns to one column per stock."""
    dated_returns = returns.assign(price_date=pd.to_datetime(returns.price_date))
    return dated_returns.pivot(index="price_date", columns="asset_id", values="ret")


def fit_least_squares(
    x: pd.DataFrame | pd.Series, y: pd.Series
) -> tuple[np.ndarray, float]:
    """Return the least-squares coefficients (intercept last) and the maximum absolute residual."""
    design = np.column_stack([x, np.ones(len(x))])
    coefficients = np.linalg.lstsq(design, y)[0]
    return coefficients, abs(design @ coefficients - y).max()


def logit(probability: pd.Series) -> pd.Series:
    """Return the log-odds, the inverse of the logistic function."""
    return np.log(probability) - np.log1p(-probability)


def fit_logistic_regression(x: np.ndarray, label: np.ndarray, c: float) -> np.ndarray:
    """Fit L2-regularised logistic regression by IRLS and return the weights and intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1 / c] * x.shape[1] + [0])
    coefficients = np.zeros(x.shape[1] + 1)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        weighted_design = design.T * probability * (1 - probability)
        rhs = weighted_design @ design @ coefficients + design.T @ (label - probability)
        coefficients = np.linalg.solve(weighted_design @ design + ridge, rhs)
    return coefficients


def predict_logistic_probabilities(
    train: pd.DataFrame, test: pd.DataFrame, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression on `train` and return the predicted probabilities for `test`."""
    *weights, intercept = fit_logistic_regression(
        train[FEATURE_COLUMNS].to_numpy(), train.label.to_numpy(), c
    )
    return 1 / (1 + np.exp(-test[FEATURE_COLUMNS].to_numpy() @ weights - intercept))


def compute_dual_lower_bound(x: np.ndarray, label: np.ndarray, c: float) -> float:
    """Return a lower bound on the soft-margin SVM objective, by SMO-style ascent on its dual."""
    sign, gram = 2.0 * label - 1, x @ x.T
    dual_coef = np.zeros(len(x))
    gradient = sign.copy()
    lower = np.minimum(0, c * sign)
    upper = np.maximum(0, c * sign)
    for _ in range(200_000):
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-6:
            break
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        max_step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        step = min((gradient[i] - gradient[j]) / curvature, max_step)
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
    return sign @ dual_coef - 0.5 * dual_coef @ gram @ dual_coef


def find_nearest_neighbours(
    train: pd.DataFrame, test: pd.DataFrame, k: int, metric: str = "euclidean"
):
    """Return the distances and labels [row, rank] of the `k` nearest training rows."""
    train = train.sort_values(["bar_date", "asset_id"])
    abs_diffs = abs(
        test[FEATURE_COLUMNS].to_numpy()[:, None] - train[FEATURE_COLUMNS].to_numpy()
    )
    distances = (
        abs_diffs.sum(axis=2)
        if metric == "manhattan"
        else np.sqrt((abs_diffs**2).sum(axis=2))
    )
    nearest_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return (
        np.take_along_axis(distances, nearest_indices, axis=1),
        train.label.to_numpy()[nearest_indices],
    )


def compute_vote_share(
    distances: np.ndarray, labels: np.ndarray, weighting: str
) -> float:
    """Return the uniform or distance-weighted share of label 1 among one row's neighbours."""
    if weighting == "uniform":
        return labels.mean()
    if distances[0] == 0:
        return labels[distances == 0].mean()
    return np.average(labels, weights=1 / distances)


def fit_predict_tree(
    x: np.ndarray, target: np.ndarray, max_depth: int, leaf_value_fn
) -> np.ndarray:
    """Fit a least-squares regression tree by exhaustive split search and predict the training rows.

    Each row's prediction is `leaf_value_fn` applied to the row indices in its leaf.
    """
    predictions = np.empty(len(x))

    def grow_node(indices: np.ndarray, remaining_depth: int) -> None:
        candidate_splits = [
            (indices[column <= threshold], indices[column > threshold])
            for column in x[indices].T
            for threshold in np.unique(column)[:-1]
        ]
        if remaining_depth == 0 or not candidate_splits:
            predictions[indices] = leaf_value_fn(indices)
            return
        for child_indices in min(
            candidate_splits,
            key=lambda split: sum(len(side) * target[side].var() for side in split),
        ):
            grow_node(child_indices, remaining_depth - 1)

    grow_node(np.arange(len(x)), max_depth)
    return predictions


def compute_barrier_lower_bound(
    features: np.ndarray, label: np.ndarray, c: float
) -> float:
    """Like `compute_dual_lower_bound`, but use a log-barrier method, which outliers do not slow."""
    sign = 2.0 * label - 1
    signed_features = features * sign[:, None]
    alpha = c / (2 + (features**2).sum(axis=1))
    class_totals = np.bincount(label, alpha)
    alpha *= (class_totals.min() / class_totals)[label]
    for barrier_weight in c * 0.25 ** np.arange(9):
        for _ in range(40):
            barrier_gradient = barrier_weight * (1 / alpha - 1 / (c - alpha))
            neg_hessian = signed_features @ signed_features.T + np.diag(
                barrier_weight * (alpha**-2 + (c - alpha) ** -2)
            )
            gradient = (
                1 - signed_features @ (alpha @ signed_features) + barrier_gradient
            )
            unconstrained_step, constraint_direction = np.linalg.solve(
                neg_hessian, np.column_stack([gradient, sign])
            ).T
            step = unconstrained_step - constraint_direction * (
                sign @ unconstrained_step
            ) / (sign @ constraint_direction)
            alpha += step / max(
                1, 1.05 * np.maximum(-step / alpha, step / (c - alpha)).max()
            )
            if step @ gradient < barrier_weight:
                break
    return alpha.sum() - 0.5 * ((alpha @ signed_features) ** 2).sum()
