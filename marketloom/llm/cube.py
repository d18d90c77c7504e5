"""Balanced sampling of one block of units with the cube method (Deville and Tillé, 2004).

Each unit has a size and an inclusion probability. The flight and landing phases both return updated
probabilities; a unit is decided once its probability is 0 or 1.
"""

from __future__ import annotations

from itertools import count

import numpy as np

LANDING_UNITS = 12
MAX_FLIGHTS = 16

_WIDE_STEPS = 24
_ROUNDING = 1e-12


def cube_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, tolerance: float
) -> np.ndarray:
    """Draw a balanced sample, retrying while the error in total size exceeds `tolerance`.

    The flight phase can leave a unit undecided that is too large for the remaining units to offset.
    Such samples are rejected (Fuller, 2009); after `MAX_FLIGHTS` attempts the best one is returned.
    """

    def balance_error(sample: np.ndarray) -> float:
        return abs((sample - probs) @ sizes)

    samples = []
    for _ in range(
        MAX_FLIGHTS if len(_undecided_indices(probs)) > LANDING_UNITS else 1
    ):
        samples.append(
            run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng)
        )
        if balance_error(samples[-1]) <= tolerance:
            break
    return min(samples, key=balance_error)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most `LANDING_UNITS` units, preserving the expected count and total size.

    Each step moves the probabilities along a direction in the null space of these two constraints.
    Early steps balance the largest unit against all the others, since offsetting it takes their
    combined size. Later steps update disjoint triples at once, each along the cross product of
    (1, 1, 1) and its sizes.
    """
    probs = probs.copy()
    for step in count():
        undecided = _undecided_indices(probs)
        if len(undecided) <= LANDING_UNITS:
            return probs
        direction = (
            _project_largest_unit(probs[undecided], sizes[undecided])
            if step < _WIDE_STEPS
            else None
        )
        if direction is None:
            undecided = undecided[
                : 3 * min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
            ].reshape(-1, 3)
            direction = np.cross(np.ones(3), sizes[undecided])
            direction[~direction.any(axis=1)] = (1, -1, 0)
        probs[undecided] = _random_step(probs[undecided], direction, rng)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the units left by `run_flight_phase` by enumerating all of their subsets.

    Among subsets whose count is within one of the expected count, select the one closest to the
    expected size, breaking ties at random. Only for these units does balance take priority over
    the inclusion probabilities.
    """
    undecided = _undecided_indices(probs)
    subsets = (
        rng.permutation(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    deltas = subsets - probs[undecided]
    errors = np.where(
        np.abs(deltas.sum(axis=1)) < 1, np.abs(deltas @ sizes[undecided]), np.inf
    )
    sample = probs.copy()
    sample[undecided] = subsets[errors.round(6).argmin()]
    return sample


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _project_largest_unit(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Project the largest unit's basis vector onto the null space; return None if it vanishes.

    The projection is weighted so that nearly decided units move less.
    """
    weights = np.sqrt(probs * (1 - probs))
    largest = sizes.argmax()
    basis, _ = np.linalg.qr(np.column_stack([weights, weights * sizes]))
    projection = (np.arange(len(sizes)) == largest) - basis @ basis[largest]
    return weights * projection if projection[largest] > np.sqrt(_ROUNDING) else None


def _random_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction until one of its units is decided.

    The sign is drawn at random with odds that preserve each unit's expected value.
    """

    def max_step(vector: np.ndarray) -> np.ndarray:
        headroom = np.where(vector > 0, 1 - probs, probs)
        limits = np.full(probs.shape, np.inf)
        return np.divide(headroom, np.abs(vector), out=limits, where=vector != 0).min(
            axis=-1, keepdims=True
        )

    forward = max_step(direction)
    backward = max_step(-direction)
    step = np.where(
        rng.random(forward.shape) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step * direction
    return np.where(
        np.abs(updated - updated.round()) < _ROUNDING, np.abs(updated.round()), updated
    )
