"""Exact forward-backward inference for a linear-chain CRF with binary tags (0 and 1).

With two tags, any transition matrix reduces to a per-token bias and a single `coupling`, the extra
score for two adjacent tokens that are both tagged 1. The score of a tag sequence is the sum of the
emission scores of tokens tagged 1, plus the coupling for each adjacent pair of such tokens.

Sequences are concatenated into one array. Inference is linear in their total length and uses a
logarithmic number of NumPy calls, so one very long text costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Log-odds beyond this many nats saturate the probability in double precision.
_MAX_LOG_ODDS = 40.0


def compute_marginals(
    emissions: np.ndarray, has_previous: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unary marginal for tag 1 and pairwise marginal with the previous token.

    `has_previous` is false for the first token of each sequence.
    """
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=float)
    transition = np.where(has_previous, np.exp(float(coupling)), 1.0)
    forward = _forward_odds(odds, transition)
    backward = _forward_odds(odds[::-1], np.roll(transition, -1)[::-1])[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.where(has_previous, np.roll(forward, 1), 0.0)
    pair_weight = prev_forward * transition * backward
    return marginal_odds / (1 + marginal_odds), pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


def iter_chunked_marginals(
    get_emissions: Callable[[int], np.ndarray], num_chunks: int, coupling: float
) -> Iterator[np.ndarray]:
    """Yield the unary marginals of one sequence, holding one non-empty chunk in memory at a time.

    Tokens outside a chunk affect it only through a *message* added to the score of its boundary
    token. Messages are passed backward through the chunks first, then forward.
    """

    def unary_marginals(
        emissions: np.ndarray, left_message: float, right_message: float
    ) -> np.ndarray:
        scores = np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS).astype(float)
        scores[0] += left_message
        scores[-1] += right_message
        return compute_marginals(scores, np.arange(len(scores)) > 0, coupling)[0]

    def compute_message(probability: float) -> float:
        return np.log1p(probability * np.expm1(float(coupling)))

    backward_messages = np.zeros(num_chunks)
    forward_message = 0.0
    for i in range(num_chunks - 1, 0, -1):
        backward_messages[i - 1] = compute_message(
            unary_marginals(get_emissions(i), 0.0, backward_messages[i])[0]
        )
    for i in range(num_chunks):
        emissions = get_emissions(i)
        yield unary_marginals(emissions, forward_message, backward_messages[i])
        forward_message = compute_message(
            unary_marginals(emissions, forward_message, 0.0)[-1]
        )


def _forward_odds(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 at each token, given only the tokens up to and including it."""
    return _prefix_scan(odds * transition, odds, np.ones_like(odds))


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)``, starting from zero.

    Two steps compose into one of the same form. Adjacent steps are merged, the half-size problem
    is solved recursively for every second value, and one more step fills in the remaining values.
    """
    if len(b) < 2:
        return b
    first = slice(0, len(b) - 1, 2)
    second = slice(1, None, 2)
    scale = c[second] * b[first] + 1
    x = np.zeros(len(b) + 1)
    x[2::2] = _prefix_scan(
        (a[second] * a[first] + b[second] * c[first]) / scale,
        (a[second] * b[first] + b[second]) / scale,
        (c[second] * a[first] + c[first]) / scale,
    )
    previous = x[:-1:2]
    x[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return x[1:]
