"""Validation that marker strings can be located unambiguously in a text."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations, product


def require_unambiguous_markers(markers: Sequence[str]) -> None:
    """Raise ValueError if any marker is empty, contains another, or overlaps itself or another.

    Otherwise a marker and its adjacent text could accidentally form another marker.
    """
    has_substring = any(marker in other for marker, other in permutations(markers, 2))
    has_overlap = any(
        other.startswith(marker[start:])
        for marker, other in product(markers, repeat=2)
        for start in range(1, len(marker))
    )
    if has_substring or has_overlap or not all(markers):
        raise ValueError(
            f"no marker may be empty, hold another, or end as one begins: {markers}"
        )
