"""Vectorized hashing of characters, words and n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa

from marketloom.kernels.numeric import mix64

# Odd 64-bit multipliers: the golden ratio constant and a SplitMix64 mixing constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts, replacing any invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `texts` into one code point array, with a space before and after each text.

    Returns the code points and an array of each text's start offset followed by the total length.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.cumsum([1, *(len(text) + 1 for text in texts)])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the True runs in a mask that begins and ends with False."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def feature_buckets(hashes: np.ndarray, feature_type: int, bits: int) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets, using a different multiplier per `feature_type`."""
    multiplier = pow(_MIX_MULTIPLIER, feature_type + 1, 2**64)
    return (hashes * multiplier >> 64 - bits).view(np.int64)


def rolling_hashes(
    values: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length in ascending order, with the hashes of all sliding windows of that size."""
    hashes = values = values.astype(np.uint64, copy=False)
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            hashes = hashes[:-1] * _HASH_BASE + values[length - 1 :]
        if length in lengths:
            yield length, hashes


class SpanHasher:
    """Computes a position-independent hash of any span of code points in constant time."""

    def __init__(self, code_points: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._sums = np.cumulative_sum(code_points * powers, include_initial=True)
        self._shifts = powers[::-1]
        self._unshift = pow(_HASH_BASE, -len(code_points), 2**64)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shifted = (self._sums[end] - self._sums[start]) * self._shifts[start]
        return mix64(shifted * self._unshift)
