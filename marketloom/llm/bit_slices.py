"""Bit-sliced Hamming comparison: each machine word holds one bit from each of 64 fingerprints."""

from __future__ import annotations

import numpy as np

BITS = 64
LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_end: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs ``i < j < bucket_end[i]`` of `fingerprints` within Hamming `radius`.

    Each comparison tests one probe against a block of 64 fingerprints. The 64 distances are stored
    in vertical counters, one word per counter bit, and a carry-save adder accumulates two bit
    planes at a time. The counters are biased to overflow when the distance exceeds the radius,
    which deactivates the lane. A comparison is pruned once it has no active lanes.
    """
    planes = to_bit_planes(fingerprints)
    probe, block, active = _plan_block_comparisons(bucket_end)
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(active, _ALL_LANES_MASK * (bias >> k & 1))
        for k in range(counter_bits)
    ]
    for bit in range(0, BITS, 2):
        probe_values = fingerprints[probe]
        diff_lo, diff_hi = (
            planes[b, block] ^ (probe_values >> b & 1) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        carry = diff_lo & diff_hi | counters[0] & (diff_lo ^ diff_hi)
        counters[0] ^= diff_lo ^ diff_hi
        for k in range(1, counter_bits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        active &= ~carry
        if not active.all():
            active_idx = np.flatnonzero(active)
            probe, block, active, *counters = (
                arr[active_idx] for arr in (probe, block, active, *counters)
            )
    comparison, lane = np.nonzero(unpack_bits(active))
    return probe[comparison], block[comparison] * LANES + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into a [word, bit] array, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return [bit, block] words, where lane k holds that bit of the block's k-th fingerprint."""
    by_bit = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    return np.ascontiguousarray(np.packbits(by_bit, axis=1, bitorder="little")).view(
        np.uint64
    )


def _plan_block_comparisons(
    bucket_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each index with the blocks covering the rest of its bucket, and build the lane masks."""
    next_idx = np.arange(1, len(bucket_end) + 1)
    first_block = next_idx // LANES
    n_blocks = np.where(
        next_idx < bucket_end, (bucket_end - 1) // LANES - first_block + 1, 0
    )
    probe = np.repeat(next_idx - 1, n_blocks)
    block = (
        first_block[probe]
        + np.arange(len(probe))
        - (np.cumsum(n_blocks) - n_blocks)[probe]
    )
    skipped_low = np.maximum(next_idx[probe] - block * LANES, 0).astype(np.uint64)
    skipped_high = np.maximum((block + 1) * LANES - bucket_end[probe], 0).astype(
        np.uint64
    )
    return (
        probe,
        block,
        (_ALL_LANES_MASK << skipped_low) & (_ALL_LANES_MASK >> skipped_high),
    )
