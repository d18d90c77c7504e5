"""One shard of a digest index: a cuckoo filter (Fan et al., 2014) that also stores its full keys.

Each digest has a 16-bit tag (fingerprint) in one of two four-slot buckets. Tags alone answer
membership queries with occasional false positives but no false negatives. Each slot also stores the
full digest and a count of live copies, which rule out false positives, make deletion safe, and
allow the table to be resized on overflow.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# A SHA-256 digest, split into independent fields that determine its shard, tag and bucket.
DIGEST_DTYPE = np.dtype(
    [("shard", ">u4"), ("tag", ">u4"), ("bucket", ">u4"), ("rest", "V20")]
)
SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_KICKS = 200

# 32-bit golden ratio constant, used to distribute tags across buckets.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass
class CuckooFilter:
    """A cuckoo filter stored as parallel per-slot arrays. A zero tag marks an empty slot."""

    tags: np.ndarray
    digests: np.ndarray
    copies: np.ndarray

    @classmethod
    def empty(cls, buckets: int = 1) -> CuckooFilter:
        """Return an empty filter; `buckets` must be a power of two."""
        return cls(
            *(
                np.zeros(buckets * SLOTS_PER_BUCKET, dtype)
                for dtype in (np.uint16, DIGEST_DTYPE, np.int64)
            )
        )

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> CuckooFilter:
        """Deserialize a filter from the output of `to_row`."""
        templates = vars(cls.empty())
        return cls(
            *(
                np.frombuffer(row[name], template.dtype).copy()
                for name, template in templates.items()
            )
        )

    def to_row(self) -> dict[str, bytes]:
        """Serialize the arrays to bytes, keyed by field name."""
        return {name: values.tobytes() for name, values in vars(self).items()}

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return len(self.tags) // SLOTS_PER_BUCKET

    def live(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored digests and their copy counts."""
        return self.digests[self.tags > 0], self.copies[self.tags > 0]

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or -1 if absent. Digests are compared only on a tag match."""
        slots = candidate_slots(digests, self.buckets)
        query_idx, candidate_idx = np.nonzero(
            self.tags[slots] == compute_tags(digests)[:, None]
        )
        hit_slots = slots[query_idx, candidate_idx]
        is_match = self.digests[hit_slots] == digests[query_idx]
        found_slots = np.full(len(digests), -1)
        found_slots[query_idx[is_match]] = hit_slots[is_match]
        return found_slots

    def insert(self, digests: np.ndarray, copies: np.ndarray) -> None:
        """Increment each digest's count by `copies`; `digests` may contain duplicates."""
        new_digests = np.unique(digests[self.find(digests) < 0].view("S32")).view(
            DIGEST_DTYPE
        )
        self._store(new_digests, np.zeros(len(new_digests), np.int64))
        np.add.at(self.copies, self.find(digests), copies)

    def delete(self, digests: np.ndarray, copies: np.ndarray) -> None:
        """Decrement counts by `copies`, freeing slots at zero. Unknown digests are ignored."""
        slots = self.find(digests)
        np.subtract.at(self.copies, slots[slots >= 0], copies[slots >= 0])
        self.tags[self.copies <= 0] = 0

    def _store(self, digests: np.ndarray, copies: np.ndarray) -> None:
        """Insert new, distinct digests. On overflow, double the bucket count and rehash."""
        while True:
            if np.count_nonzero(self.tags) + len(digests) <= MAX_LOAD_FACTOR * len(
                self.tags
            ):
                digests, copies = self._kick_in(digests, copies)
                if not len(digests):
                    return
            stored_digests, stored_copies = self.live()
            digests = np.concatenate([stored_digests, digests], dtype=DIGEST_DTYPE)
            copies = np.concatenate([stored_copies, copies])
            vars(self).update(vars(self.empty(2 * self.buckets)))

    def _kick_in(
        self, digests: np.ndarray, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert entries, evicting from full buckets, and return any that could not be placed.

        Each iteration inserts one entry per bucket. Evicted and still-pending entries then try
        their alternate bucket.
        """
        digests, copies, tags = digests.copy(), copies.copy(), compute_tags(digests)
        bucket = digests["bucket"].astype(np.int64) % self.buckets
        rng = np.random.default_rng(self.buckets)
        for _ in range(MAX_KICKS):
            if not len(tags):
                break
            target_buckets, entry_idx = np.unique(bucket, return_index=True)
            is_free = self.tags.reshape(-1, SLOTS_PER_BUCKET)[target_buckets] == 0
            evict_offsets = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = target_buckets * SLOTS_PER_BUCKET + np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), evict_offsets
            )
            for table, pending in (
                (self.tags, tags),
                (self.digests, digests),
                (self.copies, copies),
            ):
                table[slots], pending[entry_idx] = pending[entry_idx], table[slots]
            is_pending = tags > 0
            digests = digests[is_pending]
            copies = copies[is_pending]
            tags = tags[is_pending]
            bucket = _alternate_bucket(bucket[is_pending], tags, self.buckets)
        return digests, copies


def compute_tags(digests: np.ndarray) -> np.ndarray:
    """Return the nonzero 16-bit tag of each digest."""
    return (digests["tag"] % 0xFFFF + 1).astype(np.uint16)


def candidate_slots(digests: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Return an (n, 8) array of the slots in each digest's two buckets, out of `buckets` total."""
    primary = digests["bucket"].astype(np.int64) % buckets
    bucket_pairs = np.column_stack(
        [primary, _alternate_bucket(primary, compute_tags(digests), buckets)]
    )
    return (
        bucket_pairs[:, :, None] * SLOTS_PER_BUCKET + np.arange(SLOTS_PER_BUCKET)
    ).reshape(-1, 2 * SLOTS_PER_BUCKET)


def _alternate_bucket(
    bucket: np.ndarray, tags: np.ndarray, buckets: int | np.ndarray
) -> np.ndarray:
    return bucket ^ (tags.astype(np.int64) * _HASH_MULTIPLIER >> 8) % buckets
