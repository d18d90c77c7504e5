"""Manifests that track the data files in each revision of a keyed table.

Buckets use extendible hashing: each holds the keys whose hash has a given remainder modulo a power
of two, and its ID is the sum of that modulus and remainder. A bucket can therefore be split without
moving the rows of any other bucket.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from marketloom.sources.folders import (
    list_matching_paths,
    create_text_atomically,
    read_text,
    write_text,
)


class BucketPart(NamedTuple):
    """The files one write added to a bucket: the write's folder `name` and their `size` in bytes."""

    name: str
    size: int


class Manifest(NamedTuple):
    """Metadata for one `revision` of a table, including its `schema` as JSON.

    Attributes:
        parts: the active parts of each bucket, oldest first.
        changed: the buckets that this revision wrote to.
        batch: the ID of the last committed micro-batch, if any.
    """

    revision: int
    schema: dict
    parts: Mapping[int, Sequence[BucketPart]]
    changed: Sequence[int] = ()
    batch: int | None = None


@dataclass(frozen=True)
class ManifestStore:
    """A `folder` with one manifest per revision and a latest-version hint to avoid listing them."""

    spark: SparkSession
    folder: str

    def of(self, revision: int) -> Manifest | None:
        """Return the manifest of a revision, or None if it does not exist."""
        if (text := read_text(self.spark, self.path_of(revision))) is None:
            return None
        manifest = Manifest(**json.loads(text))
        parts = {
            int(bucket): [BucketPart(*part) for part in raw_parts]
            for bucket, raw_parts in manifest.parts.items()
        }
        return manifest._replace(parts=parts)

    def latest(self) -> Manifest | None:
        """Return the latest manifest, even if a crash left the hint file stale or truncated."""
        try:
            manifest = self.of(
                int(read_text(self.spark, f"{self.folder}/latest") or "")
            )
        except (ValueError, Py4JJavaError):
            manifest = None
        manifest = manifest or self.of(max(self.revisions(), default=0))
        while manifest and (next_manifest := self.of(manifest.revision + 1)):
            manifest = next_manifest
        return manifest

    def add(self, manifest: Manifest) -> None:
        """Commit a revision atomically, failing if another writer has already committed it."""
        create_text_atomically(
            self.spark, self.path_of(manifest.revision), json.dumps(manifest._asdict())
        )
        write_text(self.spark, f"{self.folder}/latest", str(manifest.revision))

    def revisions(self) -> list[int]:
        """List the committed revisions in ascending order."""
        file_names = list_matching_paths(self.spark, self.folder, "[0-9]*.json")
        return sorted(int(name.removesuffix(".json")) for name in file_names)

    def path_of(self, revision: int) -> str:
        """Return the path of a revision's manifest file."""
        return f"{self.folder}/{revision:08d}.json"


def modulus_of(bucket: int) -> int:
    """Return a bucket's hash modulus: the largest power of two that does not exceed its ID."""
    return 1 << bucket.bit_length() - 1


def split(bucket: int, min_buckets: int) -> list[int]:
    """Split a bucket into at least `min_buckets` and return their IDs. Bucket 1 covers all keys."""
    modulus = modulus_of(bucket)
    new_modulus = modulus << (min_buckets - 1).bit_length()
    return list(range(new_modulus + bucket - modulus, 2 * new_modulus, modulus))
