"""A bucketed Parquet table with atomic upserts whose cost scales with the changed rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.sources.folders import list_matching_paths, get_partition_sizes
from marketloom.sources.manifests import (
    Manifest,
    ManifestStore,
    BucketPart,
    modulus_of,
    split,
)

REVISION_COLUMN = "revision"
DEFAULT_NUM_BUCKETS = 4

_BUCKET_COLUMN = "bucket"
_CHANGES, _SNAPSHOT, _COMPACTED = _WRITES = ("changes", "snapshot", "compacted")
_MAX_MODULUS = 2**24


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed, merge-on-read table with one manifest of active files per revision.

    An upsert writes only its own rows, to a new folder. They become visible once the manifest is
    committed, so an interrupted write leaves the table unchanged. Reads and writes do not need to
    list earlier revisions. The table supports one writer at a time and never deletes files.

    Attributes:
        resolve: merges the rows of several writes, identified by the ``revision`` column, into
            the current rows.
        deleted_if_null: the column in which a null marks the key as deleted (a tombstone).
        compact_every: a bucket is compacted once it has more parts than this. Other buckets are
            not rewritten.
        bucket_by: the key columns hashed to assign a row to a bucket. They must never change.
        buckets: the initial number of buckets, rounded up to a power of two.
        bucket_bytes: the size above which a bucket is split, so the bucket count grows with the
            data.
        retained: the number of recent revisions excluded from `obsolete_paths`.
    """

    spark: SparkSession
    path: str
    resolve: Callable[[DataFrame], DataFrame]
    deleted_if_null: str | None = None
    compact_every: int = 16
    bucket_by: tuple[str, ...] = ()
    buckets: int = DEFAULT_NUM_BUCKETS
    bucket_bytes: int = 64 * 1024 * 1024
    retained: int = 8

    def __post_init__(self) -> None:
        if min(self.compact_every, self.buckets, self.bucket_bytes, self.retained) < 1:
            raise ValueError(
                "compact_every, buckets, bucket_bytes and retained must be positive"
            )

    def exists(self) -> bool:
        """Return whether the table has a committed revision."""
        return self._manifests.latest() is not None

    def manifest(self, revision: int | None = None) -> Manifest:
        """Return the manifest of a revision, by default the latest."""
        manifest = (
            self._manifests.latest()
            if revision is None
            else self._manifests.of(revision)
        )
        if not manifest:
            raise FileNotFoundError(f"no such revision is complete under {self.path}")
        return manifest

    def read(self, revision: int | None = None) -> DataFrame:
        """Return the rows as of a revision, by default the latest."""
        manifest = self.manifest(revision)
        return self._current(manifest, manifest.parts)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys` on `bucket_by`, reading only their buckets."""
        manifest = self.manifest()
        schema = _parse_schema(manifest)
        keys = keys.select(
            *(F.col(name).cast(schema[name].dataType) for name in self.bucket_by)
        )
        bucket_ids = keys.agg(
            F.collect_set(self._bucket_among(manifest.parts))
        ).first()[0]
        return self._current(manifest, bucket_ids).join(
            keys, list(self.bucket_by), "left_semi"
        )

    def versions(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged row versions in `buckets` (default: all), reading no other files."""
        manifest = self.manifest()
        return self._parts(manifest, manifest.parts if buckets is None else buckets)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit `changes`, which must have one row per key, as the next revision.

        Streaming callers pass `batch_id` for idempotency. A replay of the last committed batch is
        still evaluated, because the stream's state store requires it, but nothing is written.
        """
        previous = self._manifests.latest() or self._blank(changes)
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in _parse_schema(previous)
        }
        if dict(_with_revision(changes, 0).dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {changes.dtypes}"
            )
        if batch_id is not None and batch_id == previous.batch:
            changes.write.format("noop").mode("append").save()
        else:
            last_batch_id = previous.batch if batch_id is None else batch_id
            self._commit(previous._replace(batch=last_batch_id), changes, _CHANGES)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from it. Buckets are preserved."""
        empty_manifest = self._blank(rows)
        if previous := self._manifests.latest():
            empty_manifest = previous._replace(
                schema=empty_manifest.schema, parts=dict.fromkeys(previous.parts, ())
            )
        self._commit(empty_manifest, rows, _SNAPSHOT)

    def obsolete_paths(self) -> list[str]:
        """List the paths that no retained revision references, for the table's owner to delete.

        These are expired manifests, superseded parts and orphan files from interrupted writes.
        """
        revisions = self._manifests.revisions()
        referenced_paths = {
            _get_part_path(part, bucket)
            for revision in revisions[-self.retained :]
            for bucket, parts in self.manifest(revision).parts.items()
            for part in parts
        }
        referenced_writes = {folder.split("/")[0] for folder in referenced_paths}
        latest_revision = max(revisions, default=-1)
        obsolete = []
        for name in list_matching_paths(
            self.spark, self.path, f"{{{','.join(_WRITES)}}}-[0-9]*-*"
        ):
            if name in referenced_writes:
                folders = list_matching_paths(
                    self.spark, self.path, f"{name}/{_BUCKET_COLUMN}=*"
                )
                obsolete += [
                    folder for folder in folders if folder not in referenced_paths
                ]
            elif int(name.split("-")[1]) <= latest_revision:
                obsolete.append(name)
        expired_manifests = map(self._manifests.path_of, revisions[: -self.retained])
        return [*expired_manifests, *(f"{self.path}/{name}" for name in obsolete)]

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, f"{self.path}/manifests")

    def _blank(self, rows: DataFrame) -> Manifest:
        """Return the initial manifest of an empty table with the schema of `rows`."""
        buckets = split(1, self.buckets if self.bucket_by else 1)
        return Manifest(
            -1, _with_revision(rows, 0).schema.jsonValue(), dict.fromkeys(buckets, ())
        )

    def _commit(self, previous: Manifest, rows: DataFrame, write_type: str) -> None:
        revision = previous.revision + 1
        new_parts = self._write(
            _with_revision(rows, revision), write_type, revision, previous.parts
        )
        updated_parts = {
            bucket: [*previous.parts[bucket], *parts]
            for bucket, parts in new_parts.items()
        }
        manifest = previous._replace(
            revision=revision,
            parts=previous.parts | updated_parts,
            changed=[*updated_parts],
        )
        buckets_to_compact = [
            bucket for bucket, parts in updated_parts.items() if self._is_worn(parts)
        ]
        self._manifests.add(
            self._rewritten(manifest, buckets_to_compact)
            if buckets_to_compact
            else manifest
        )

    def _is_worn(self, parts: Sequence[BucketPart]) -> bool:
        """Return whether a bucket needs compaction because of its part count or size.

        A hot key can keep a bucket oversized, so a split is retried only once its size has doubled.
        """
        compacted_size = parts[0].size if parts[0].name.startswith(_COMPACTED) else 0
        size_limit = (
            self.bucket_bytes
            if compacted_size <= self.bucket_bytes
            else 2 * compacted_size
        )
        return (
            len(parts) > self.compact_every
            or bool(self.bucket_by)
            and _sum_part_sizes(parts) > size_limit
        )

    def _rewritten(self, manifest: Manifest, buckets: Collection[int]) -> Manifest:
        """Compact `buckets`, splitting oversized ones into buckets of about half the size limit."""
        target_buckets = []
        for bucket in buckets:
            size_ratio = _sum_part_sizes(manifest.parts[bucket]) / self.bucket_bytes
            num_splits = (
                math.ceil(2 * size_ratio) if self.bucket_by and size_ratio > 1 else 1
            )
            target_buckets += split(
                bucket, min(num_splits, _MAX_MODULUS // modulus_of(bucket))
            )
        rows = self._resolved(manifest, buckets)
        new_parts = self._write(rows, _COMPACTED, manifest.revision, target_buckets)
        unchanged_parts = {
            bucket: manifest.parts[bucket] for bucket in manifest.parts.keys() - buckets
        }
        changed_buckets = sorted(
            set(manifest.changed).difference(buckets).union(new_parts)
        )
        return manifest._replace(
            parts=unchanged_parts | dict.fromkeys(target_buckets, ()) | new_parts,
            changed=changed_buckets,
        )

    def _write(
        self, rows: DataFrame, write_type: str, revision: int, buckets: Collection[int]
    ) -> dict[int, list[BucketPart]]:
        name = f"{write_type}-{revision:08d}-{uuid.uuid4().hex[:8]}"
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, self._bucket_among(buckets))
        if len(buckets) > 1:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(f"{self.path}/{name}")
        sizes = get_partition_sizes(self.spark, f"{self.path}/{name}", _BUCKET_COLUMN)
        return {
            bucket: [BucketPart(name, size)] for bucket, size in sorted(sizes.items())
        }

    def _bucket_among(self, buckets: Iterable[int]) -> Column:
        """Return each row's bucket ID, trying the moduli of `buckets` in ascending order."""
        key_sql = ", ".join(f"`{name}`" for name in self.bucket_by) or "0"
        candidates = []
        for modulus, bucket_ids in groupby(sorted(buckets), modulus_of):
            bucket_sql = f"int({modulus} + pmod(xxhash64({key_sql}), {modulus}))"
            candidates.append(
                f"if({bucket_sql} IN ({', '.join(map(str, bucket_ids))}), {bucket_sql}, NULL)"
            )
        return F.expr(f"coalesce({', '.join([*candidates[:-1], bucket_sql])})")

    def _parts(self, manifest: Manifest, buckets: Iterable[int]) -> DataFrame:
        folders = [
            _get_part_path(part, bucket)
            for bucket in buckets
            for part in manifest.parts[bucket]
        ]
        reader = self.spark.read.schema(_parse_schema(manifest))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _resolved(self, manifest: Manifest, buckets: Collection[int]) -> DataFrame:
        """Read `buckets` and merge row versions. Single-part buckets need no merge or shuffle."""
        multipart_buckets = {
            bucket for bucket in buckets if len(manifest.parts[bucket]) > 1
        }
        single_part_df = self._parts(manifest, set(buckets) - multipart_buckets)
        if not multipart_buckets:
            return single_part_df
        resolved_df = self.resolve(self._parts(manifest, multipart_buckets))
        if REVISION_COLUMN not in resolved_df.columns:
            resolved_df = _with_revision(resolved_df, manifest.revision)
        return single_part_df.unionByName(resolved_df)

    def _current(self, manifest: Manifest, buckets: Collection[int]) -> DataFrame:
        rows = self._resolved(manifest, buckets).drop(REVISION_COLUMN)
        return (
            rows.dropna(subset=self.deleted_if_null) if self.deleted_if_null else rows
        )


def _parse_schema(manifest: Manifest) -> StructType:
    return StructType.fromJson(manifest.schema)


def _with_revision(rows: DataFrame, revision: int) -> DataFrame:
    return rows.withColumn(REVISION_COLUMN, F.lit(revision).cast("bigint"))


def _get_part_path(part: BucketPart, bucket: int) -> str:
    return f"{part.name}/{_BUCKET_COLUMN}={bucket}"


def _sum_part_sizes(parts: Iterable[BucketPart]) -> int:
    return sum(part.size for part in parts)
