"""A distributed index of the texts currently in a corpus, with one cuckoo filter per shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import map_texts
from marketloom.llm.corpus import WHITESPACE_BYTES, document_key
from marketloom.llm.cuckoo import (
    DIGEST_DTYPE,
    SLOTS_PER_BUCKET,
    CuckooFilter,
    candidate_slots,
    compute_tags,
)
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed, get_partition_count

DIGESTS_PER_SHARD = 100_000

_FILTERS_SCHEMA = (
    "shard int, entries bigint, tags binary, digests binary, copies binary"
)
_COPIES_SCHEMA = "digest binary, copies bigint"

FilterUpdateFn = Callable[[CuckooFilter, np.ndarray, np.ndarray], None]


@dataclass(frozen=True, eq=False)
class DigestIndex:
    """Counts of live documents, keyed by the SHA-256 of their text with whitespace removed.

    Null text is treated as empty. `filters` is a regular DataFrame with one row per shard in use,
    and can be saved and loaded like any other. The index is immutable: updates return a new one.
    """

    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_rows: int = 0) -> DigestIndex:
        """Return an empty index with enough shards for `expected_rows`."""
        num_shards = max(
            get_partition_count(spark), math.ceil(expected_rows / DIGESTS_PER_SHARD)
        )
        return cls(spark.createDataFrame([], _FILTERS_SCHEMA).limit(0), num_shards)

    @classmethod
    def of(cls, docs: DataFrame) -> DigestIndex:
        """Build an index from every row of `docs`."""
        return cls.of_entries(checkpointed(compute_digests(docs)))

    @classmethod
    def of_entries(cls, entries: DataFrame) -> DigestIndex:
        """Index the output of `compute_digests`. It is read twice, so checkpoint it first."""
        index = cls.empty(entries.sparkSession, entries.count())
        return index._changed(_count_by_digest(entries), CuckooFilter.insert)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Add every row of `docs`, resharding first if the index would exceed its capacity."""
        index = self
        expected_entries = (
            self.filters.agg(F.sum("entries")).first()[0] or 0
        ) + docs.count()
        if expected_entries > self.shards * DIGESTS_PER_SHARD:
            resized = self.empty(docs.sparkSession, 2 * expected_entries)
            index = resized._changed(self.live(), CuckooFilter.insert)
        return index._changed(
            _count_by_digest(compute_digests(docs)), CuckooFilter.insert
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Remove one copy per row of `docs`. A text stays indexed until its count reaches zero."""
        return self._changed(
            _count_by_digest(compute_digests(docs)), CuckooFilter.delete
        )

    def live(self) -> DataFrame:
        """Return each indexed ``digest`` with its number of ``copies``."""

        def extract_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, cuckoo in _deserialize_filters(batches):
                digests, copies = cuckoo.live()
                digest_bytes = pa.array(digests.view("V32").tolist(), pa.binary())
                yield pa.record_batch({"digest": digest_bytes, "copies": copies})

        return self.filters.mapInArrow(extract_entries, _COPIES_SCHEMA)

    def repeated(self) -> DigestIndex:
        """Return a much smaller index containing only the texts with more than one copy."""

        def keep_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, cuckoo in _deserialize_filters(batches):
                digests, copies = cuckoo.live()
                duplicate_filter = CuckooFilter.empty()
                duplicate_filter.insert(digests[copies > 1], copies[copies > 1])
                yield _serialize_filter(shard, duplicate_filter)

        return DigestIndex(
            checkpointed(self.filters.mapInArrow(keep_duplicates, _FILTERS_SCHEMA)),
            self.shards,
        )

    def probe(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``digest`` and ``hit`` per row; ``hit`` is true for indexed texts.

        Only the filters' tags are checked, so the false positive rate is about 1 in 10,000.
        """
        probed = self.probe_entries(checkpointed(compute_digests(docs)))
        return probed.select("key.doc_id", "digest", "hit")

    def probe_entries(self, entries: DataFrame) -> DataFrame:
        """Add a ``hit`` column to the checkpointed output of `compute_digests`.

        Each distinct digest is shuffled to its shard only once, however often its text occurs.
        """

        def probe_shard(queries: pa.Table, stored: pa.Table) -> pa.Table:
            digests = _digests_to_numpy(queries["digest"])
            hit = np.zeros(len(queries), bool)
            for tag_bytes in stored["tags"].to_pylist():
                tags = np.frombuffer(tag_bytes, np.uint16)
                slots = candidate_slots(digests, len(tags) // SLOTS_PER_BUCKET)
                hit = (tags[slots] == compute_tags(digests)[:, None]).any(axis=1)
            return pa.table({"digest": queries["digest"], "hit": hit}).filter(hit)

        queries_by_shard = self._with_shard(
            entries.select("digest").distinct()
        ).groupBy("shard")
        tags_by_shard = self.filters.select("shard", "tags").groupBy("shard")
        hits = checkpointed(
            queries_by_shard.cogroup(tags_by_shard).applyInArrow(
                probe_shard, "digest binary, hit boolean"
            )
        )
        with_partition_id = entries.withColumn("lane", F.spark_partition_id())
        joined = lookup(with_partition_id, hits, hits.count(), ["digest"], ["lane"])
        return joined.selectExpr("key", "digest", "hit IS NOT NULL AS hit")

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        shard_expr = (
            f"int(bigint(conv(hex(substr(digest, 1, 4)), 16, 10)) % {self.shards})"
        )
        return rows.withColumn("shard", F.expr(shard_expr))

    def _changed(
        self, digest_counts: DataFrame, update_fn: FilterUpdateFn
    ) -> DigestIndex:
        """Apply `update_fn` to each shard's filter, passing the digest counts for that shard."""

        def update_shard(key: tuple, updates: pa.Table, stored: pa.Table) -> pa.Table:
            cuckoo = next(
                map(CuckooFilter.from_row, stored.to_pylist()), CuckooFilter.empty()
            )
            update_fn(
                cuckoo,
                _digests_to_numpy(updates["digest"]),
                np.asarray(updates["copies"], np.int64),
            )
            return pa.table(_serialize_filter(key[0].as_py(), cuckoo))

        counts_by_shard = self._with_shard(digest_counts).groupBy("shard")
        filters = counts_by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            update_shard, _FILTERS_SCHEMA
        )
        return DigestIndex(checkpointed(filters), self.shards)


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `document_key` as ``key``, along with the ``digest`` of its text."""
    digest = map_texts(lambda texts: pa.array(_digests(texts), pa.binary()), "binary")
    return docs.select(document_key().alias("key"), digest.alias("digest"))


def _digests(texts: pa.Array) -> list[bytes]:
    return [
        sha256(text.translate(None, WHITESPACE_BYTES)).digest()
        for text in texts.to_pylist()
    ]


def _digests_to_numpy(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), DIGEST_DTYPE)


def _count_by_digest(entries: DataFrame) -> DataFrame:
    """Count rows per digest. Map-side aggregation keeps the shuffle small for frequent texts."""
    return entries.groupBy("digest").agg(F.count("*").alias("copies"))


def _deserialize_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, CuckooFilter]]:
    for batch in batches:
        for i in range(len(batch)):
            [row] = batch.slice(i, 1).to_pylist()
            yield row["shard"], CuckooFilter.from_row(row)


def _serialize_filter(shard: int, cuckoo: CuckooFilter) -> pa.RecordBatch:
    row = {
        "shard": np.int32(shard),
        "entries": np.count_nonzero(cuckoo.tags),
        **cuckoo.to_row(),
    }
    return pa.RecordBatch.from_pylist([row])
