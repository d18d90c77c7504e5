"""Near-duplicate detection using SimHash (Charikar, 2002) and exact Hamming-distance search.

Texts are read once, and only IDs and 64-bit fingerprints are shuffled. Fingerprints are first
deduplicated, then assigned to size-bounded buckets so that every pair within the radius shares a
bucket. Each bucket is searched using bit slicing and emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketloom.llm.batches import map_texts, slice_by_budget
from marketloom.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from marketloom.llm.components import find_connected_components
from marketloom.llm.corpus import document_key, deduplicate_by_key, wrap_rows
from marketloom.llm.expressions import array_literal
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed

_BUCKET_KEY_COLUMNS = ["mask", "masked"]
_FINGERPRINTS_PER_SLICE = 4096


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprint parameters and the maximum Hamming distance (`radius`) for a match.

    Buckets with more than `bucket_limit` fingerprints are split further without losing matches.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_limit: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.radius < 0:
            raise ValueError("shingles need a word, and the radius cannot be negative")
        if self.bucket_limit < 2**self.radius:
            raise ValueError("bucket_limit must be at least 2 ** radius")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of `docs`.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts
    have fingerprint zero and are matched like any other. Long texts are not truncated, and
    duplicate rows are preserved. Rows with a null ID are matched as usual, but ``component_id`` is
    null only if every ID in the component is null.
    Extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = checkpointed(
        docs.select("doc_id", fingerprint(settings).alias("fingerprint"))
    )
    components = _find_duplicate_components(fingerprints, settings)
    joined_df = lookup(
        fingerprints, components, components.count(), ["fingerprint"], ["doc_id"]
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the smallest ID.

    Null IDs sort last, and duplicate rows are reduced to one. Rows are selected by ID, so the texts
    are only joined to the keys to drop, and are shuffled only if those are too many to broadcast.
    """
    fingerprints = checkpointed(
        docs.select(
            document_key().alias("key"), fingerprint(settings).alias("fingerprint")
        )
    )
    components = _find_duplicate_components(
        fingerprints.select("key.doc_id", "fingerprint"), settings
    )
    members = lookup(
        fingerprints, components, components.count(), ["fingerprint"], ["key"], "inner"
    )
    members = checkpointed(
        members.groupBy("root", "key").agg(F.count("*").alias("copies"))
    )
    min_key_agg = F.expr("min(struct(key.doc_id IS NULL, key, copies)) AS keeper")
    canonical_keys = (
        members.groupBy("root").agg(min_key_agg).select("keeper.key", "keeper.copies")
    )
    keyed_df = wrap_rows(docs, key=document_key(), lane=F.spark_partition_id())

    drop_keys = members.hint("merge").join(
        canonical_keys.filter("copies = 1"), "key", "left_anti"
    )
    drop_keys = checkpointed(drop_keys.select("key"))
    deduped_df = lookup(
        keyed_df, drop_keys, drop_keys.count(), ["key"], ["lane"], "left_anti"
    )
    duplicate_keys = checkpointed(canonical_keys.filter("copies > 1").select("key"))
    if n_duplicate_keys := duplicate_keys.count():
        duplicates_df = lookup(
            keyed_df, duplicate_keys, n_duplicate_keys, ["key"], ["lane"], "left_semi"
        )
        deduped_df = deduped_df.unionByName(deduplicate_by_key(duplicates_df, ["key"]))
    return deduped_df.select("row.*")


def fingerprint(settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as one shingle.
    """
    shingle_words = settings.shingle_words
    seed = settings.seed

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_texts(hash_batch, "bigint")


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within the radius.
    """
    radius = settings.radius

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in slice_by_budget(
                batch[0], batch[0].value_lengths(), _FINGERPRINTS_PER_SLICE
            ):
                members = np.asarray(buckets.flatten())
                sizes = np.asarray(buckets.value_lengths())
                bucket_end = np.repeat(np.cumsum(sizes), sizes)
                pairs = find_hamming_pairs(members.view(np.uint64), bucket_end, radius)
                roots = members[_local_component_roots(len(members), *pairs)]
                is_non_root = roots != members
                yield pa.record_batch(
                    {"one": members[is_non_root], "other": roots[is_non_root]}
                )

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    buckets = (
        _assign_buckets(fingerprints.select("fingerprint"), settings)
        .groupBy(*_BUCKET_KEY_COLUMNS)
        .agg(members)
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(generate_edges, "one bigint, other bigint")


def _find_duplicate_components(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``root`` and ``component_id`` for each fingerprint in a multi-row component."""
    distinct_df = checkpointed(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    )
    roots = find_connected_components(build_fingerprint_edges(distinct_df, settings))
    fingerprint_roots = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    duplicates_df = checkpointed(
        distinct_df.hint("merge")
        .join(fingerprint_roots, "fingerprint", "left")
        .filter("n > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "doc_id", "coalesce(root, fingerprint) AS root")
    )
    component_ids = checkpointed(
        duplicates_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    components = lookup(
        duplicates_df.drop("doc_id"),
        component_ids,
        component_ids.count(),
        ["root"],
        ["fingerprint"],
    )
    return checkpointed(components)


def _assign_buckets(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replicate fingerprints into buckets keyed by a ``mask`` and the bits it selects.

    By the pigeonhole principle, two fingerprints within the radius agree on at least one of
    ``radius + 1`` disjoint sets of bits. The same holds for the unmasked bits of an oversized
    bucket, so it is split recursively. This terminates because the number of unmasked bits bounds
    the number of distinct fingerprints in a bucket.
    """
    members, masks, finalized_dfs = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while True:
        refined_masks = [_refine_mask(mask, settings.radius + 1) for mask in masks]
        mask_index = F.array_position(
            array_literal(masks, "array<bigint>"), F.col("mask")
        ).cast("int")
        child_masks = F.element_at(
            array_literal(refined_masks, "array<array<bigint>>"), mask_index
        )
        members = members.select("fingerprint", F.explode(child_masks).alias("mask"))
        members = members.withColumn("masked", F.expr("fingerprint & mask"))
        bucket_sizes = members.groupBy(*_BUCKET_KEY_COLUMNS).count()
        oversized = checkpointed(
            bucket_sizes.filter(F.col("count") > settings.bucket_limit).drop("count")
        )
        counts_by_mask = dict(oversized.groupBy("mask").count().collect())
        if not (n_oversized := sum(counts_by_mask.values())):
            return reduce(DataFrame.unionByName, finalized_dfs, members)
        join_oversized = partial(
            lookup,
            members,
            oversized,
            n_oversized,
            _BUCKET_KEY_COLUMNS,
            ["fingerprint"],
        )
        finalized_dfs.append(join_oversized("left_anti"))
        members, masks = checkpointed(join_oversized("left_semi")), sorted(
            counts_by_mask
        )


def _refine_mask(mask: int, n_splits: int) -> list[int]:
    """Return `n_splits` masks, each adding an interleaved set of unset bits to a signed `mask`."""
    bit_values = [*(2**bit for bit in range(BITS - 1)), -(2 ** (BITS - 1))]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[offset::n_splits]) for offset in range(n_splits)]


def _local_component_roots(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
