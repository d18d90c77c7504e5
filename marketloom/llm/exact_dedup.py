"""Exact deduplication of texts that are identical after removing whitespace.

Each text is hashed once, and the digests are inserted into a cuckoo filter index that counts
occurrences. Each row's digest is then probed against its shard's filter of repeated digests. A miss
is guaranteed to be unique. For hits, the texts are joined back by key and compared in full, so
neither a false positive nor a hash collision can merge different texts. The remaining texts are
shuffled only if there are too many hit keys to broadcast.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import (
    WHITESPACE_PATTERN,
    document_key,
    deduplicate_by_key,
    text_or_empty,
    wrap_rows,
)
from marketloom.llm.digest_index import DigestIndex, compute_digests
from marketloom.operators.skew import lookup, salted
from marketloom.runtime import checkpointed


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    In each duplicate group, the row with the most code points is kept, with ties broken by smallest
    id (nulls last). Null, empty and whitespace-only texts are treated as equal, and long texts are
    compared in full. Identical rows are all returned and counted, but only one is marked as kept.
    Extra columns are ignored, and empty input produces empty output.
    """
    probed = _probe_duplicates(docs)
    candidates, _ = _split_hits_and_misses(docs.select("doc_id", "text"), probed)
    hits = checkpointed(
        candidates.select("row.*", "digest").select(
            "doc_id",
            "digest",
            F.length(text_or_empty()).alias("length"),
            _remove_whitespace(text_or_empty()).alias("content"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    groups = hits.groupBy("digest", "content").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min(struct(-length, doc_id IS NULL, doc_id, row_no)) AS keeper"),
    )
    hits, groups = salted(hits, groups, ["digest"], ["row_no"])
    verified = hits.hint("merge").join(groups, ["digest", "_salt", "content"])
    unique_docs = probed.filter("NOT hit").selectExpr(
        "key.doc_id", "key.doc_id", "1L", "true", "digest"
    )
    return verified.selectExpr(
        "doc_id",
        "keeper.doc_id keep_id",
        "group_size",
        "row_no = keeper.row_no kept",
        "digest",
    ).union(unique_docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, retaining the row per group that `exact_duplicates` marks as kept."""
    hits, misses = _split_hits_and_misses(docs, _probe_duplicates(docs))
    text = F.coalesce("row.text", F.lit(""))
    normalized = hits.select("row", _remove_whitespace(text).alias("content"))
    deduplicated = deduplicate_by_key(
        normalized, ["content"], -F.length(text), F.asc_nulls_last("row.doc_id")
    )
    return misses.select("row.*").union(deduplicated.select("row.*"))


def _probe_duplicates(docs: DataFrame) -> DataFrame:
    entries = checkpointed(compute_digests(docs))
    return checkpointed(
        DigestIndex.of_entries(entries).repeated().probe_entries(entries)
    )


def _split_hits_and_misses(
    docs: DataFrame, probed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Wrap `docs` with `wrap_rows` and split them into hits (with their digest) and misses."""
    wrapped = wrap_rows(docs, key=document_key(), lane=F.spark_partition_id())
    hit_keys = checkpointed(probed.filter("hit").select("key", "digest").distinct())
    join_hit_keys = partial(
        lookup, wrapped, hit_keys, hit_keys.count(), ["key"], ["lane"], tally=probed
    )
    return join_hit_keys("inner"), join_hit_keys("left_anti")


def _remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")
