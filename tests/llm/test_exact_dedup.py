"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import cuckoo, digest_index, exact_dedup, queries, queries_sql
from marketloom.llm.cuckoo import (
    DIGEST_DTYPE,
    CuckooFilter,
    candidate_slots,
    compute_tags,
)
from marketloom.llm.digest_index import DigestIndex
from marketloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from marketloom.operators import skew
from marketloom.runtime import checkpointed
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, count_distinct_rows, make_documents_df


def digests(numbers):
    return np.frombuffer(
        b"".join(sha256(b"%d" % number).digest() for number in numbers), DIGEST_DTYPE
    )


def make_unit_counts(numbers):
    return digests(numbers), np.ones(len(numbers), np.int64)


def reference_dedup_report(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        groups.setdefault(content, []).append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (member[2], min(members)[2], len(members), rank == 0, sha256(content).digest())
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.tuples(st.booleans(), st.lists(st.integers(0, 99), max_size=60)), max_size=8
    )
)
def test_filter_counts_match_multiset(operations):
    cuckoo_filter, expected = CuckooFilter.empty(), Counter()
    for is_insert, numbers in operations:
        (cuckoo_filter.insert if is_insert else cuckoo_filter.delete)(
            *make_unit_counts(numbers)
        )
        expected = (
            expected + Counter(numbers) if is_insert else expected - Counter(numbers)
        )
        cuckoo_filter = CuckooFilter.from_row(cuckoo_filter.to_row())
    slots = cuckoo_filter.find(digests(range(100)))
    assert {
        i: cuckoo_filter.copies[slot] for i, slot in enumerate(slots) if slot >= 0
    } == expected


@pytest.mark.parametrize("kicks", [3, cuckoo.MAX_KICKS])
def test_overflow_preserves_digests_and_tag_collisions_are_rare(monkeypatch, kicks):
    monkeypatch.setattr(cuckoo, "MAX_KICKS", kicks)
    cuckoo_filter = CuckooFilter.empty()
    absent_digests = digests(range(-50_000, 0))
    for start in range(0, 14_000, 1000):
        cuckoo_filter.insert(*make_unit_counts(range(start, start + 1000)))
    tag_hits = (
        cuckoo_filter.tags[candidate_slots(absent_digests, cuckoo_filter.buckets)]
        == compute_tags(absent_digests)[:, None]
    )

    assert (cuckoo_filter.buckets == 4096) == (kicks > 3)
    assert (cuckoo_filter.find(digests(range(14_000))) >= 0).all()
    assert tag_hits.sum() < 20 and (cuckoo_filter.find(absent_digests) < 0).all()


def test_index_tracks_inserts_and_deletes(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_SHARD", 10)

    def make_docs(numbers):
        return make_documents_df(
            spark, [(number, f" {number}\n") for number in numbers]
        )

    initial_index = DigestIndex.of(make_docs(range(30)))
    index = initial_index.insert(make_docs(range(20, 120))).delete(
        make_docs([*range(25), 999])
    )

    assert index.shards > initial_index.shards
    expected = Counter([*range(20, 120), *range(25, 30)])
    assert dict(index.live().collect()) == {
        digests([n]).tobytes(): count for n, count in expected.items()
    }
    assert count_distinct_rows(
        index.probe(make_docs(range(130))).filter("hit"), "doc_id"
    ) == Counter(zip(expected))


@pytest.fixture(params=[0, skew.MAX_BROADCAST_ROWS], ids=["joined", "broadcast"])
def either_fetch(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", request.param)


@pytest.mark.parametrize(
    ("operator", "scans"), [(exact_duplicates, 2), (drop_exact_duplicates, 3)]
)
def test_hashes_and_probes_once_with_either_join_strategy(
    odd_docs, either_fetch, monkeypatch, capsys, operator, scans
):
    for module in (exact_dedup, digest_index):
        monkeypatch.setattr(
            module, "checkpointed", lambda df: df.explain() or checkpointed(df)
        )
    operator(odd_docs).explain()
    plans = capsys.readouterr().out
    assert (plans.count("FileScan"), plans.count("ArrowEvalPython")) == (scans, 1)
    assert len(re.findall(r"FlatMapCoGroupsInArrow .* probe\(", plans)) == 1


def test_deduplicates_edge_case_rows(odd_docs, either_fetch):
    expected = reference_dedup_report(EDGE_CASE_ROWS)
    assert count_distinct_rows(exact_duplicates(odd_docs)) == expected
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert count_distinct_rows(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        digest_index, "_digests", lambda texts: [bytes(32)] * len(texts)
    )
    docs_df = make_documents_df(
        spark, [(1, "a b"), (2, "ab"), (3, "ba"), (4, "b  a"), (5, "c")]
    )
    assert dict(
        count_distinct_rows(exact_duplicates(docs_df), "doc_id", "keep_id").keys()
    ) == {1: 1, 2: 1, 3: 4, 4: 4, 5: 5}


def test_handles_skewed_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_SHARD", 1000)
    docs_df = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 2 = 1, 'same', string(id)) text"
    )
    actual = count_distinct_rows(
        exact_duplicates(docs_df).selectExpr(
            "group_size", "kept", "keep_id IN (doc_id, 1)"
        )
    )
    assert actual == {
        (1, True, True): 10_000,
        (10_000, True, True): 1,
        (10_000, False, True): 9999,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert exact_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir), expected)
