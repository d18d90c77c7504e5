"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketloom.llm import queries
from marketloom.llm.bit_slices import find_hamming_pairs
from marketloom.llm.components import find_connected_components
from marketloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from marketloom.operators import skew
from tests.compare import run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_distinct_rows,
    make_documents_df,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.uint64(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return component_by_node


def close(fingerprints, radius=2):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    """Return each row's id, fingerprint and component id."""
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    component_by_fingerprint = components(fingerprints, close(fingerprints))
    docs_with_id = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in docs_with_id
                    if other in component_by_fingerprint[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def generate_fingerprint_cluster(size, num_bit_flips, seed):
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    variants = {
        centre ^ sum(2**b for b in rng.sample(range(64), num_bit_flips))
        for _ in range(size)
    }
    return sorted(variants)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_hamming_pairs_match_brute_force_per_bucket(radius):
    fingerprints = [
        *generate_fingerprint_cluster(90, 1, 1),
        *generate_fingerprint_cluster(150, 2, 1),
        *generate_fingerprint_cluster(60, 5, 1),
        *generate_fingerprint_cluster(9, 1, 1),
    ]
    bucket_sizes = [1, 2, 70, len(fingerprints) - 73]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i, end in enumerate(bucket_ends)
        for j in range(i + 1, end)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(zip(*find_hamming_pairs(np.uint64(fingerprints), bucket_ends, radius)))
        == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    unsigned = [
        *generate_fingerprint_cluster(120, 2, 1),
        *generate_fingerprint_cluster(200, 3, 2),
        *generate_fingerprint_cluster(30, 20, 3),
    ]
    fingerprints = np.uint64(unsigned).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashSettings(bucket_limit=25)
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, close(fingerprints)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["salted", "broadcast"])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    path = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_edge_case_rows_match_reference(odd_docs):
    actual = find_near_duplicates(odd_docs).collect()
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert Counter(unsigned) == Counter(reference_groups(EDGE_CASE_ROWS))


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["salted", "broadcast"])
def test_deduplication_keeps_one_row_per_group(odd_docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [1, 4, 5, 7, 8, 10, 12, 12, None, -(2**63), 2**63 - 1]
    assert count_distinct_rows(deduplicated_df, "doc_id") == Counter(zip(expected))


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(7, 1500).split()
    rows = [(i, " ".join(words[: 1500 - 3 * i])) for i in range(40)]
    expected = reference_groups(rows)
    assert (
        max(
            (a[1] ^ b[1]).bit_count()
            for a in expected
            for b in expected
            if a[2] == b[2]
        )
        > 2
    )
    actual = count_distinct_rows(
        find_near_duplicates(make_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert actual == Counter((doc_id, component) for doc_id, _, component in expected)


def test_empty_input_returns_empty_output(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
    assert drop_near_duplicates(no_docs).isEmpty()


def test_near_duplicate_groups_query_matches_reference(spark, small_dir):
    rows = zip(
        *run_sql("SELECT doc_id, text FROM documents", small_dir).to_pydict().values()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_groups(rows)
    ]
    assert count_distinct_rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == Counter(expected)
