"""Tests that every token is packed exactly once, into sequences of the lowest-cost capacity."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketloom.llm import queries
from marketloom.llm.packing import (
    PackingSettings,
    best_fit_decreasing,
    pack_documents,
    build_packed_sequences,
)
from tests.compare import run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, count_distinct_rows

COST_BY_CAPACITY = {8: 11.0, 16: 18.0, 32: 40.0}


def assert_valid_packing(pieces_pdf, costs):
    for _, group in pieces_pdf.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == (group.length.cumsum() - group.length).tolist()
        feasible_capacities = [size for size in costs if size >= group.length.sum()]
        assert set(group.capacity) == {min(feasible_capacities, key=costs.get)}


def compute_fill_ratio(pieces_pdf):
    return (
        pieces_pdf.length.sum()
        / pieces_pdf.groupby("sequence_id").capacity.first().sum()
    )


def reference_best_fit(lengths, costs):
    """Assign each of the descending `lengths` to a bin using a linear scan of all open bins."""
    free_space, bins = [], []
    for i, length in enumerate(lengths):
        if max(free_space, default=0) < length:
            cost_per_token = {
                size: costs[size] / min(size, sum(lengths[i:])) for size in costs
            }
            free_space.append(
                min((size for size in costs if size >= length), key=cost_per_token.get)
            )
        bins.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[bins[-1]] -= length
    return bins


def test_opens_cheapest_capacity_and_shrinks_bins_after_packing():
    bins, offsets, capacities = best_fit_decreasing(
        [20, 14, 13, 12, 9, 8, 3, 2], COST_BY_CAPACITY
    )
    assert bins.tolist() == [0, 1, 2, 0, 3, 4, 2, 1]
    assert offsets.tolist() == [0, 0, 0, 20, 0, 0, 13, 14]
    assert capacities.tolist() == [32, 16, 16, 32, 16, 8, 16, 16]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=40))
def test_best_fit_matches_linear_scan_reference(lengths):
    lengths = sorted(lengths, reverse=True)
    assert best_fit_decreasing(lengths, COST_BY_CAPACITY)[
        0
    ].tolist() == reference_best_fit(lengths, COST_BY_CAPACITY)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    pieces_df = pack_documents(odd_docs)
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(odd_docs, pieces_df).collect()
    }
    tokens_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        tokens = tokens_by_doc.setdefault(
            (piece.doc_id, piece.text_hash, piece["copy"]), []
        )
        assert piece.start == len(tokens) and (piece.sequence_id is None) == (
            piece.length == 0
        )
        if piece.length:
            tokens += sequences[piece.sequence_id].tokens[
                piece.offset : piece.offset + piece.length
            ]
    assert all(
        len(sequence.tokens) <= sequence.capacity for sequence in sequences.values()
    )
    assert Counter(
        (key[0], tuple(tokens)) for key, tokens in tokens_by_doc.items()
    ) == Counter(
        (doc_id, tuple(re.findall(r"(?a)\S+", text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    ids_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(NULL) AS text"
    )
    docs_df = ids_df.selectExpr("*", "1 + doc_id % 70 AS n")
    packing_settings = PackingSettings(COST_BY_CAPACITY, block_pieces=500)
    pieces_df = pack_documents(docs_df, packing_settings, F.col("n"))
    pieces_pdf = pieces_df.toPandas()

    assert_valid_packing(pieces_pdf, COST_BY_CAPACITY)
    assert pieces_pdf.length.sum() == docs_df.agg(F.sum("n")).first()[0]
    assert (pieces_pdf[pieces_pdf.doc_id == 0].sequence_id // 2**32).nunique() > 5
    assert count_distinct_rows(
        pack_documents(docs_df.repartition(5), packing_settings, F.col("n"))
    ) == count_distinct_rows(pieces_df)


def test_empty_input_returns_no_rows(no_docs):
    assert build_packed_sequences(no_docs, pack_documents(no_docs)).isEmpty()


def test_settings_require_at_least_one_capacity():
    with pytest.raises(ValueError):
        PackingSettings({})


def test_query_produces_valid_packing_with_high_fill_ratio(spark, data_dir):
    pieces_pdf = queries.packed_pieces(spark, data_dir).toPandas()
    assert_valid_packing(pieces_pdf, PackingSettings().costs)
    assert compute_fill_ratio(pieces_pdf) > 0.98 and pieces_pdf.capacity.nunique() > 1


def test_query_matches_linear_scan_reference(spark, data_dir):
    costs = PackingSettings().costs
    expected_pieces = []
    for doc in run_sql("SELECT doc_id, text FROM documents", data_dir).to_pylist():
        num_words = len(re.findall(r"(?a)\S+", doc["text"] or ""))
        for start in range(0, num_words, max(costs)):
            expected_pieces.append(
                (doc["doc_id"], start, min(num_words - start, max(costs)))
            )
    expected_pieces.sort(key=lambda piece: (-piece[2], piece))
    bins = reference_best_fit([length for *_, length in expected_pieces], costs)

    pieces_df = queries.packed_pieces(spark, data_dir).where("length > 0")
    expected = Counter((*piece, bin_id) for piece, bin_id in zip(expected_pieces, bins))
    assert (
        count_distinct_rows(pieces_df, "doc_id", "start", "length", "sequence_id")
        == expected
    )
