"""Tests that cube sampling preserves inclusion probabilities and totals, and mixes meet targets."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from marketloom.llm import cube, queries
from marketloom.llm.corpus import read_corpus_table
from marketloom.llm.mixing import (
    MixingSettings,
    round_robin_weights,
    mix_sources,
    plan_mix,
)
from marketloom.operators import skew
from tests.llm.corpora import EDGE_CASE_ROWS, count_distinct_rows


def reference_targets(sizes, weights, max_copies=3):
    """Allocate all words by weight, capping and redistributing until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in shares
            if shares[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("equal_sizes", [False, True])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(equal_sizes):
    rng = np.random.default_rng(1)
    sizes = (
        np.ones(80) if equal_sizes else np.sort(rng.lognormal(5, 1.5, 80).round())[::-1]
    )
    probs = rng.uniform(0.05, 0.95, 80)
    results = np.array([cube.run_flight_phase(probs, sizes, rng) for _ in range(400)])

    np.testing.assert_allclose(results.sum(axis=1), probs.sum())
    np.testing.assert_allclose(results @ sizes, probs @ sizes)
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= cube.LANDING_UNITS
    assert results.min() == 0 and results.max() == 1
    assert (
        abs(results.mean(axis=0) - probs) < 4 * np.sqrt(probs * (1 - probs) / 400)
    ).all()


def test_landing_phase_balances_word_total_and_preserves_sample_size():
    probs = np.array([1, 0.5, 0.5, 0.5, 0.5, 0])
    sizes = np.array([9.0, 70, 41, 20, 9, 9])
    selected = cube.run_landing_phase(probs, sizes, np.random.default_rng(1))
    assert selected.tolist() in ([1, 1, 0, 0, 1, 0], [1, 0, 1, 1, 0, 0])


@pytest.mark.parametrize("seed", range(5))
def test_landing_phase_minimizes_error_among_subsets_of_valid_size(seed):
    rng = np.random.default_rng(seed)
    probs = rng.uniform(0.05, 0.95, 9)
    sizes = rng.integers(1, 500, 9).astype(float)
    subsets = [
        subset
        for subset in product((0, 1), repeat=9)
        if abs(sum(subset) - probs.sum()) < 1
    ]
    min_error = min(abs((subset - probs) @ sizes) for subset in subsets)
    assert abs(
        (cube.run_landing_phase(probs, sizes, rng) - probs) @ sizes
    ) == pytest.approx(min_error)


def test_cube_sample_preserves_inclusion_probabilities_for_large_source():
    rng = np.random.default_rng(2)
    probs = np.full(120, 0.3)
    sizes = np.sort(rng.lognormal(5, 1, 120).round())[::-1]
    selection_rates = np.mean(
        [cube.cube_sample(probs, sizes, rng, 20) for _ in range(400)], axis=0
    )
    assert abs(selection_rates - probs).max() < 4 * np.sqrt(0.3 * 0.7 / 400)


def test_retries_flight_phase_when_large_unit_is_left_undecided():
    sizes = np.append(
        3000.0, np.sort(np.random.default_rng(1).integers(50, 600, 49))[::-1]
    )
    probs = np.full(50, 0.08)

    def sample_deviations(tolerance):
        rngs = map(np.random.default_rng, range(60))
        return (
            np.array([cube.cube_sample(probs, sizes, rng, tolerance) for rng in rngs])
            - probs
        )

    assert abs(sample_deviations(np.inf) @ sizes).max() > 200
    assert (
        abs(sample_deviations(20) @ sizes).max() <= 20
        and abs(sample_deviations(20).sum(axis=1)).max() < 1 + 1e-9
    )


def test_skewed_source_is_sampled_in_blocks_and_caps_cascade(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + 900 / (3 + pmod(hash(id), 90)))) AS text",
        "CASE WHEN id < 40 THEN 'tiny' WHEN id < 540 THEN 'small' WHEN id < 600 THEN 'unwanted'"
        " WHEN id < 3000 THEN 'hot' END AS source",
    )
    weights = {"tiny": 3.0, "small": 3.0, "hot": 1.0, None: 2.0}
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    plan_df = plan_mix(docs_df, weights_df, MixingSettings(block_documents=100))
    plan_pdf = plan_df.toPandas().fillna({"source": ""})
    sizes = {
        source or None: group.sum()
        for source, group in plan_pdf.groupby("source")["size"]
    }
    targets = reference_targets(sizes, weights) | {"unwanted": 0}

    assert len(plan_pdf) == 4000 and targets["small"] == 3 * sizes["small"]
    for source, group in plan_pdf.groupby("source"):
        target = targets[source or None]
        rate = targets[source or None] / sizes[source or None]
        np.testing.assert_allclose(group.target, target)
        assert abs(group.copies @ group["size"] - target) <= group["size"].max() / 2
        assert abs(group.copies.sum() - rate * len(group)) < 1
        assert (abs(group.copies - rate) < 1).all()
    assert count_distinct_rows(
        plan_mix(
            docs_df.repartition(5), weights_df, MixingSettings(block_documents=100)
        )
    ) == count_distinct_rows(plan_df)


@pytest.mark.parametrize("most_broadcast", [0, skew.MAX_BROADCAST_ROWS])
def test_edge_case_rows_are_replicated_as_planned(
    odd_docs, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    weights_df = round_robin_weights(odd_docs, (1, 2, 3))
    assert dict(weights_df.collect()) == {
        "Books": 1,
        "books": 2,
        "web": 3,
        "émigré": 1,
        None: 2,
    }
    plan_rows = plan_mix(odd_docs, weights_df).collect()
    mixed_df = mix_sources(odd_docs, weights_df)

    assert len(plan_rows) == len(set(EDGE_CASE_ROWS))
    assert all(row.copies <= 3 * bool(row.size) for row in plan_rows)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert count_distinct_rows(mixed_df, "doc_id", "source") == Counter(expected)


def test_texts_are_not_shuffled_when_exceptions_are_few(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    mixed_df = mix_sources(
        docs_df, round_robin_weights(docs_df, queries.SOURCE_WEIGHTS)
    )
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        physical_plan.count("FileScan") == 1
        and "Exchange hashpartitioning" not in physical_plan
    )
    plan_rows = queries.source_mix(spark, data_dir).collect()
    assert count_distinct_rows(mixed_df, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan_rows}
    )


def test_handles_empty_input_and_blank_documents(odd_docs, no_docs):
    assert plan_mix(no_docs, round_robin_weights(no_docs, [1])).isEmpty()
    blank_df = odd_docs.where("doc_id IN (1, 2)")
    assert count_distinct_rows(
        plan_mix(blank_df, round_robin_weights(blank_df, [1])), "target", "copies"
    ) == {(0.0, 0): 2}


def test_query_meets_source_targets(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    source_totals = mix_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    weights = {
        source: 1 + i % 3 for i, source in enumerate(sorted(source_totals.index))
    }
    assert dict(source_totals.target) == pytest.approx(
        reference_targets(dict(source_totals["size"]), weights)
    )
    abs_error = (source_totals.taken - source_totals.target).abs()
    assert (
        abs_error <= mix_pdf.groupby("source")["size"].max() / 2
    ).all() and abs_error.median() < 2
    assert (abs_error <= MixingSettings().tolerance * source_totals.target).all()
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
