"""Tests for the toxic span tagger: exact marginals and held-out accuracy. The insults are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.crf import compute_marginals
from marketloom.llm.token_labels import derive_token_labels
from marketloom.llm.toxicity import ToxicityTagger, drop_toxic, toxic_spans
from tests.compare import run_sql_to_pandas
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_distinct_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["zorkface", "quibbler", "vexwit", "kludge"]


def generate_toxic_text(seed):
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for position, length in ((10, 3), (40, 1)):
        words[position:position] = rng.sample(INSULTS, length)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 60))
        for i in range(400)
    ]
    rows += [(i, generate_toxic_text(0) + " bystander") for i in range(400, 600, 4)] + [
        (600, None)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    return derive_token_labels(
        with_conflicting_columns(make_documents_df(spark, rows)), labels
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return ToxicityTagger.fit(labelled)


@pytest.mark.parametrize("length", [0, 1, 2, 7, 12])
@pytest.mark.parametrize("coupling", [-3.0, 2.5])
def test_marginals_match_brute_force(length, coupling):
    emissions = np.random.default_rng(length).normal(0, 3, length)
    has_previous = ~np.isin(np.arange(length), [0, 4, 5])
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags * np.roll(tags, 1, axis=1) * has_previous
    weights = np.exp(tags @ emissions + coupling * pairs.sum(axis=1))
    expected = [weights @ indicators / weights.sum() for indicators in (tags, pairs)]
    np.testing.assert_allclose(
        compute_marginals(emissions, has_previous, coupling), expected, atol=1e-12
    )


def test_marginals_are_stable_for_long_chain_with_extreme_scores():
    emissions = np.repeat([500.0, -500.0], 100_000)
    token_marginals, _ = compute_marginals(emissions, np.arange(200_000) > 0, 8.0)
    np.testing.assert_allclose(token_marginals, emissions > 0, atol=1e-9)


def test_token_labels_tag_only_insults_despite_duplicate_documents(labelled):
    pairs = labelled.selectExpr("inline(arrays_zip(tokens, tags))").distinct().collect()
    assert {token for token, tag in pairs if tag} == set(INSULTS)
    assert not {token for token, tag in pairs if not tag} & set(INSULTS)


def test_spans_use_code_point_offsets_and_cover_long_texts(spark, tagger):
    texts = [
        "😀 İ Zorkface, VEXWIT!",
        "kludge",
        "anbe",
        f"{LONG_TEXT} {generate_toxic_text(999)}",
    ]
    rows = sorted(
        toxic_spans(make_documents_df(spark, list(enumerate(texts))), tagger).collect()
    )
    span_texts = [
        [text[start:end] for start, end, _ in row.spans]
        for text, row in zip(texts, rows)
    ]
    assert span_texts[:3] == [["Zorkface, VEXWIT"], ["kludge"], []]
    assert [set(span.split()) <= set(INSULTS) for span in span_texts[3]] == [True, True]
    assert [row.score >= 0.7 for row in rows] == [True, True, False, True]
    assert tagger.weights[-1] > 0


def test_edge_case_rows_are_not_toxic(odd_docs, tagger):
    scored_df = toxic_spans(odd_docs, tagger).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.01"
    )
    assert count_distinct_rows(scored_df) == Counter(
        (doc_id, True) for doc_id, *_ in EDGE_CASE_ROWS
    )
    filtered_df = drop_toxic(odd_docs, tagger)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        odd_docs.dtypes,
        len(EDGE_CASE_ROWS),
    )


def test_tagger_without_valid_training_rows_flags_nothing(spark, no_docs):
    invalid_rows = [
        ([], []),
        (None, None),
        (["kludge"], [1, 1]),
        (["kludge", None], [1, 1]),
    ]
    untrained_tagger = ToxicityTagger.fit(
        spark.createDataFrame(invalid_rows, ["tokens", "tags"])
    )
    assert toxic_spans(no_docs, untrained_tagger).isEmpty()
    assert (
        toxic_spans(make_documents_df(spark, [(1, "kludge")]), untrained_tagger)
        .first()
        .score
        < 0.01
    )


def test_toxicity_query_is_accurate_on_held_out_documents(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(run_sql_to_pandas("FROM labels", data_dir))
    flag_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    assert flag_rate_by_label[1] > 0.75 and flag_rate_by_label[0] < 0.02
