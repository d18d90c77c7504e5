"""Tests that scoring very long texts in chunks gives the same results with bounded memory."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import batches, quality, toxicity
from marketloom.llm.quality import SubwordSettings, quality_scores
from marketloom.llm.toxicity import toxic_spans
from tests.llm.corpora import LONG_TEXT, make_documents_df
from tests.llm.random_models import BUCKET_BITS, QUALITY_MODEL, TOXICITY_TAGGER

FRAGMENTS = [
    "an ",
    "an ",
    "Élan",
    "x",
    "😀",
    ", ",
    "\n",
    "\x01",
    " " * 30,
    " - - - - - - - - - - ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    return make_documents_df(
        spark, [(i, "".join(rng.choices(FRAGMENTS, k=i))) for i in range(120)]
    )


def use_small_pieces(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 12)
    monkeypatch.setattr(batches, "PIECE_BYTES", 12)


def test_chunking_preserves_toxicity_scores_and_spans(docs, monkeypatch):
    unchunked_rows = sorted(toxic_spans(docs, TOXICITY_TAGGER).collect())
    use_small_pieces(monkeypatch)
    assert sum(len(row.spans) for row in unchunked_rows) > 50
    for actual, expected in zip(
        sorted(toxic_spans(docs, TOXICITY_TAGGER).collect()),
        unchunked_rows,
        strict=True,
    ):
        assert actual.score == pytest.approx(expected.score, rel=1e-9)
        np.testing.assert_allclose(actual.spans, expected.spans, rtol=1e-9)


def test_chunking_preserves_quality_scores_and_training_features(docs, monkeypatch):
    texts = docs.toArrow()["text"].combine_chunks()
    expected_scores = sorted(quality_scores(docs, QUALITY_MODEL).collect())
    expected_bags = [*quality._iter_feature_bags(texts, QUALITY_MODEL.settings)]
    use_small_pieces(monkeypatch)
    np.testing.assert_allclose(
        sorted(quality_scores(docs, QUALITY_MODEL).collect()),
        expected_scores,
        rtol=1e-9,
    )
    np.testing.assert_equal(
        [*quality._iter_feature_bags(texts, QUALITY_MODEL.settings)], expected_bags
    )


@pytest.mark.parametrize(
    "score",
    [
        lambda chunks: toxicity._tag_chunked_text(
            chunks, TOXICITY_TAGGER.weights - 1, BUCKET_BITS
        ),
        lambda chunks: quality._count_features_by_bucket(chunks, SubwordSettings()),
    ],
    ids=["toxicity", "quality"],
)
def test_peak_memory_stays_under_100_mb_for_50_mb_text(score):
    text = pa.py_buffer(f"{LONG_TEXT} ".encode() * 48)
    tracemalloc.start()
    score(batches.split_text_chunks(text))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text) > 50e6 and peak_bytes < 100e6
