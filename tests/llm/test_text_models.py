"""Tests for toxicity and quality scores: parity with reference implementations and label leakage."""

from __future__ import annotations

import math
import random
import re
import shutil
import zlib
from functools import reduce
from itertools import product

import numpy as np
import pytest

from marketloom.kernels.numeric import mix64
from marketloom.llm import queries
from marketloom.llm.quality import quality_scores
from marketloom.llm.token_labels import STEM_LENGTHS
from marketloom.llm.toxicity import toxic_spans
from tests.compare import assert_same_rows, collect_column, run_sql_to_pandas
from tests.llm.corpora import make_documents_df
from tests.llm.random_models import BUCKET_BITS, QUALITY_MODEL, TOXICITY_TAGGER

# Multipliers for the polynomial rolling hash and the bucket hash, respectively.
BASE = 0x9E3779B97F4A7C15
MIXER = 0xBF58476D1CE4E5B9


def compute_rolling_hash(values):
    return reduce(lambda acc, value: (acc * BASE + value) % 2**64, values)


def word_hash(word):
    return int(mix64(np.uint64([compute_rolling_hash([*map(ord, word[::-1]), 0])]))[0])


def hash_to_bucket(value, feature_type):
    return value * MIXER ** (feature_type + 1) % 2**64 >> 64 - BUCKET_BITS


def windows(values, length):
    return [values[i : i + length] for i in range(len(values) - length + 1)]


def plain_toxicity(text):
    """Compute the reference toxicity score by enumerating all tag sequences."""
    *weights, bias, coupling = TOXICITY_TAGGER.weights.tolist()
    tokens = re.findall(r"[^\W_]+", text.lower())
    emissions = []
    hashes = [0, *map(word_hash, tokens), 0]
    for token, (prev_hash, token_hash, next_hash) in zip(tokens, windows(hashes, 3)):
        features = [
            token_hash,
            *(word_hash(token[:length]) for length in STEM_LENGTHS),
            prev_hash,
            next_hash,
        ]
        emissions.append(
            bias
            + sum(weights[hash_to_bucket(h + 1, i)] for i, h in enumerate(features))
        )
    tags = np.array(list(product([0, 1], repeat=len(tokens))))
    odds = np.exp(
        tags @ emissions + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    evidence = ((odds @ tags / odds.sum()) ** 2).sum()
    return evidence**6 / (evidence**6 + (math.log10(len(tokens) + 10) / 2) ** 6)


def plain_quality(text):
    """Compute the reference quality score by averaging n-gram embeddings and applying softmax."""
    *embeddings, output_0, output_1, bias_0, bias_1 = QUALITY_MODEL.weights.tolist()
    words = text.split()
    hashes = [
        1 if word == prev_word else word_hash(word)
        for prev_word, word in zip(["", *words], words)
    ]
    buckets = [
        hash_to_bucket(compute_rolling_hash(ngram), 2 * n)
        for n in (1, 2, 3)
        for ngram in windows(hashes, n)
    ]
    for word, n in product(words, (3, 4, 5)):
        buckets += [
            hash_to_bucket(compute_rolling_hash(map(ord, ngram)), 2 * n + 1)
            for ngram in windows(f" {word} ", n)
        ]
    mean = sum(embeddings[bucket] for bucket in buckets) / max(len(buckets), 1)
    return 1 / (1 + math.exp((output_0 - output_1) * mean + bias_0 - bias_1))


@pytest.mark.parametrize(
    ("scored", "model", "plain"),
    [
        (toxic_spans, TOXICITY_TAGGER, plain_toxicity),
        (quality_scores, QUALITY_MODEL, plain_quality),
    ],
    ids=["toxicity", "quality"],
)
def test_scores_match_brute_force(spark, scored, model, plain):
    rng = random.Random(1)
    fragments = ["an ", "an ", "Élan", "considerable ", "x7", "😀", ",\n"]
    texts = ["".join(rng.choices(fragments, k=i % 13)) for i in range(100)]
    actual = collect_column(
        scored(make_documents_df(spark, list(enumerate(texts))), model),
        "score",
        "doc_id",
    )
    np.testing.assert_allclose(actual, list(map(plain, texts)), rtol=1e-4)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    labels = run_sql_to_pandas("FROM labels", small_dir)
    label_columns = ["quality", "toxic"]
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id]
    labels.loc[held_out, label_columns] = 1 - labels.loc[held_out, label_columns]
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")

    assert any(held_out)
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir), 0)
