"""Tests for spelling variants of synthetic and deliberately misspelt words against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import letter_gram, spelling
from marketloom.llm.letter_gram import EncodedWords, iter_candidate_pairs
from marketloom.llm.spelling import (
    SpellingSettings,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.llm import plain_spelling
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)

PERMISSIVE_SETTINGS = SpellingSettings(min_length=1, min_count=1)


def make_occurrences_df(spark, counts):
    words = pa.table({"word": pa.array(list(Counter(counts).elements()), pa.string())})
    return with_conflicting_columns(spark.createDataFrame(words)).withColumn(
        "n", F.lit("extra")
    )


def collect_spelling_variants(occurrences_df, settings):
    return sorted(
        map(tuple, find_spelling_variants(occurrences_df, settings).collect())
    )


def generate_word_counts(alphabet, lengths, size, stem=""):
    rng = random.Random(1)
    words = (
        stem + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
        for _ in range(size)
    )
    return {word: rng.choice([1, 1, 1, 2, 5, 10, 25, 130]) for word in words}


@pytest.mark.parametrize(
    "counts",
    [
        generate_word_counts("aabé", range(1, 9), 1500),
        generate_word_counts(
            [chr(0x1F600 + i) for i in range(70)] + ["a", "ﬁ"], (1, 2, 3), 900
        ),
    ],
    ids=["dense", "many letters"],
)
def test_variant_groups_match_brute_force(spark, counts):
    assert collect_spelling_variants(
        make_occurrences_df(spark, counts), PERMISSIVE_SETTINGS
    ) == plain_spelling.reference_spelling_variants(counts, 5)


def test_common_stem_blocks_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BLOCK_WORDS", 40)
    counts = generate_word_counts("abc", (4, 5, 6), 900, stem="international")
    vocabulary_df = spark.createDataFrame(
        pa.table({"word": [*counts], "n": [*counts.values()]})
    )
    block_sizes_df = (
        spelling._build_block_entries(vocabulary_df).groupBy("block").count()
    )

    assert block_sizes_df.agg(F.max("count")).first()[0] <= 40
    assert collect_spelling_variants(
        make_occurrences_df(spark, counts), PERMISSIVE_SETTINGS
    ) == plain_spelling.reference_spelling_variants(counts, 5)


def test_variants_resolve_to_root_and_ties_break_alphabetically(spark):
    counts = {
        "colour": 125,
        "dolour": 125,
        "color": 25,
        "colr": 5,
        "olour": 5,
        "cloor": 5,
        "co": 9,
    }
    assert collect_spelling_variants(
        make_occurrences_df(spark, counts | {"colou": 4, None: 9}),
        SpellingSettings(min_length=3),
    ) == [
        ("cloor", None, "cloor", 5, 0, None),
        ("color", "colour", "colour", 25, 2, 125),
        ("colour", None, "colour", 125, 3, None),
        ("colr", "color", "colour", 5, 1, 25),
        ("dolour", None, "dolour", 125, 2, None),
        ("olour", "colour", "colour", 5, 2, 125),
    ]


def test_very_long_words_are_compared_without_truncation(spark):
    half = "ab" * 100_000
    counts = {half + "c" + half: 5, half + half: 1, half + "c" + half[::-1]: 1}
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts), PERMISSIVE_SETTINGS
    )
    assert sorted(variants_df.selectExpr("n", "n_near", "len(root)").collect()) == [
        (1, 0, 400_001),
        (1, 1, 400_001),
        (5, 1, 400_001),
    ]


def test_tiled_search_finds_all_candidate_pairs_per_block(monkeypatch):
    monkeypatch.setattr(letter_gram, "TILE_ROWS", 7)
    monkeypatch.setattr(letter_gram, "TILE_COLUMNS", 11)
    counts = EncodedWords.of(
        list(generate_word_counts("abcd", (3, 4), 200))
    ).letter_counts()
    block_ids = np.sort(np.random.default_rng(1).geometric(0.4, len(counts)))
    is_candidate = (((counts[:, None] - counts) ** 2).sum(axis=2) <= 2) & (
        block_ids[:, None] == block_ids
    )

    actual = [
        pair
        for batch in iter_candidate_pairs(counts, block_ids)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(zip(*np.nonzero(np.triu(is_candidate, 1))))


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    docs_df = make_documents_df(
        spark, [(1, "ÉCOLES, Écoles-normales 123short straßenĀagain")]
    )
    words = [row.word for row in extract_word_occurrences(docs_df).collect()]
    assert words == ["Écoles", "Écoles", "normales", "straßen"]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    words_per_doc = (
        re.findall("[A-Za-zÀ-ÿ]{6,}", text or "") for _, text, _ in EDGE_CASE_ROWS
    )
    counts = Counter(
        word.encode().lower().decode() for words in words_per_doc for word in words
    )
    assert collect_spelling_variants(
        extract_word_occurrences(odd_docs), PERMISSIVE_SETTINGS
    ) == plain_spelling.reference_spelling_variants(counts, 5)
    assert find_spelling_variants(extract_word_occurrences(no_docs)).isEmpty()


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingSettings(dominance=1)
