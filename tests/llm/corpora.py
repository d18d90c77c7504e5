"""Synthetic documents: generated text and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "an",
    "be",
    "ca",
    "do",
    "el",
    "fi",
    "gu",
    "ho",
    "in",
    "lé",
    "mo",
    "ra",
    "si",
    "tu",
)
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(SYLLABLES, repeat=size)
]
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "rank",
        "hit",
        "digest",
        "content",
        "found",
        "kept",
        "score",
        "label",
    ),
    *(
        "fingerprint",
        "root",
        "lane",
        "range",
        "shard",
        "slot",
        "copy",
        "copies",
        "count",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate text from random synthetic words, twelve per line."""
    words = random.Random(seed).choices(VOCABULARY, k=num_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\v\f", None),
    (4, "one", "Books"),
    (5, "Two WORDS", "books"),
    (6, "two  words\n", "books"),
    (7, "É 😀 no\u00a0break\u2003space \x00 \x1c İ ß" * 3, "émigré"),
    (8, LONG_TEXT, "web"),
    (9, LONG_TEXT + " tail", "web"),
    (10, generate_text(1), "web"),
    (10, generate_text(1), "web"),
    (11, generate_text(1), None),
    (12, generate_text(2), "books"),
    (12, generate_text(3), "books"),
    (None, generate_text(2), "books"),
    (None, generate_text(4), None),
    (None, None, None),
    (-(2**63), generate_text(5), "web"),
    (2**63 - 1, generate_text(5).upper(), "web"),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that expose name collisions and unsupported column types."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tokens")
    )


def count_distinct_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct tuple of `columns` (default: all columns)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
