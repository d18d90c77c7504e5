"""Corpus table schemas and the text, word and row helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.ordering import top_k
from marketloom.sources.tables import get_table_path

# Words are split on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_CHUNK = 65_536

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, so ids may be null or non-unique."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct so its column names cannot collide with `columns`."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Keep the first row per key in `order_by` order, breaking ties by content hash.

    Expects the output of `wrap_rows`. Each task keeps one row per key before the shuffle, so
    heavily skewed keys are safe.
    """
    content_hash = F.xxhash64(F.col("row").cast("string"))
    return top_k(df, keys, [*order_by, content_hash], 1, "rank").drop("rank")


def replicate_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row `copies` times with a 0-based ``copy`` index, avoiding large arrays."""
    last_index = F.col("_copies") - 1
    with_counts = df.withColumn("_copies", copies.cast("bigint")).filter(
        last_index >= 0
    )
    chunks = with_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_indices = F.sequence(
        "copy", F.least(F.col("copy") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return chunks.withColumn("copy", F.explode(chunk_indices)).drop("_copies")
