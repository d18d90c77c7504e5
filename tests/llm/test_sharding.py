"""Tests that shards contain every row exactly once, in key order, and are balanced by bytes."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm import queries
from marketloom.llm.sharding import ShardingSettings, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, count_distinct_rows


def assert_balanced(assignments_pdf, settings):
    shard_sizes = (
        assignments_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(settings.shards), fill_value=0)
    )
    max_deviation = (
        settings.tolerance * shard_sizes.mean() + assignments_pdf["size"].max()
    )
    assert shard_sizes.sum() == assignments_pdf["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max_deviation
    for _, slots in assignments_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents with long-tailed sizes, half of which share one source."""
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('x', int(3000 / (1 + pmod(hash(id), 300)))) AS text",
        "if(id % 2 = 0, 'hot', nullif(string(id % 41), '3')) AS source",
    )


def test_hot_key_is_split_across_shards_in_key_order(skewed):
    settings = ShardingSettings(10, range_limit=100)
    assignments_pdf = (
        assign_shards(skewed, settings, F.col("source"))
        .join(skewed, "doc_id")
        .toPandas()
    )
    assert_balanced(assignments_pdf, settings)
    sorted_pdf = assignments_pdf.sort_values(["shard", "slot"]).fillna({"source": ""})
    keys = list(zip(sorted_pdf.source, sorted_pdf.doc_id))
    assert keys == sorted(keys) and len(keys) == 6000
    assert assignments_pdf[assignments_pdf.source == "hot"].shard.nunique() >= 5


def test_assignments_match_global_sort_except_near_boundaries(skewed):
    settings = ShardingSettings(7)
    assignments_pdf = (
        assign_shards(skewed, settings, F.col("doc_id"))
        .toPandas()
        .sort_values("doc_id")
    )
    shard_bytes = assignments_pdf["size"].sum() / settings.shards
    exact_position = assignments_pdf["size"].cumsum() / shard_bytes
    far_from_boundary = (
        abs(exact_position - exact_position.round())
        > settings.tolerance + assignments_pdf["size"].max() / shard_bytes
    )
    assert (
        far_from_boundary.mean() > 0.8
        and (assignments_pdf.shard == exact_position // 1)[far_from_boundary].all()
    )


def test_assignments_are_independent_of_input_partitioning(skewed):
    original_df, repartitioned_df = (
        assign_shards(df, ShardingSettings(3)) for df in (skewed, skewed.repartition(5))
    )
    assert count_distinct_rows(original_df) == count_distinct_rows(repartitioned_df)


def test_edge_case_rows_are_written_to_assigned_shards(spark, odd_docs, tmp_path):
    assignments_df = assign_shards(odd_docs, ShardingSettings(30))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        count_distinct_rows(assignments_df, "doc_id", "size", "text_crc32") == expected
    )
    assert_balanced(assignments_df.drop("doc_id").toPandas(), ShardingSettings(30))

    write_shards(odd_docs, f"{tmp_path}/shards", ShardingSettings(30))
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert written_df.select("row.*").dtypes == odd_docs.dtypes
    assert count_distinct_rows(
        written_df, "row.doc_id", "row.text", "row.source"
    ) == Counter(EDGE_CASE_ROWS)
    assert count_distinct_rows(
        written_df, "row.doc_id", "shard", "slot"
    ) == count_distinct_rows(assignments_df, "doc_id", "shard", "slot")


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, ShardingSettings(4)).isEmpty()


def test_rejects_unsupported_key_type(skewed):
    with pytest.raises(ValueError, match="key"):
        assign_shards(skewed, ShardingSettings(2), F.array("source"))


def test_query_produces_balanced_manifest_without_python_udfs(spark, data_dir, capsys):
    manifest_df = queries.shard_manifest(spark, data_dir)
    manifest_pdf = manifest_df.toPandas()
    assert_balanced(manifest_pdf, ShardingSettings(24))
    assert (
        manifest_pdf.doc_id.is_unique
        and set(manifest_pdf.law) == {"bytes"}
        and manifest_pdf.grown_shard.isna().all()
    )
    manifest_df.explain()
    assert "Python" not in capsys.readouterr().out
