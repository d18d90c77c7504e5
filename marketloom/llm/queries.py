"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import (
    exact_dedup,
    infilling,
    mixing,
    packing,
    quality,
    repetition,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from marketloom.llm.corpus import read_corpus_table, text_or_empty
from marketloom.llm.token_labels import derive_token_labels
from marketloom.llm.url_rules import ALLOW, BLOCK, SiteRule

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.5
# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
# Allow and block rules: verdict, host and path prefix.
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group id."""
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts adjacent.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    docs = _read_documents(spark, data_dir)
    text_hash = F.xxhash64(text_or_empty())
    return sharding.assign_shards(
        docs, sharding.ShardingSettings(NUM_SHARDS), text_hash
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return repetition.repetition_report(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    groups = exact_dedup.exact_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `SITE_RULES`, falling back to rules mined from the matched pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    mined_rules = url_rules.mine_url_rules(
        url_rules.classify_urls(pages, SITE_RULES, default=None)
    )
    return url_rules.classify_urls(pages, SITE_RULES, mined_rules).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and list its toxic spans as ``start:end`` offsets."""
    tagged = toxicity.toxic_spans(
        _read_documents(spark, data_dir), train_toxicity_tagger(spark, data_dir)
    )
    spans = _format_spans(F.col("spans"), "start", "end")
    return tagged.select(
        *_prediction_columns(toxicity.TOXICITY_THRESHOLD), spans.alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality."""
    docs = _read_documents(spark, data_dir)
    model = quality.QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return quality.quality_scores(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words."""
    return packing.pack_documents(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with sources weighted 1, 2 and 3 round-robin."""
    docs = _read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, and hash the output and the restored text."""
    examples = infilling.fill_in_middle(_read_documents(spark, data_dir))
    return infilling.restore_texts(examples).drop("output", "restored")


def train_toxicity_tagger(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityTagger:
    """Train the span tagger on the stored documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic")
    return toxicity.ToxicityTagger.fit(
        derive_token_labels(_read_documents(spark, data_dir), labels)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set, which must not be used for training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's `fields` with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
