"""Derive token-level training labels for a span tagger from document-level labels.

A cue is a word or word stem that is far more frequent in positive (flagged) documents than in
negative ones. Cues identify the tokens responsible for a document's positive label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED
from marketloom.llm.training import drawn_labels, join_labelled_texts
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed

STEM_LENGTHS = (4, 5, 6)

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class CueMiningSettings:
    """Thresholds for mining cues from a sample of up to `documents_per_label` documents per label.

    A cue's rate in positive documents must be at least `min_lift` times its rate in negative ones,
    and the difference must be significant after correcting for multiple comparisons. In at least
    one positive document, its evidence must also reach `min_relative_evidence` times that of the
    document's strongest cue. This excludes words that only co-occur with much stronger cues.
    """

    documents_per_label: int = 4500
    min_lift: float = 20.0
    min_relative_evidence: float = 0.1
    seed: int = SEED


def derive_token_labels(
    docs: DataFrame,
    labels: DataFrame,
    settings: CueMiningSettings = CueMiningSettings(),
) -> DataFrame:
    """Return ``tokens`` and ``tags`` for a sample of the `docs` that have a ``label`` in `labels`.

    A token is tagged 1 if it matches a cue and its document is labelled 1. No cues are found unless
    both labels are present. Null texts have no tokens.
    """
    sample_labels = partial(
        drawn_labels, limit=settings.documents_per_label, seed=settings.seed
    )
    label_sample = sample_labels(labels.filter("int(label) = 1")).union(
        sample_labels(labels.filter("int(label) = 0"))
    )
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    sample = checkpointed(
        join_labelled_texts(docs, label_sample).select("doc_id", "label", tokens)
    )

    candidates = checkpointed(_mine_cue_words(sample, settings.min_lift))
    positive_words = sample.filter("label = 1").selectExpr(
        "doc_id", "explode(array_distinct(tokens)) AS word"
    )
    matches = lookup(
        positive_words, candidates, candidates.count(), ["word"], ["doc_id"], "inner"
    )
    relative_evidence = F.col("evidence") / F.max("evidence").over(
        Window.partitionBy("doc_id")
    )
    matches = checkpointed(matches.withColumn("relative", relative_evidence))
    cue_words = matches.filter(
        F.col("relative") >= settings.min_relative_evidence
    ).select("word")
    cue_matches = matches.join(cue_words.distinct(), "word")
    cue_words_by_doc = cue_matches.groupBy("doc_id").agg(
        F.collect_set("word").alias("words")
    )
    joined_df = lookup(
        sample, cue_words_by_doc, settings.documents_per_label, ["doc_id"], ["doc_id"]
    )
    return joined_df.selectExpr(
        "tokens",
        "transform(tokens, token -> if(array_contains(words, token), 1, 0)) AS tags",
    )


def _mine_cue_words(sample: DataFrame, min_lift: float) -> DataFrame:
    """Return each ``word`` that matches a cue, with the log-likelihood ratio as its ``evidence``.

    Occurrences are deduplicated by their neighbouring tokens, so copied passages do not inflate
    the counts.
    """
    occurrences = sample.selectExpr(
        "label",
        "inline(transform(tokens, (word, at) -> named_struct("
        "'word', word, 'neighbours', hash(get(tokens, at - 1), get(tokens, at + 1)))))",
    )
    count_aggs = [F.expr("sum(flagged) AS flagged"), F.expr("sum(other) AS other")]
    label_indicators = occurrences.distinct().selectExpr(
        "word", "label AS flagged", "1 - label AS other"
    )
    word_counts = checkpointed(label_indicators.groupBy("word").agg(*count_aggs))
    total_flagged, total_other, vocab_size = word_counts.agg(
        *count_aggs, F.count("*")
    ).first()
    if not (total_flagged and total_other):
        return word_counts.select("word", F.lit(0.0).alias("evidence")).limit(0)

    def llr_term(count_col: str, total: int) -> Column:
        expected = F.expr("flagged + other") * (total / (total_flagged + total_other))
        return F.zeroifnull(F.col(count_col) * F.log(F.col(count_col) / expected))

    stems = [F.substring("word", 1, length) for length in STEM_LENGTHS]
    candidate_cues = F.array_distinct(F.array(F.concat("word", F.lit(" ")), *stems))
    word_cues = word_counts.withColumn("cue", F.explode(candidate_cues))
    lift = (F.col("flagged") / total_flagged) / ((F.col("other") + 0.5) / total_other)
    cues = (
        word_cues.groupBy("cue")
        .agg(*count_aggs)
        .filter(lift >= min_lift)
        .select(
            "cue",
            (llr_term("flagged", total_flagged) + llr_term("other", total_other)).alias(
                "evidence"
            ),
        )
        .filter(F.col("evidence") > math.log(vocab_size))
    )
    candidates = word_cues.filter("flagged > 0").join(cues, "cue")
    return candidates.groupBy("word").agg(F.max("evidence").alias("evidence"))
