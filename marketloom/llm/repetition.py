"""Quality filters based on the share of a text covered by repeated lines and word n-grams.

Metrics are computed per document, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.kernels.numeric import mix64
from marketloom.llm.batches import map_texts, make_struct_array
from marketloom.llm.corpus import wrap_rows
from marketloom.llm.hashing import rolling_hashes

# Markup and decoration characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
# Maximum share of characters in repeated word n-grams, keyed by n (Rae et al., 2021, table A1).
NGRAM_COVERAGE_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for filtering out short or repetitive texts.

    A text fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated windows of `window` words. It fails the
    coverage rules if more than `max_line_share` of its word characters are in duplicates of an
    earlier line, or more than ``max_ngram_shares[n]`` are in n-grams that occur at least twice.
    """

    min_words: int = 50
    window: int = 3
    max_repeat_percent: int = 50
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_THRESHOLDS.copy
    )

    def __post_init__(self) -> None:
        if min([self.window, *self.max_ngram_shares]) < 1:
            raise ValueError("n-grams need at least one word")


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and coverage shares for each row.

    Characters are counted as code points. Every occurrence of a repeated n-gram counts, including
    the first. Null and blank texts get zero for all metrics, so they fail the minimum length rule.
    Long texts are not truncated. IDs are passed through and may be null, and duplicate rows are
    preserved. Extra columns are ignored, and empty input produces empty output.
    """
    return _apply_rules(docs.select("doc_id", "text"), rules)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `repetition_report` marks as ``kept``."""
    return (
        _apply_rules(wrap_rows(docs, text=F.col("text")), rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(df: DataFrame, rules: RepetitionRules) -> DataFrame:
    """Replace ``text`` with its repetition metrics and pass/fail flags."""
    lengths = sorted({rules.window, *rules.max_ngram_shares})
    metric_names = [
        *_COUNT_COLUMNS,
        *(f"{unit}_{n}" for n in lengths for unit in ("words", "chars")),
    ]
    schema = ", ".join(f"{name} bigint" for name in metric_names)
    metrics_df = df.withColumn(
        "found", map_texts(partial(_compute_metrics, lengths=lengths), schema)
    )
    metrics = F.col("found")

    def char_share(metric_name: str) -> Column:
        return metrics[metric_name] / F.greatest(metrics["word_chars"], F.lit(1))

    n_words = metrics["n_words"]
    n_repeated = metrics[f"words_{rules.window}"]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    coverage_failures = [
        char_share(f"chars_{n}") > limit for n, limit in rules.max_ngram_shares.items()
    ]
    coverage_failures.append(char_share("dup_line_chars") > rules.max_line_share)
    return metrics_df.select(
        *df.drop("text").columns,
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS[:-1]),
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~reduce(or_, coverage_failures, base_failed)).alias("kept"),
        char_share("dup_line_chars").alias("dup_line_share"),
        *(char_share(f"chars_{n}").alias(f"dup_{n}gram_share") for n in lengths),
    )


def _compute_metrics(encoded: pa.Array, lengths: Collection[int]) -> pa.StructArray:
    """Compute word and symbol counts, and duplicate line and n-gram coverage, for each text."""

    def sum_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(encoded)).astype(np.int64)

    lines, line_text_idx = _flatten_nonempty(
        pc.split_pattern(encoded.view(pa.string()), "\n")
    )
    words, word_line_idx = _flatten_nonempty(pc.ascii_split_whitespace(lines))
    word_text_idx = line_text_idx[word_line_idx]
    word_chars = np.asarray(pc.utf8_length(words))

    line_chars = np.bincount(word_line_idx, word_chars, len(lines))
    is_dup_line = line_chars > 0
    is_dup_line[
        np.unique(_factorize_per_text(lines, line_text_idx), return_index=True)[1]
    ] = False
    symbol_counts = [
        len(text) - len(text.translate(None, SYMBOLS)) for text in encoded.to_pylist()
    ]
    metrics = {
        "n_words": sum_per_text(word_text_idx),
        "word_chars": sum_per_text(word_text_idx, word_chars),
        "n_symbols": np.array(symbol_counts, np.int64),
        "n_dup_lines": sum_per_text(line_text_idx[is_dup_line]),
        "dup_line_chars": sum_per_text(
            line_text_idx[is_dup_line], line_chars[is_dup_line]
        ),
    }

    # An n-gram can only repeat if its prefix does, so the first sort prunes most start positions.
    starts = np.arange(len(words))
    for n, hashes in rolling_hashes(
        mix64(_factorize_per_text(words, word_text_idx)), lengths
    ):
        starts = starts[starts < len(hashes)]
        starts = starts[word_text_idx[starts] == word_text_idx[starts + n - 1]]
        _, ngram_ids, ngram_counts = np.unique(
            hashes[starts], return_inverse=True, return_counts=True
        )
        starts = starts[ngram_counts[ngram_ids] > 1]
        is_covered = np.zeros(len(words), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        metrics[f"words_{n}"] = sum_per_text(word_text_idx[is_covered])
        metrics[f"chars_{n}"] = sum_per_text(
            word_text_idx[is_covered], word_chars[is_covered]
        )
    return make_struct_array(**metrics)


def _flatten_nonempty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings in `lists` and the parent list index of each."""
    strings = lists.flatten()
    is_nonempty = pc.not_equal(strings, "")
    return strings.filter(is_nonempty), np.asarray(
        pc.list_parent_indices(lists).filter(is_nonempty)
    )


def _factorize_per_text(strings: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    """Encode strings as integers, with one unique code per (text, string) pair."""
    return text_idx << 32 | np.asarray(strings.dictionary_encode().indices)
