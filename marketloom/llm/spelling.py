"""Find spelling variants: words at edit distance 1 from a much more frequent word.

Such words differ in length by at most one and match before and after the edit. Candidates are
therefore grouped into *blocks*: words of two consecutive lengths that match outside a window of
character positions. A block emits only the pairs whose first difference is inside its window, so
each pair is found exactly once. Windows are bisected until their blocks are small enough, and each
block is then searched with `letter_gram`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.letter_gram import EncodedWords, iter_candidate_pairs
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed, get_partition_count

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MAX_BLOCK_WORDS = 1024
WORDS_PER_GROUP = 8192

_ENTRY_COLUMNS = ("word", "n", "size", "first", "end", "block")
_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds for vocabulary filtering and variant detection.

    A word is included if it has at least `min_length` code points and `min_count` occurrences. It
    is a variant of a word one edit away that is at least `dominance` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("min_length must be positive, and dominance above 1")


def extract_word_occurrences(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each occurrence of a word that meets the minimum length.

    A word is a maximal run of `LETTER_PATTERN`, with ASCII letters lowercased. Texts are not
    truncated, and null or empty texts produce no rows. IDs are passed through and may be null, and
    duplicate rows are each processed.
    Extra columns are ignored, and empty input produces empty output.
    """
    words = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{settings.min_length},}}+"), 0
    )
    words_df = docs.select("doc_id", F.explode_outer(words).alias("word")).dropna(
        subset="word"
    )
    return words_df.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def find_spelling_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Group spelling variants, given one row per occurrence of a ``word``.

    Returns each word that meets the length and count thresholds, with its frequency ``n`` and its
    number of neighbours at edit distance 1, ``n_near``. ``form`` is the most frequent neighbour,
    with ties broken by code-point order, and ``form_n`` is its frequency. Both are null unless that
    neighbour meets the dominance ratio. Following ``form`` transitively leads to ``root``, which
    identifies the group. Words may be in any script and of any length. Null words and extra columns
    are ignored, and empty input produces empty output.
    """
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.col("n") >= settings.min_count) & (
        F.length("word") >= settings.min_length
    )
    vocabulary = checkpointed(word_counts.filter(is_eligible))
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, near, m)"
    neighbours = (
        find_single_edit_pairs(vocabulary)
        .selectExpr(symmetric_pairs_expr)
        .union(vocabulary.selectExpr("word", "n", "NULL", "0L"))
        .groupBy("word", "n")
        .agg(
            F.count("near").alias("n_near"),
            F.expr("min(struct(-m AS rank, near, m)) AS best"),
        )
    )
    form = F.when(F.col("best.m") >= settings.dominance * F.col("n"), F.col("best"))
    forms = neighbours.withColumns({"form": form["near"], "form_n": form["m"]}).drop(
        "best"
    )
    return _propagate_roots(checkpointed(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each pair of words that differ by one insertion, deletion or substitution, once.

    `vocabulary` has one row per ``word`` with its count ``n``. It is read several times, so
    checkpoint it first. The output columns are ``word``, ``n``, ``other`` and ``other_n``.
    """
    n_partitions = get_partition_count(vocabulary.sparkSession)
    n_groups = n_partitions * max(
        1, math.ceil(vocabulary.count() / WORDS_PER_GROUP / n_partitions)
    )
    entries = _build_block_entries(vocabulary).withColumn(
        "lane", F.expr(f"int(pmod(block, {n_groups}))")
    )
    return (
        entries.repartitionById(n_partitions, "lane")
        .groupBy("lane")
        .applyInArrow(_find_pairs_in_group, _PAIRS_SCHEMA)
    )


def _build_block_entries(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to its blocks, as both the shorter and the longer word of a pair.

    ``size`` is the length of the shorter words, and the window is ``[first, end)``. Once a window
    covers a single position, the block size is bounded by the alphabet size.
    """
    sized_df = vocabulary.selectExpr(
        "word", "n", "explode(array(len(word) - 1, len(word))) AS size"
    )
    entries = _bisect_windows(sized_df.selectExpr("*", "0 AS first", "size + 1 AS end"))
    finalized_dfs = []
    while True:
        block_sizes = entries.filter("end - first > 1").groupBy("block").count()
        oversized = checkpointed(block_sizes.filter(F.col("count") > MAX_BLOCK_WORDS))
        if not (n_oversized := oversized.count()):
            return reduce(DataFrame.union, finalized_dfs, entries)
        joined_df = checkpointed(
            lookup(entries, oversized, n_oversized, ["block"], ["word"])
        )
        finalized_dfs.append(joined_df.filter("count IS NULL").select(*_ENTRY_COLUMNS))
        entries = _bisect_windows(joined_df.filter("count IS NOT NULL"))


def _bisect_windows(entries: DataFrame) -> DataFrame:
    bisect_expr = "stack(2, first, middle, middle, end) AS (first, end)"
    block_key_expr = "xxhash64(size, first, end, left(word, first), right(word, size - end)) AS block"
    return (
        entries.selectExpr("*", "int((first + end) div 2) AS middle")
        .selectExpr("word", "n", "size", bisect_expr)
        .filter("first < end")
        .selectExpr("*", block_key_expr)
    )


def _find_pairs_in_group(entries: pa.Table) -> pa.Table:
    """Find the single-edit pairs in the blocks of one ``lane`` group.

    Only blocks with at least two words, including one of the shorter length, can contain pairs.
    """
    keys = np.column_stack(
        [entries[name] for name in ("block", "size", "first", "end")]
    )
    is_long = np.asarray(pc.utf8_length(entries["word"])) > keys[:, 1]
    order = np.lexsort([is_long, *keys.T])
    block_ids = np.cumsum(
        np.diff(keys[order], axis=0, prepend=keys[order[:1]]).any(axis=1)
    )
    has_candidates = (np.bincount(block_ids) > 1) & (
        np.bincount(block_ids, ~is_long[order]) > 0
    )
    order = order[has_candidates[block_ids]]
    block_ids = block_ids[has_candidates[block_ids]]

    sorted_entries, (_, _, first, end) = (
        entries.select(["word", "n"]).take(order),
        keys[order].T,
    )
    words = EncodedWords.of(sorted_entries["word"].to_pylist())
    pairs = [np.zeros((2, 0), np.intp)]
    for candidates in iter_candidate_pairs(words.letter_counts(), block_ids):
        short_idx, long_idx = np.compress(
            ~is_long[order[candidates[0]]], candidates, axis=1
        )
        edit_pos = words.edit_places(short_idx, long_idx)
        pairs.append(
            np.compress(
                (first[short_idx] <= edit_pos) & (edit_pos < end[short_idx]),
                [short_idx, long_idx],
                1,
            )
        )
    left, right = (sorted_entries.take(indices) for indices in np.hstack(pairs))
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate ``root`` from each form to its variants, one level at a time.

    Counts shrink by at least the dominance ratio per level, so few iterations are needed. A form's
    variants are a subset of its single-edit neighbours, so the join has no hot keys.
    """
    variants = forms.dropna(subset="form").hint("merge")
    levels = [forms.filter("form IS NULL").withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        parents = levels[-1].selectExpr("word AS form", "root")
        levels.append(checkpointed(variants.join(parents, "form")))
    return reduce(DataFrame.unionByName, levels)
