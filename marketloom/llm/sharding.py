"""Range-partition documents into shards of near-equal byte size using sampled splitters.

Keys are sampled with probability proportional to size, and the sample quantiles split the key
space into ranges. Exact range sizes are then computed, oversized ranges are resampled and split
again, and consecutive ranges are grouped into shards. Tasks sort ranges rather than whole shards,
and only samples and range totals are collected to the driver. No Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegralType, StringType

from marketloom.functions.draws import SEED, random_sort_key, uniform
from marketloom.llm.corpus import document_key, text_or_empty, wrap_rows
from marketloom.llm.expressions import array_literal
from marketloom.operators.ordering import row_index
from marketloom.runtime import checkpointed

ID_BYTES = 8
_RANGES_PER_SPLIT = 16
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class ShardingSettings:
    """Shard count and the thresholds for splitting an oversized range.

    A shard's byte size differs from the mean by at most `tolerance` times the mean plus the size
    of the largest document. Each range contains at most `range_limit` documents.
    """

    shards: int
    tolerance: float = 0.002
    range_limit: int = 4_000_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shards < 1 or self.range_limit < 1 or self.tolerance < 0:
            raise ValueError(
                "shards and range_limit must be positive, tolerance at least zero"
            )


def assign_shards(
    docs: DataFrame, settings: ShardingSettings, key: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of `docs`.

    Rows are ordered across shards by `key` (an integer, string or date), or randomly by default.
    Null keys sort first. Ties are broken by ID and text, so a hot key can span several shards.
    Slots are zero-based and contiguous. The size is the text's UTF-8 byte length plus 8 bytes for
    the ID, with null text treated as empty. Duplicate rows get consecutive slots in the same shard.
    Texts are never split, so some shards may be empty if there are too few or very large texts.
    Extra columns are ignored, and empty input produces empty output.
    """
    records = checkpointed(
        docs.select(
            _sort_key(docs, key, settings.seed).alias("key"),
            _record_size().alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
        )
    )
    sharded_df = _with_shard_and_slot(records, settings)
    return sharded_df.select(
        "key.document.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, settings: ShardingSettings, key: Column | None = None
) -> None:
    """Write the shards defined by `assign_shards` to a new directory, shuffling the texts once.

    Each ``shard=N`` partition contains Parquet files with ``slot`` and the full input ``row``.
    """
    records = wrap_rows(
        docs, key=_sort_key(docs, key, settings.seed), size=_record_size()
    )
    sharded_df = _with_shard_and_slot(records, settings).select("shard", "slot", "row")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES


def _sort_key(docs: DataFrame, key: Column | None, seed: int) -> Column:
    key = random_sort_key(seed, "doc_id") if key is None else key
    if not isinstance(
        docs.select(key).schema[0].dataType, IntegralType | StringType | DateType
    ):
        raise ValueError("the key must be an integer, a string or a date")
    return F.struct(key.alias("value"), document_key().alias("document"))


def _with_shard_and_slot(records: DataFrame, settings: ShardingSettings) -> DataFrame:
    """Add ``shard`` and ``slot``, assigning each range to the shard containing its middle byte."""
    splitters, range_stats = _fit_ranges(records, settings)
    total_bytes = sum(stats.size for stats in range_stats)
    shard_rows = [0] * settings.shards
    assignments = []
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        shard = (2 * end - stats.size) * settings.shards // (2 * total_bytes)
        assignments.append({"shard": shard, "first_slot": shard_rows[shard]})
        shard_rows[shard] += stats.rows
    assignment = F.get(
        array_literal(assignments, "array<struct<shard int, first_slot bigint>>"),
        "range",
    )
    slot = assignment["first_slot"] + row_index(["range"], "key")
    return _with_range(records, splitters).withColumns(
        {"shard": assignment["shard"], "slot": slot}
    )


def _fit_ranges(
    records: DataFrame, settings: ShardingSettings
) -> tuple[list, list[Row]]:
    """Return splitters that leave no range oversized, and per-range statistics in key order."""
    size_agg = F.sum("size").alias("size")
    keys_df = checkpointed(
        records.groupBy("key").agg(size_agg, F.count("*").alias("rows"))
    )
    range_aggs = [
        F.expr(sql) for sql in ("sum(rows) rows", "count(*) keys", "max(size) largest")
    ]
    splitters = []
    for iteration in count():
        ranged_df = _with_range(keys_df, splitters)
        range_stats = sorted(
            ranged_df.groupBy("range").agg(size_agg, *range_aggs).collect()
        )
        strides = list(_splitter_strides(range_stats, settings))
        if not any(strides):
            return splitters, range_stats
        splitters_by_range = [[], *([splitter] for splitter in splitters)]
        sample = _sample_keys(ranged_df, strides, settings.seed + iteration)
        for range_id, range_sample in groupby(sample, lambda row: row.range):
            splitters_by_range[range_id] += _weighted_quantiles(
                range_sample, strides[range_id]
            )
        splitters = [splitter for group in splitters_by_range for splitter in group]


def _splitter_strides(
    range_stats: Sequence[Row], settings: ShardingSettings
) -> Iterator[float | None]:
    """Yield the byte spacing of new splitters for each oversized range, and None for the others.

    A range is oversized if it has too many keys to sort, or if it contains a shard boundary and
    exceeds the size tolerance. Its largest key cannot be split, so it is excluded from the size.
    """
    total_bytes = sum(stats.size for stats in range_stats)
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        splittable_bytes = stats.size - stats.largest
        n_boundaries = (end * settings.shards - 1) // total_bytes - (
            end - stats.size
        ) * settings.shards // total_bytes
        exceeds_tolerance = (
            splittable_bytes > settings.tolerance * total_bytes / settings.shards
        )
        n_subranges = n_boundaries * _RANGES_PER_SPLIT if exceeds_tolerance else 0
        if stats.keys > settings.range_limit:
            n_subranges = max(
                n_subranges, math.ceil(3 * stats.keys / settings.range_limit)
            )
        yield splittable_bytes / n_subranges if n_subranges else None


def _sample_keys(
    ranged_df: DataFrame, strides: list[float | None], seed: int
) -> list[Row]:
    """Collect a sorted, size-weighted sample of the keys in oversized ranges.

    Each key's ``weight`` is the estimated number of bytes it represents.
    """
    spacing = (
        F.get(array_literal(strides, "array<double>"), "range") / _SAMPLES_PER_RANGE
    )
    sampled_df = ranged_df.filter(uniform(seed, "key") * spacing < F.col("size"))
    weight = F.greatest("size", spacing).alias("weight")
    sorted_df = sampled_df.repartition(1).sortWithinPartitions("key")
    return sorted_df.select("range", F.to_json("key").alias("key"), weight).collect()


def _weighted_quantiles(sample: Iterable[Row], stride: float) -> Iterator[dict]:
    """Yield a sampled key after every `stride` estimated bytes."""
    accumulated_bytes = 0.0
    for row in sample:
        if accumulated_bytes >= stride:
            yield json.loads(row.key)
            accumulated_bytes = 0.0
        accumulated_bytes += row.weight


def _with_range(records: DataFrame, splitters: list) -> DataFrame:
    """Add ``range``, the number of splitters at or below the key, using binary search."""
    bounds = array_literal(splitters, ArrayType(records.schema["key"].dataType))
    steps = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def advance(position: Column, step: Column) -> Column:
        return position + F.when(
            F.get(bounds, position + step - 1) <= F.col("key"), step
        ).otherwise(0)

    range_id = F.aggregate(array_literal(steps, "array<int>"), F.lit(0), advance)
    return records.withColumn("range", range_id)
