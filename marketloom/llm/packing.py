"""Pack documents into training sequences of several allowed lengths, using best-fit bin packing.

Only lengths are shuffled. Pieces are randomly assigned to blocks of bounded size, so each block
reflects the length distribution of the corpus and can be packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import random_bucket
from marketloom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    replicate_rows,
    text_or_empty,
    word_count,
)
from marketloom.runtime import checkpointed

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_PIECE_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "copy", "start"]


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128.0,
    attention_parity: float = 32768.0,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is a fixed `overhead`, plus one unit per position, plus a quadratic attention term that
    equals the linear term at length `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


@dataclass(frozen=True)
class PackingSettings:
    """The allowed sequence lengths with their costs, and the target number of pieces per block."""

    costs: Mapping[int, float] = field(default_factory=training_costs)
    block_pieces: int = 4096

    def __post_init__(self) -> None:
        if (
            not self.costs
            or min(*self.costs, *self.costs.values(), self.block_pieces) <= 0
        ):
            raise ValueError("packing needs positive lengths, costs and block_pieces")


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Assign every token of `docs` to exactly one sequence, returning one row per document piece.

    `token_count` defaults to the row's word count. A document is split only if it exceeds the
    maximum sequence length. A piece is the ``length`` tokens from ``start`` in the document keyed by
    ``doc_id`` and ``text_hash``. It is placed at ``offset`` in sequence ``sequence_id``, which holds
    up to ``capacity`` tokens. Duplicate rows are packed separately and numbered by ``copy``, and ids
    may be null. A row without tokens gets one unassigned piece of length 0. Ties are broken by id,
    so the result is independent of row order and partitioning.
    Extra columns are ignored, and empty input gives empty output.
    """
    costs = dict(settings.costs)
    max_length = max(settings.costs)
    size = F.greatest(
        (word_count() if token_count is None else token_count).cast("bigint"), F.lit(0)
    )
    doc_sizes = docs.select(document_key().alias("key"), size.alias("size")).select(
        "key.*", "size"
    )
    copies = replicate_rows(
        doc_sizes.groupBy(*_DOCUMENT_KEY_COLUMNS, "size").count(), F.col("count")
    )
    starts = F.expr(f"explode(sequence(0, greatest(size - 1, 0), {max_length}))")
    length = F.expr(f"int(least(size - start, {max_length})) AS length")
    pieces = checkpointed(
        copies.withColumn("start", starts).select(*_PIECE_KEY_COLUMNS, length)
    )

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
            ]
        )
        sequence_ids, offsets, capacities = best_fit_decreasing(
            block["length"].to_pylist(), costs
        )
        sequence_ids += key[0].as_py() << 32
        assignments = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "capacity": capacities,
        }
        return pa.table(
            {name: block[name] for name in (*_PIECE_KEY_COLUMNS, "length")}
            | assignments
        )

    non_empty_pieces = pieces.filter("length > 0")
    num_blocks = max(1, math.ceil(non_empty_pieces.count() / settings.block_pieces))
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id bigint, offset int, capacity int"
    bucketed = non_empty_pieces.withColumn(
        "block", random_bucket(num_blocks, *_PIECE_KEY_COLUMNS)
    )
    packed = bucketed.groupBy("block").applyInArrow(pack_block, schema)
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)


def build_packed_sequences(
    docs: DataFrame, pieces: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build token sequences from the `pieces` returned by `pack_documents`.

    `tokens` is the row's token array, by default its words. Returns each ``sequence_id`` with its
    ``capacity``, its unpadded ``tokens``, and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    tokens = (
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
        if tokens is None
        else tokens
    )
    doc_tokens = docs.select(
        document_key().alias("key"), tokens.alias("tokens")
    ).dropDuplicates(["key"])
    non_empty_pieces = pieces.filter("length > 0").withColumn(
        "key", F.struct(*_DOCUMENT_KEY_COLUMNS)
    )
    piece = F.expr(
        "struct(offset, doc_id, slice(tokens, int(start) + 1, length) AS tokens)"
    )
    return (
        non_empty_pieces.hint("merge")
        .join(doc_tokens, "key")
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return the bin id, offset and bin capacity for each of `lengths`, which must be sorted descending.

    Each piece goes to the open bin, of any size, with the tightest fit. If none fits, a new bin is
    opened with the size that has the lowest cost per token, counting only the remaining tokens that
    could fill it. Finally, each bin is resized to the cheapest size that holds its contents.
    """
    sizes, remaining_tokens = sorted(costs), sum(lengths)
    bins_by_free_space = []
    loads = []
    bin_ids = []
    offsets = []
    for length in lengths:
        index = bisect_left(bins_by_free_space, (length, 0))
        if index < len(bins_by_free_space):
            free_space, bin_id = bins_by_free_space.pop(index)
        else:
            candidate_sizes = sizes[bisect_left(sizes, length) :]
            free_space = min(
                candidate_sizes,
                key=lambda size: costs[size] / min(size, remaining_tokens),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        insort(bins_by_free_space, (free_space - length, bin_id))
    capacities = [
        min(sizes[bisect_left(sizes, load) :], key=costs.get) for load in loads
    ]
    return (
        np.array(bin_ids),
        np.array(offsets, np.int32),
        np.array(capacities, np.int32)[bin_ids],
    )
