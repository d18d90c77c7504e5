"""Mix sources to target weights by balanced sampling of whole documents.

At a sampling rate of 1.4, each document in a source is included once, and a second time with
probability 0.4. The cube method rounds these inclusion probabilities so that the source's word and
document counts both match their expected values. The flight phase runs on blocks of bounded size,
however large the source. The few undecided units from each block are pooled for another flight
phase, until each source is left with one small problem for the landing phase.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED, random_sort_key
from marketloom.llm import cube
from marketloom.llm.corpus import (
    document_key,
    deduplicate_by_key,
    replicate_rows,
    wrap_rows,
    word_count,
)
from marketloom.operators.ordering import with_global_row_index
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed


@dataclass(frozen=True)
class MixingSettings:
    """Settings for a mix whose target size is `budget` times the corpus word count.

    Each document is sampled at most `max_repeats` times, in blocks of about `block_documents`.
    A source whose relative error from its target exceeds `tolerance` retries its last flight phase.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_documents: int = 2048
    seed: int = SEED
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "the budget cannot be negative, and max_repeats must be positive"
            )
        if self.block_documents < 2 * cube.LANDING_UNITS:
            raise ValueError(
                f"block_documents must be at least {2 * cube.LANDING_UNITS}"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    `weights` has ``source`` and ``weight`` columns. The budget is allocated by weight, and any
    source's shortfall is redistributed to the others. Sources without a positive weight are not
    sampled. Returns ``doc_id``, ``text_hash``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target`` in words, ``copies``, and the document's number of input ``rows``.

    Null is treated as a regular source, and ids may be null. Rows with the same id, text and source
    count as one document. Null and blank texts have size 0 and are not sampled; long texts are never
    truncated. The result is independent of row order and partitioning.
    Extra columns are ignored, and empty input gives empty output.
    """
    doc_sizes = docs.select(_stratum_key(), document_key(), word_count()).toDF(
        "stratum", "key", "size"
    )
    doc_sizes = checkpointed(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = checkpointed(
        _with_targets(_join_source_weights(doc_sizes, weights), settings)
    )
    num_sources, max_blocks = sources.agg(F.count("*"), F.max("blocks")).first()

    rate = F.least(
        F.expr("if(size > 0, target / source_size, 0)"), F.lit(settings.max_repeats)
    )
    units = lookup(
        doc_sizes, sources, num_sources, ["stratum"], ["key"], "inner"
    ).withColumns(
        {
            "whole": F.floor(rate),
            "chance": rate % 1,
            "draw": random_sort_key(settings.seed, "key"),
        }
    )
    copies_expr = "int(whole + chance) AS copies"
    return _run_balanced_sampling(units, max_blocks or 1, settings).selectExpr(
        "key.*", "stratum.source", "size", "source_size", "target", copies_expr, "rows"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Replicate the rows of `docs` according to `plan_mix`; copies keep their original id.

    Most documents in a source have the same copy count. The texts are joined only to that default
    and to a table of overrides, and are shuffled only if either table is too large to broadcast.
    """
    join_keys = ["key", "stratum"]
    key_exprs = ("struct(doc_id, text_hash) key", "struct(source) stratum")
    plan = checkpointed(
        plan_mix(docs, weights, settings).selectExpr(*key_exprs, "copies", "rows")
    )
    default_copies = checkpointed(
        plan.groupBy("stratum").agg(F.mode("copies").alias("usual"))
    )
    num_sources = default_copies.count()
    overrides = lookup(plan, default_copies, num_sources, ["stratum"], ["key"])
    overrides = checkpointed(
        overrides.filter("copies != usual OR rows > 1").drop("usual")
    )
    num_overrides, num_duplicated = overrides.agg(
        F.count("*"), F.expr("count_if(rows > 1)")
    ).first()

    df = wrap_rows(
        docs, key=document_key(), stratum=_stratum_key(), lane=F.spark_partition_id()
    )
    row_keys = replicate_rows(plan, F.col("rows"))
    df = lookup(df, default_copies, num_sources, ["stratum"], ["lane"], tally=row_keys)
    df = lookup(df, overrides, num_overrides, join_keys, ["lane"], tally=row_keys)
    if num_duplicated:
        df = df.filter("coalesce(rows, 1) = 1").union(
            deduplicate_by_key(df.filter("rows > 1"), join_keys)
        )
    return replicate_rows(df, F.coalesce("copies", "usual")).select("row.*")


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sort_columns = ["unnamed", "source"]
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    partitioned = sources.repartitionByRange(*sort_columns).withColumn(
        "part", F.spark_partition_id()
    )
    indexed = with_global_row_index(
        checkpointed(partitioned), sort_columns, F.col("part")
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("pos") % len(cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def _stratum_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct("source")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(_stratum_key().alias("stratum")).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    return checkpointed(
        totals.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, settings: MixingSettings) -> DataFrame:
    """Compute word targets by water-filling: raise words per weight until no new source is capped."""
    weight = F.col("weight")
    max_words = F.col("source_size") * settings.max_repeats
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        totals = sources.agg(
            F.count_if(is_capped).alias("exhausted"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, max_words).otherwise(0)).alias("supplied"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.exhausted <= num_capped or not totals.open_weight:
            break
        words_per_weight = (
            settings.budget * totals.words - totals.supplied
        ) / totals.open_weight
        num_capped = totals.exhausted
    target = F.least(weight * words_per_weight, max_words).alias("target")
    num_blocks = F.ceil(F.col("documents") / settings.block_documents).alias("blocks")
    return sources.select("stratum", "source_size", target, num_blocks)


def _run_balanced_sampling(
    units: DataFrame, max_blocks: int, settings: MixingSettings
) -> DataFrame:
    """Round every ``chance`` to 0 or 1, running as many flight phases as the largest source needs."""
    fan_in = settings.block_documents // cube.LANDING_UNITS
    decided_dfs = []

    def sample_group(block: pa.Table) -> pa.Table:
        return _sample_block(block, settings.tolerance)

    while True:
        bucketed = units.withColumn("block", F.pmod("draw", "blocks"))
        sampled = bucketed.groupBy("stratum", "block").applyInArrow(
            sample_group, bucketed.schema
        )
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, decided_dfs, sampled)
        sampled = checkpointed(sampled)
        decided_dfs.append(sampled.filter("chance IN (0, 1)"))
        next_num_blocks = F.ceil(F.col("blocks") / fan_in)
        units = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "blocks", next_num_blocks
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _sample_block(block: pa.Table, tolerance: float) -> pa.Table:
    """Run the flight phase on a block sorted by size, then landing if it is its source's only block."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes, probabilities = (
        np.asarray(block[name], float) for name in ("size", "chance")
    )
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([num_blocks, block["draw"][0].as_py() % 2**64])
    if num_blocks == 1:
        tolerance_words = max(tolerance * block["target"][0].as_py(), 1)
        probabilities = cube.cube_sample(probabilities, sizes, rng, tolerance_words)
    else:
        probabilities = cube.run_flight_phase(probabilities, sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
