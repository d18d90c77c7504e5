"""Text model training: bounded sampling of labelled documents and sharded gradient descent."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import random_sort_key
from marketloom.llm.corpus import text_or_empty
from marketloom.runtime import broadcasting, checkpointed

EXAMPLES_PER_SHARD = 1500
# Tree aggregation fan-in, and the maximum number of partial sums collected to the driver.
MAX_SUMMED_SHARDS = 8

_WEIGHTS_SCHEMA = "shard bigint, count bigint, weights binary"

# Updates the weights in place, given a shard's examples and the epoch number.
TrainShardFn = Callable[[np.ndarray, pa.Table, int], None]


def drawn_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows of ``doc_id`` and ``label``.

    Rows with a null id or a label other than 0 or 1 are ignored.
    """
    valid = labels.selectExpr("doc_id", "int(label) AS label")
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    return valid.orderBy(random_sort_key(seed, "doc_id"), "label").limit(limit)


def join_labelled_texts(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for the output of `drawn_labels`.

    The labels are broadcast to avoid shuffling the corpus. Rows are deduplicated by id, keeping
    the highest label and the last text in sort order.
    """
    joined = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return joined.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("text").alias("text")
    )


def train_with_parameter_mixing(
    examples: DataFrame,
    weights: np.ndarray,
    train_shard: TrainShardFn,
    num_epochs: int,
    seed: int,
) -> np.ndarray:
    """Train by iterative parameter mixing (McDonald et al., 2010) on a bounded set of `examples`.

    In each epoch, every shard trains from the same weights in its own task, and the results are
    averaged. Sharding and row order depend only on the examples and seed, so neither the cluster
    nor task retries affect the model. If `examples` is empty, `weights` is returned unchanged.
    """
    examples = checkpointed(
        examples.withColumn("draw", random_sort_key(seed, *examples.columns))
    )
    num_shards = math.ceil(examples.count() / EXAMPLES_PER_SHARD)
    if not num_shards:
        return weights
    sharded = examples.repartitionById(
        num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    sharded = checkpointed(sharded.sortWithinPartitions("draw").drop("draw"))
    for epoch in range(num_epochs):
        with broadcasting(examples.sparkSession, weights) as bc_weights:
            weights = _average_weights(
                _run_training_round(sharded, bc_weights, train_shard, epoch),
                num_shards,
                weights.dtype,
            )
    return weights


def _run_training_round(
    sharded: DataFrame, bc_weights: Broadcast, train_shard: TrainShardFn, epoch: int
) -> DataFrame:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            weights = bc_weights.value.copy()
            train_shard(weights, pa.Table.from_batches(shard_batches), epoch)
            shard_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {"shard": [shard_id], "count": [1], "weights": [weights.tobytes()]}
            )

    return sharded.mapInArrow(train_partition, _WEIGHTS_SCHEMA)


def _average_weights(
    partial_sums: DataFrame, num_shards: int, dtype: np.dtype
) -> np.ndarray:
    """Average the weights of all shards by tree aggregation, summing in a deterministic order."""

    def sum_weights(group: pa.Table) -> tuple[int, np.ndarray]:
        ordered_blobs = (group["weights"][i] for i in np.argsort(group["shard"]))
        weights = sum(np.frombuffer(blob.as_buffer(), dtype) for blob in ordered_blobs)
        return sum(group["count"].to_pylist()), weights

    def reduce_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        count, weights = sum_weights(group)
        return pa.table(
            {"shard": list(key), "count": [count], "weights": [weights.tobytes()]}
        )

    while num_shards > MAX_SUMMED_SHARDS:
        grouped = partial_sums.withColumn(
            "group", F.expr(f"shard div {MAX_SUMMED_SHARDS}")
        )
        partial_sums = grouped.groupBy("group").applyInArrow(
            reduce_group, _WEIGHTS_SCHEMA
        )
        num_shards = math.ceil(num_shards / MAX_SUMMED_SHARDS)
    count, weights = sum_weights(partial_sums.toArrow())
    return weights / count
