"""Pooled training data, with statistics aggregated from per-partition partial sums."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED, random_bucket, random_sort_key, uniform
from marketloom.kernels.samples import Sample, StatisticFn, Totals, to_feature_matrix
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.features import MODEL_INPUTS
from marketloom.operators.splits import with_folds
from marketloom.runtime import (
    checkpointed,
    computed_once,
    run_concurrently,
    get_core_count,
    shipping,
)

MIN_PARTITION_ROWS = 4096
MAX_PARTITION_ROWS = 1_000_000
# Partitions grow beyond their minimum size only once there are this many.
DEFAULT_PARTITIONS = 8
# Partial sums are merged on executors until at most this many remain to be collected.
MAX_PARTIAL_SUMS = 64

_SUMS_SCHEMA = "number bigint, vector binary"


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training rows with their key, `inputs`, ``label`` and a ``fold`` in [0, `folds`)."""

    rows: DataFrame
    inputs: tuple[str, ...]
    folds: int

    @classmethod
    def of(
        cls, train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, folds: int = 1
    ) -> TrainingSet:
        """Split `train` into stratified folds. It is read several times, so checkpoint it first."""
        df = train.select(*BAR_KEY, *inputs, "label")
        if folds == 1:
            return cls(df.withColumn("fold", F.lit(0)), tuple(inputs), folds)
        return cls(checkpointed(with_folds(df, folds)), tuple(inputs), folds)

    def in_pools(self, pools: Sequence[Collection[int]]) -> DataFrame:
        """Explode each row into one copy per ``pool`` that does not hold out its fold."""
        fold = F.col("fold")
        pool_ids = [
            F.when(~fold.isin(list(held_out)), i) for i, held_out in enumerate(pools)
        ]
        return self.rows.withColumn("pool", F.explode(F.array(*pool_ids))).dropna(
            subset="pool"
        )

    def sampled_pools(
        self, pools: Sequence[Collection[int]], size: int, seed: int
    ) -> DataFrame:
        """Sample about `size` rows per pool from `in_pools`, keeping all rows of smaller pools.

        A row's ``draw`` depends only on `seed` and its key, so it is independent of partitioning.
        """
        fractions = F.lit(
            [size / self.totals.without(held_out).count for held_out in pools]
        )
        pooled_df = self.in_pools(pools).withColumn("draw", uniform(seed, *BAR_KEY))
        return pooled_df.filter(F.col("draw") < fractions[F.col("pool")])

    def sampled_inputs(
        self, pools: Sequence[Collection[int]], size: int, seed: int
    ) -> list[np.ndarray]:
        """Collect a [row, feature] matrix for each pool in `sampled_pools`."""
        sample = self.sampled_pools(pools, size, seed).toArrow().sort_by("draw")
        x = to_feature_matrix(sample, self.inputs)
        pool_ids = np.asarray(sample["pool"])
        return [x[pool_ids == i] for i in range(len(pools))]

    @computed_once
    def totals(self) -> Totals:
        """Per-fold statistics, computed in a single aggregation."""
        sums = [f"sum(`{name}`)" for name in self.inputs]
        squares = [f"sum(`{name}` * `{name}`)" for name in self.inputs]
        per_fold = self.rows.groupBy("fold").agg(
            *map(F.expr, ["count(*)", "sum(label)", *sums, *squares])
        )
        stats = np.zeros((self.folds, 2 + 2 * len(self.inputs)))
        for fold, *values in per_fold.collect():
            stats[fold] = values
        return Totals(*stats[:, :2].T.astype(int), *np.hsplit(stats[:, 2:], 2))

    @computed_once
    def partitions(self) -> int:
        """The number of partitions used by `add_up`, chosen to bound the rows per partition.

        It depends only on the row count, so a model is reproducible on any cluster.
        """
        max_useful = math.ceil(self.totals.count / MIN_PARTITION_ROWS)
        min_required = math.ceil(self.totals.count / MAX_PARTITION_ROWS)
        return max(1, min_required, min(max_useful, DEFAULT_PARTITIONS))

    def dealt(self) -> DataFrame:
        """Return the rows randomly shuffled, so each of the `partitions` is an unbiased sample."""
        shuffled_df = self.rows.repartitionById(self.partitions, self._partition())
        return shuffled_df.sortWithinPartitions(random_sort_key(SEED, *BAR_KEY))

    def largest_partitions(self, pools: Sequence[Collection[int]]) -> list[int]:
        """Return each pool's maximum row count in any one of the `partitions`."""
        if self.partitions == 1:
            return [self.totals.without(held_out).count for held_out in pools]
        sizes = self.in_pools(pools).groupBy("pool", self._partition()).count()
        max_sizes = dict(sizes.groupBy("pool").max("count").collect())
        return [max_sizes.get(i, 0) for i in range(len(pools))]

    def add_up(
        self, statistics: Sequence[StatisticFn], costly: bool = False
    ) -> list[np.ndarray]:
        """Evaluate each vector-valued statistic on every partition and return their sums.

        This takes one pass over the rows. `costly` statistics are split across concurrent passes
        if there are fewer partitions than cores. Their vectors may be entire models, so they are
        reduced on executors and only the totals are collected.
        """
        spark = self.rows.sparkSession
        n_jobs = (
            min(len(statistics), max(1, get_core_count(spark) // self.partitions))
            if costly
            else 1
        )
        shards = [
            dict(list(enumerate(statistics))[job::n_jobs]) for job in range(n_jobs)
        ]
        passes = [partial(self._pass, shard, costly) for shard in shards]
        sums = ChainMap(*run_concurrently(spark, passes))
        return [sums[stat_id] for stat_id in range(len(statistics))]

    def _pass(
        self, statistics: Mapping[int, StatisticFn], costly: bool
    ) -> dict[int, np.ndarray]:
        n_columns = len(self.inputs) + 2

        def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if blocks := [
                block.as_py() for batch in batches for block in batch["block"]
            ]:
                rows = np.frombuffer(b"".join(blocks)).reshape(-1, n_columns)
                sample = Sample(rows[:, :-2], *rows[:, -2:].T.astype(int))
                yield _sums_to_batch(
                    {stat_id: fn(sample) for stat_id, fn in statistics.items()}
                )

        with shipping(self.rows.sparkSession) as map_batches:
            sums, n_partitions = (
                map_batches(self._blocks, evaluate, _SUMS_SCHEMA),
                self.partitions,
            )
            if costly:
                return _sum_by_key(_reduce_partial_sums(sums, n_partitions).collect())
            while n_partitions > MAX_PARTIAL_SUMS:
                n_partitions = math.ceil(n_partitions / MAX_PARTIAL_SUMS)
                sums = sums.repartition(n_partitions).mapInArrow(
                    _merge_sum_batches, _SUMS_SCHEMA
                )
            return _sum_by_key(sums.collect())

    def _partition(self) -> Column:
        return random_bucket(self.partitions, *BAR_KEY)

    @computed_once
    def _blocks(self) -> DataFrame:
        """The shuffled rows, serialised per batch so that a pass does no per-row JVM work."""
        numeric_df = self.dealt().select(*self.inputs, "label", "fold")
        return checkpointed(numeric_df.mapInArrow(_serialize_blocks, "block binary"))


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"block": [to_feature_matrix(batch, batch.column_names).tobytes()]}
        )


def _sums_to_batch(sums: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    vectors = [vector.astype(float).tobytes() for vector in sums.values()]
    return pa.record_batch({"number": list(sums), "vector": vectors})


def _sum_by_key(partial_sums: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    sums = {}
    for stat_id, vector in partial_sums:
        sums[stat_id] = sums.get(stat_id, 0) + np.frombuffer(vector)
    return sums


def _reduce_partial_sums(sums: DataFrame, n_partitions: int) -> DataFrame:
    """Tree-reduce to one vector per statistic, summing in partition order for determinism."""

    def sum_group(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(vector.as_buffer())
            for vector in group.sort_by("source")["vector"]
        )
        return pa.table(
            {"number": [key[0]], "vector": [total.tobytes()], "source": [key[1]]}
        )

    sums = sums.withColumn("source", F.spark_partition_id())
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / MAX_PARTIAL_SUMS)
        bucketed = sums.withColumn("run", F.expr(f"source div {MAX_PARTIAL_SUMS}"))
        sums = bucketed.groupBy("number", "run").applyInArrow(
            sum_group, f"{_SUMS_SCHEMA}, source bigint"
        )
    return sums.drop("source")


def _merge_sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sums := _sum_by_key(
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        yield _sums_to_batch(sums)
