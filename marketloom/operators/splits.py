"""Train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED, random_sort_key
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.ordering import row_index
from marketloom.periods import DateRange
from marketloom.runtime import checkpointed

TRAIN = "train"
TEST = "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

# Sort order of pooled rows. It determines fold assignment and breaks nearest-neighbour ties.
ROW_ORDER = ("bar_date", "asset_id")


@dataclass(frozen=True)
class DateSplit:
    """Train on the rows through `train_end` and test on those from `test_start`."""

    train_end: date = date(2014, 10, 31)
    test_start: date = date(2014, 11, 1)

    def __post_init__(self) -> None:
        if self.train_end >= self.test_start:
            raise ValueError(
                "the test period must start after the training period ends"
            )

    def assign(self, rows: DataFrame, known_on: str = "bar_date") -> DataFrame:
        """Add the `split` column and drop rows that belong to neither set.

        A row is used for training only if its label is known by `train_end`; `known_on` is the
        column with the date on which the label becomes available.
        """
        test_range = DateRange(start=self.test_start)
        train_range = DateRange(end=self.train_end)
        split = F.when(test_range.covers("bar_date"), TEST).when(
            train_range.covers(known_on), TRAIN
        )
        return rows.withColumn("split", split).dropna(subset="split")


@dataclass(frozen=True)
class RandomSplit:
    """Test on a reproducible random sample of ceil(`test_share` * n) of each asset's n rows."""

    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `split` column."""
        # As a decimal, 0.1 * 30 is exactly 3; as a double it is slightly more and would round up to 4.
        test_fraction = F.lit(Decimal(str(self.test_share)))
        test_size = F.ceil(
            F.count("*").over(Window.partitionBy("asset_id")) * test_fraction
        )
        random_rank = row_index(
            ["asset_id"], random_sort_key(self.seed, *BAR_KEY), "bar_date"
        )
        return rows.withColumn(
            "split", F.when(random_rank < test_size, TEST).otherwise(TRAIN)
        )


DEFAULT_SPLIT = DateSplit()
LOG_FULL_SPLIT = DateSplit(date(2014, 11, 30), date(2014, 12, 1))


def with_folds(rows: DataFrame, folds: int = 3) -> DataFrame:
    """Add a `fold` column with unshuffled, stratified folds over the pooled rows.

    Each label's rows, in `ROW_ORDER`, fill fold 0, then fold 1 and so on. A window per label would
    run in only two tasks, so rows are range-partitioned, which is robust to skew, and numbered
    within their partition. Only the counts, two per partition, are gathered and broadcast.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across retries.
    partitioned = checkpointed(
        rows.repartitionByRange(*ROW_ORDER).withColumn("_part", F.spark_partition_id())
    )
    counts = partitioned.groupBy("label", "_part").agg(
        F.count("*").alias("_rows"), F.min(F.struct(*ROW_ORDER)).alias("_first")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy("label").orderBy("_part"))
    partition_offsets = counts.select(
        "label",
        "_part",
        (cumulative_count - F.col("_rows")).alias("_start"),
        *_label_sizes_and_offsets([], ["_first"], F.col("_rows")),
    )
    numbered = partitioned.withColumn("_pos", row_index(["label", "_part"], *ROW_ORDER))
    with_offsets = numbered.join(F.broadcast(partition_offsets), ["label", "_part"])
    return with_offsets.select(
        *rows.columns, _fold_index("_start + _pos", folds).alias("fold")
    )


def with_folds_per_asset(
    rows: DataFrame, folds: int = 3, name: str = "fold"
) -> DataFrame:
    """Add column `name` with the stratified folds of `with_folds`, computed separately per asset."""
    with_offsets = rows.select(
        "*",
        row_index(["asset_id", "label"], "bar_date").alias("_pos"),
        *_label_sizes_and_offsets(["asset_id"], ["bar_date"], F.lit(1)),
    )
    return with_offsets.select(*rows.columns, _fold_index("_pos", folds).alias(name))


def _label_sizes_and_offsets(
    keys: Sequence[str], order_by: Sequence[str], rows: Column
) -> list[Column]:
    """Return each label's size and offset: 0 if it appears first, else the other label's size."""
    group_window = Window.partitionBy(*keys)
    size = F.sum(rows).over(Window.partitionBy(*keys, "label"))
    is_first_label = F.col("label") == F.first("label").over(
        group_window.orderBy(*order_by)
    )
    offset = F.when(is_first_label, 0).otherwise(F.sum(rows).over(group_window) - size)
    return [size.alias("_size"), offset.alias("_offset")]


def _fold_index(position_expr: str, folds: int) -> Column:
    """Return a row's fold: the number of fold boundaries at or before its position within its label.

    A label contributes as many rows to fold i as there are integers p in [offset, offset + size)
    with p mod `folds` = i.
    """
    if folds < 2:
        raise ValueError("there must be at least two folds")

    def count_in_earlier_folds(fold: int, limit: str) -> str:
        return f"(({limit}) div {folds} * {fold} + least(({limit}) % {folds}, {fold}))"

    boundary_checks = [
        f"int({position_expr} >= {count_in_earlier_folds(fold, '_offset + _size')} - {count_in_earlier_folds(fold, '_offset')})"
        for fold in range(1, folds)
    ]
    return F.expr(" + ".join(boundary_checks))
