"""In-memory blocks of training rows for use in tasks, and per-fold summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

ROWS_PER_CHUNK = 4096


def to_feature_matrix(
    rows: pa.Table | pa.RecordBatch, feature_cols: Sequence[str]
) -> np.ndarray:
    """Return the given columns as a matrix of doubles with shape [row, feature]."""
    return np.column_stack(
        [np.asarray(rows[name], dtype=float) for name in feature_cols]
    )


@dataclass(frozen=True, eq=False)
class Totals:
    """Per-fold row count, positive label count, and sum and sum of squares of each feature."""

    rows: np.ndarray
    positives: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    def without(self, held_out: Collection[int]) -> Totals:
        """Return the statistics excluding the held-out folds."""
        train_folds = [fold for fold in range(len(self.rows)) if fold not in held_out]
        return Totals(
            self.rows[train_folds],
            self.positives[train_folds],
            self.sums[train_folds],
            self.squares[train_folds],
        )

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.rows.sum())

    @property
    def rarer_label_rows(self) -> int:
        """The number of rows in the minority class."""
        return int(min(self.positives.sum(), self.count - self.positives.sum()))

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present."""
        return self.rarer_label_rows > 0

    @property
    def mean(self) -> np.ndarray:
        """The mean of each feature."""
        return self.sums.sum(axis=0) / self.count

    @property
    def variance(self) -> np.ndarray:
        """The population variance of each feature."""
        return np.maximum(self.squares.sum(axis=0) / self.count - self.mean**2, 0)


@dataclass(frozen=True, eq=False)
class Sample:
    """One partition of the pooled training rows, or all training rows of one asset."""

    x: np.ndarray
    label: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, feature_cols: Sequence[str]) -> Sample:
        """Build a block from the feature, label and fold columns of an Arrow table."""
        return cls(
            to_feature_matrix(rows, feature_cols),
            np.asarray(rows["label"]),
            np.asarray(rows["fold"]),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> Sample:
        return Sample(self.x[rows], self.label[rows], self.fold[rows])

    def __len__(self) -> int:
        return len(self.label)

    def outside(self, held_out: Collection[int]) -> np.ndarray:
        """Return a boolean mask of the rows outside the held-out folds."""
        return (np.array(list(held_out))[:, None] != self.fold).all(axis=0)

    def without(self, held_out: Collection[int]) -> Sample:
        """Return the training split: the rows outside the held-out folds."""
        return self[self.outside(held_out)]

    def within(self, held_out: Collection[int]) -> Sample:
        """Return the validation split: the rows in the held-out folds."""
        return self[~self.outside(held_out)]

    def random_order(
        self, seed: int, held_out: frozenset[int] = frozenset()
    ) -> np.ndarray:
        """Return the shuffled row indices of the training split, cached by seed and folds."""
        if (seed, held_out) not in self._orders:
            if held_out:
                order = self.random_order(seed)
                order = order[self.outside(held_out)[order]]
            else:
                order = np.random.default_rng(seed).permutation(len(self))
            self._orders[seed, held_out] = order
        return self._orders[seed, held_out]

    @cached_property
    def _orders(self) -> dict[tuple[int, frozenset[int]], np.ndarray]:
        return {}

    @cached_property
    def compact(self) -> np.ndarray:
        """A row-major float32 matrix of the features, with the label as the last column."""
        rows = np.empty((len(self), self.x.shape[1] + 1), np.float32)
        rows[:, :-1], rows[:, -1] = self.x, self.label
        return rows

    @cached_property
    def totals(self) -> Totals:
        """The per-fold statistics of this block."""
        folds = np.arange(self.fold.max(initial=0) + 1)
        in_fold = (folds[:, None] == self.fold).astype(int)
        sums = (in_fold @ values for values in (self.label, self.x, self.x**2))
        return Totals(in_fold.sum(axis=1), *sums)

    def sampled_inputs(
        self, held_out_sets: Sequence[Collection[int]], size: int, seed: int
    ) -> list[np.ndarray]:
        """Sample feature rows from this single partition, like `TrainingSet.sampled_inputs`."""
        shuffled = self[np.random.default_rng(seed).permutation(len(self))]
        return [shuffled.without(held_out).x[:size] for held_out in held_out_sets]

    def largest_partitions(self, held_out_sets: Sequence[Collection[int]]) -> list[int]:
        """Count the rows outside each set of held-out folds."""
        return [self.totals.without(held_out).count for held_out in held_out_sets]

    def add_up(
        self, statistics: Sequence[StatisticFn], costly: bool = False
    ) -> list[np.ndarray]:
        """Evaluate statistics on this single partition, like `TrainingSet.add_up`."""
        return [statistic(self) for statistic in statistics]


StatisticFn = Callable[[Sample], np.ndarray]


def chunked_statistic(
    statistic: Callable[..., np.ndarray], *args: object
) -> StatisticFn:
    """Return a function that sums ``statistic(chunk, *args)`` over row chunks to save memory."""

    def sum_over_chunks(block: Sample) -> np.ndarray:
        offsets = range(0, len(block), ROWS_PER_CHUNK)
        return sum(
            statistic(block[offset : offset + ROWS_PER_CHUNK], *args)
            for offset in offsets
        )

    return sum_over_chunks
