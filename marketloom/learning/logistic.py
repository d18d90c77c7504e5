"""L2-regularised logistic regression, pooled or per asset, with Newton passes shared by all fits.

MLlib's optimiser rescales the features. With the penalty on unscaled weights, a single
near-constant feature stalls it at its starting point, and the base model outputs in a stack can be
near-constant.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.kernels.logistic import LogisticSolver, log_loss_sums
from marketloom.kernels.numeric import sigmoid
from marketloom.kernels.samples import Sample, chunked_statistic
from marketloom.learning.base import (
    PredictFn,
    Fit,
    Learner,
    Model,
    require_positive,
    with_prediction,
)
from marketloom.learning.training_set import TrainingSet
from marketloom.operators.features import MODEL_INPUTS
from marketloom.runtime import repartition_for_compute

BlockTransform = Callable[[Sample], Sample]


@dataclass(eq=False)
class LogisticModel(Model):
    """Predicts the probability of label 1 as 1 / (1 + exp(-(weights . inputs + intercept)))."""

    inputs: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def estimator(self) -> PredictFn:
        weights = np.array(self.weights)
        intercept = self.intercept
        return lambda x: sigmoid(x @ weights + intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = logistic_probability(self.inputs, self.weights, self.intercept)
        return with_prediction(dataset, probability)


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimises 0.5 * |w|^2 + `c` * the sum of log losses, on unscaled features."""

    c: float = 1.0
    max_iter: int = 1000

    def __post_init__(self) -> None:
        require_positive(c=self.c, max_iter=self.max_iter)

    @classmethod
    def _fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        solutions = [
            coefficients.tolist() for coefficients in _fit_coefficients(data, fits)
        ]
        return [
            LogisticModel(data.inputs, tuple(weights), b) for *weights, b in solutions
        ]

    def fit_per_asset(
        self, train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
    ) -> DataFrame:
        """Fit a separate model for each asset that has both labels, and return the coefficients.

        The coefficient columns are ``w_<input>`` and ``intercept``. Expects at most one row per
        asset and date.
        """
        count_fields = dict.fromkeys(["asset_id", "n_train", "n_positive"], pa.int64())
        coef_fields = dict.fromkeys(
            [*(f"w_{name}" for name in inputs), "intercept"], pa.float64()
        )
        schema = pa.schema(count_fields | coef_fields)

        def fit_asset(table: pa.Table) -> pa.Table:
            sample = Sample.of(table.sort_by("bar_date"), inputs)
            if not sample.totals.has_both_labels:
                return schema.empty_table()
            (coefficients,) = _fit_coefficients(sample, [Fit(self)])
            values = [
                table["asset_id"][0].as_py(),
                len(sample),
                sample.label.sum(),
                *coefficients,
            ]
            return pa.table([[value] for value in values], schema=schema)

        input_df = train.select(
            "asset_id", "bar_date", *inputs, "label", F.lit(0).alias("fold")
        )
        by_asset = repartition_for_compute(input_df, "asset_id").groupBy("asset_id")
        return by_asset.applyInArrow(fit_asset, from_arrow_schema(schema))

    @classmethod
    def estimate_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        coefficients = np.array(_fit_coefficients(sample, fits))
        return sigmoid(coefficients[:, :-1] @ x.T + coefficients[:, -1:])


def logistic_probability(
    inputs: Sequence[str], weights: Sequence[Column | float], intercept: Column | float
) -> Column:
    """Return the logistic probability column. Coefficients may be constants or columns."""
    log_odds = (
        sum(F.col(name) * weight for name, weight in zip(inputs, weights)) + intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def run_solvers(
    data: TrainingSet | Sample, solver_views: Mapping[LogisticSolver, BlockTransform]
) -> None:
    """Run the solvers in lockstep until all finish, each on its own view of the training rows."""
    while active := [solver for solver in solver_views if not solver.finished]:
        statistics = [
            chunked_statistic(_block_loss_sums, solver_views[s], s.coefficients)
            for s in active
        ]
        for solver, sums in zip(active, data.add_up(statistics)):
            solver.advance(sums)


def _block_loss_sums(
    sample: Sample, view: BlockTransform, coefficients: np.ndarray
) -> np.ndarray:
    train_block = view(sample)
    return log_loss_sums(train_block.x, train_block.label, coefficients)


def _fit_coefficients(
    data: TrainingSet | Sample, fits: Sequence[Fit]
) -> list[np.ndarray]:
    n_features = len(data.totals.mean)
    solvers = [
        LogisticSolver(n_features, fit.learner.c, fit.learner.max_iter) for fit in fits
    ]
    views = [partial(Sample.without, held_out=fit.held_out) for fit in fits]
    run_solvers(data, dict(zip(solvers, views)))
    return [solver.coefficients for solver in solvers]
