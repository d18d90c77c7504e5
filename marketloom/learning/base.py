"""Base classes and shared utilities for all classifier families."""

from __future__ import annotations

import dataclasses
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.kernels.numeric import logit
from marketloom.kernels.samples import Sample, Totals, chunked_statistic
from marketloom.learning.training_set import TrainingSet
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.features import MODEL_INPUTS

T = TypeVar("T")

# Maps a feature matrix [row, feature] to scores, where a score above 0.5 predicts class 1.
PredictFn = Callable[[np.ndarray], np.ndarray]

# Maximum models scored per scan; many more would make the query plan too deep to analyze.
MODELS_PER_SCAN = 32


class FitError(Exception):
    """Raised when a classifier fails to fit one asset. Other assets can still be processed."""


@dataclass(eq=False)
class Model(Transformer):
    """A fitted classifier. `transform` adds `prediction`, and a `probability` or a `margin`."""

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def row_wise(self) -> bool:
        """Whether `transform` is only a projection, so that several models can share a scan."""
        return True

    def estimator(self) -> PredictFn | None:
        """Return a prediction function that tasks can call, or None if scoring requires Spark."""
        return None


@dataclass(eq=False)
class NullModel(Model):
    """Placeholder for a fit with too few rows or a single class. `transform` returns no rows."""

    row_wise = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        null_score = F.lit(None).cast("double")
        return with_prediction(
            dataset.limit(0).withColumn("margin", null_score), null_score
        )


class Fit(NamedTuple):
    """A model to fit: its hyperparameters and the folds held out from training."""

    learner: Learner
    held_out: frozenset[int] = frozenset()


@dataclass(frozen=True)
class Learner(ABC):
    """A classifier's hyperparameters. The class methods batch many fits of one model family."""

    def fit(
        self, train_df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
    ) -> Model:
        """Fit on keyed, labelled rows. They are read several times, so checkpoint them first."""
        self.require_pooled()
        return self.fit_many(
            TrainingSet.of(train_df, feature_cols, self.folds_needed), [Fit(self)]
        )[0]

    @property
    def folds_needed(self) -> int:
        """The number of folds that `fit` creates for the learner's internal use."""
        return 1

    def with_settings(self, **settings: Any) -> Learner:
        """Return a copy with the given hyperparameters replaced."""
        return dataclasses.replace(self, **settings)

    def with_probabilities(self) -> Learner:
        """Return a variant whose models output `probability`, as required for stacking."""
        return self

    def shared_work(self) -> Hashable:
        """Return a grouping key shared by learners that are cheaper to fit in one batch."""
        return self

    def require_pooled(self) -> None:
        """Raise a `TypeError` with the reason if this learner does not support pooled training."""

    def require_per_asset(self) -> None:
        """Raise a `TypeError` with the reason if this learner cannot be trained per asset."""
        if self.estimate_in_task.__func__ is Learner.estimate_in_task.__func__:
            raise TypeError(
                f"{self} is fitted by Spark jobs, which one asset's task cannot run"
            )

    def can_learn(self, stats: Totals) -> bool:
        """Return whether training data with these statistics is sufficient for a fit."""
        return stats.has_both_labels

    @classmethod
    def fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        """Return one model per fit, with a `NullModel` where the training data is insufficient."""
        trainable_fits = [
            fit
            for fit in dict.fromkeys(fits)
            if fit.learner.can_learn(data.totals.without(fit.held_out))
        ]
        models = (
            dict(zip(trainable_fits, cls._fit_many(data, trainable_fits)))
            if trainable_fits
            else {}
        )
        return [models.get(fit) or NullModel() for fit in fits]

    @classmethod
    @abstractmethod
    def _fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        """Train one model per fit. The fits are distinct and all have sufficient training data."""

    @classmethod
    def count_hits(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[int]:
        """Count each fit's correct held-out predictions. All fits must have sufficient data."""
        models = cls.fit_many(data, fits)
        if all(estimators := [model.estimator() for model in models]):
            statistics = [
                chunked_statistic(_hits, *args) for args in zip(estimators, fits)
            ]
            return [int(num_correct) for (num_correct,) in data.add_up(statistics)]
        scored_df = score_held_out(data, fits, models, "prediction")
        num_correct = dict(
            scored_df.where("prediction = label").groupBy("fit_no").count().collect()
        )
        return [num_correct.get(fit_no, 0) for fit_no in range(len(fits))]

    def cross_fit(self, data: TrainingSet) -> tuple[Model, DataFrame]:
        """Return a model fitted on all rows, and each row's out-of-fold `probability`."""
        fits = build_fold_fits([self], data.folds)
        model, *fold_models = self.fit_many(data, [Fit(self), *fits])
        if all(estimators := [fold_model.estimator() for fold_model in fold_models]):
            return model, predict_out_of_fold(data, estimators)
        return model, score_held_out(data, fits, fold_models, "probability").drop(
            "fit_no", "fold"
        )

    @classmethod
    def estimate_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        """Fit on one asset's rows and return scores [fit, row of `x`]; above 0.5 predicts 1."""
        raise NotImplementedError(f"{cls.__name__} can only be fitted on pooled rows")

    @classmethod
    def margins_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        """Like `estimate_in_task`, but return unbounded margins; above 0 predicts 1."""
        return logit(cls.estimate_in_task(sample, fits, x))


def build_fold_fits(learners: Iterable[Learner], num_folds: int) -> list[Fit]:
    """Build one cross-validation fit per learner and held-out fold, ordered by learner."""
    return [
        Fit(learner, frozenset([fold]))
        for learner in learners
        for fold in range(num_folds)
    ]


def group_by_key(
    items: Iterable[T], key: Callable[[T], Hashable]
) -> dict[Any, list[T]]:
    """Group items by `key`, for example to batch fits that can share computation."""
    groups: dict[Any, list[T]] = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def predict_out_of_fold(
    data: TrainingSet, estimators: Sequence[PredictFn]
) -> DataFrame:
    """Compute each row's out-of-fold `probability` using ``estimators[fold]``."""
    probability = score_in_batches(
        partial(_by_own_fold, estimators), [*data.inputs, "fold"]
    )
    return data.rows.select(*BAR_KEY, "label", probability.alias("probability"))


def score_held_out(
    data: TrainingSet, fits: Sequence[Fit], models: Sequence[Model], output_col: str
) -> DataFrame:
    """Score each fit's held-out rows, returning the model's `output_col` tagged with `fit_no`.

    Models that are `row_wise` are batched into shared scans.
    """
    is_held_out = [F.col("fold").isin(list(fit.held_out)) for fit in fits]
    row_wise_fit_nos = [fit_no for fit_no, model in enumerate(models) if model.row_wise]
    singleton_batches = [
        [fit_no] for fit_no, model in enumerate(models) if not model.row_wise
    ]

    def score_batch(fit_nos: Sequence[int]) -> DataFrame:
        df = data.rows.where(reduce(operator.or_, (is_held_out[i] for i in fit_nos)))
        result_cols = []
        for fit_no in fit_nos:
            score_struct = F.struct(F.lit(fit_no).alias("fit_no"), output_col)
            result_cols.append(f"_outcome_{fit_no}")
            result = F.when(is_held_out[fit_no], score_struct).alias(result_cols[-1])
            df = models[fit_no].transform(df).select(*df.columns, result)
        scored_df = df.select(
            *BAR_KEY, "label", "fold", F.inline(F.array(*result_cols))
        )
        return scored_df.dropna(subset="fit_no")

    return reduce(
        DataFrame.unionByName,
        map(
            score_batch,
            [*batched(row_wise_fit_nos, MODELS_PER_SCAN), *singleton_batches],
        ),
    )


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add `probability` and `prediction` columns, predicting 1 above a threshold of 0.5."""
    scored_df = df.withColumn("probability", probability)
    return scored_df.withColumn("prediction", F.expr("int(probability > 0.5)"))


def score_in_batches(
    score_fn: Callable[[np.ndarray], np.ndarray], input_cols: Sequence[str]
) -> Column:
    """Apply `score_fn` to the matrix of `input_cols` in a vectorized Arrow UDF."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            score_fn(np.column_stack(columns).astype(float)), from_pandas=True
        )

    return F.arrow_udf(apply, "double")(*input_cols)


def require_choice(name: str, value: object, choices: Sequence[str]) -> None:
    """Raise a `ValueError` if `value` is not one of `choices`."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {choices}, not {value!r}")


def require_positive(**settings: float) -> None:
    """Raise a `ValueError` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value!r}")


def _hits(sample: Sample, estimator: PredictFn, fit: Fit) -> np.ndarray:
    validation_block = sample.within(fit.held_out)
    return ((estimator(validation_block.x) > 0.5) == validation_block.label).sum(
        keepdims=True
    )


def _by_own_fold(
    estimators: Sequence[PredictFn], inputs_and_fold: np.ndarray
) -> np.ndarray:
    x = inputs_and_fold[:, :-1]
    folds = inputs_and_fold[:, -1]
    scores = np.empty(len(x))
    for fold, estimator in enumerate(estimators):
        scores[folds == fold] = estimator(x[folds == fold])
    return scores
