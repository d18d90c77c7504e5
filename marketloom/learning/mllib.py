"""Learner adapter for ``pyspark.ml`` classifiers, for tuning, stacking and pooled backtests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.learning.base import Fit, Learner, Model, require_positive
from marketloom.learning.calibration import Calibrated
from marketloom.learning.training_set import TrainingSet
from marketloom.runtime import checkpointed, run_concurrently


@dataclass(eq=False)
class MllibModel(Model):
    """A fitted pipeline of a vector assembler and a classifier."""

    pipeline: PipelineModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(dataset)
        outputs = {"prediction": F.col("prediction").cast("int")}
        if "probability" in scored.columns:
            outputs["probability"] = _positive_class_score(scored, "probability")
        elif "rawPrediction" in scored.columns:
            outputs["margin"] = _positive_class_score(scored, "rawPrediction")
        return scored.withColumns(outputs).drop(
            *set(scored.columns) - {*dataset.columns, *outputs}
        )


@dataclass(frozen=True, repr=False)
class MllibLearner(Learner):
    """Wraps a built-in, pipeline or custom `estimator` that uses MLlib's default column names.

    Parameter grids refer to the estimator's params or to `c`. If `c` is set, each fit uses a
    ``regParam`` of 1 / (`c` * training row count), to match the other learners' regularisation.
    """

    estimator: Estimator
    c: float | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.estimator, Estimator):
            raise TypeError(f"{self.estimator!r} is not a pyspark.ml Estimator")
        if self.c is not None:
            require_positive(c=self.c)
            if not self.estimator.hasParam("regParam"):
                raise ValueError(f"c stands for a regParam, which {self} does not have")

    def __repr__(self) -> str:
        """Describe the estimator by its params, which unlike its uid are stable across runs."""
        return f"MllibLearner({_format_param(self.estimator)}, c={self.c})"

    def with_settings(self, **settings: Any) -> MllibLearner:
        c = settings.pop("c", self.c)
        params = {
            self.estimator.getParam(name): value for name, value in settings.items()
        }
        return MllibLearner(self.estimator.copy(params), c)

    def with_probabilities(self) -> Learner:
        classifier = self.estimator
        while isinstance(classifier, Pipeline):
            classifier = classifier.getStages()[-1]
        return self if classifier.hasParam("probabilityCol") else Calibrated(self)

    @classmethod
    def _fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        """Fit all models on feature vectors that are assembled once.

        Partitioning depends only on the data.
        """
        assembler = VectorAssembler(inputCols=list(data.inputs), outputCol="features")
        assembled = assembler.transform(data.dealt())
        features_df = checkpointed(assembled.select("features", "label", "fold"))

        def fit_one(learner: MllibLearner, held_out: frozenset[int]) -> Model:
            estimator = learner.estimator.copy()
            if learner.c is not None:
                reg_param = 1 / (learner.c * data.totals.without(held_out).count)
                estimator.set(estimator.getParam("regParam"), reg_param)
            train_df = features_df.filter(~F.col("fold").isin(list(held_out)))
            return MllibModel(PipelineModel([assembler, estimator.fit(train_df)]))

        return run_concurrently(
            data.rows.sparkSession, [partial(fit_one, *fit) for fit in fits]
        )


def _positive_class_score(scored: DataFrame, col_name: str) -> Column:
    is_vector = isinstance(scored.schema[col_name].dataType, VectorUDT)
    return vector_to_array(col_name)[1] if is_vector else F.col(col_name).cast("double")


def _format_param(value: Any) -> str:
    if isinstance(value, Params):
        set_params = [param for param in value.params if value.isSet(param)]
        settings = (
            f"{param.name}={_format_param(value.getOrDefault(param))}"
            for param in set_params
        )
        return f"{type(value).__qualname__}({', '.join(settings)})"
    return (
        f"[{', '.join(map(_format_param, value))}]"
        if isinstance(value, list)
        else repr(value)
    )
