"""Probability calibration for any classifier, using Platt scaling on its margins (Platt, 1999).

A model is overconfident on its own training rows, so each fit is calibrated with *inner* fits, each
of which holds out one additional fold and produces that fold's margins. Inner fits are deduplicated
across outer fits: stacking over five folds takes 16 fits instead of 31.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.kernels.logistic import LogisticSolver
from marketloom.kernels.numeric import PROBABILITY_EPSILON, sigmoid
from marketloom.kernels.samples import Sample, Totals
from marketloom.learning.base import (
    Fit,
    Learner,
    Model,
    score_held_out,
    with_prediction,
)
from marketloom.learning.logistic import logistic_probability, run_solvers
from marketloom.learning.training_set import TrainingSet
from marketloom.runtime import checkpointed

CALIBRATION_FOLDS = 5

# Weak regularisation allows a steep slope for tiny margins but keeps it finite on separable data.
_PLATT_C = 1e6
_MAX_PLATT_ITERATIONS = 1000


@dataclass(eq=False)
class CalibratedModel(Model):
    """Adds the `model`'s `margin` and predicts with 1 / (1 + exp(-(slope * margin + offset))).

    If the model outputs no margin, uses the logit of its probability, or else of its prediction.
    """

    model: Model
    slope: float = 1.0
    offset: float = 0.0

    @property
    def row_wise(self) -> bool:
        return self.model.row_wise

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.model.transform(dataset.drop("margin", "probability"))
        if "margin" not in scored.columns:
            prob = F.col(
                "probability" if "probability" in scored.columns else "prediction"
            )
            odds = (prob + PROBABILITY_EPSILON) / (1 - prob + PROBABILITY_EPSILON)
            scored = scored.withColumn("margin", F.log(odds))
        return with_prediction(
            scored, logistic_probability(["margin"], [self.slope], self.offset)
        )


@dataclass(frozen=True)
class Calibrated(Learner):
    """Wraps a `learner` with a sigmoid calibrator fitted by log loss to its out-of-fold margins.

    `fit` creates `folds` folds for calibration; a grid search or stack reuses its existing folds.
    Parameter grids refer to the settings of the wrapped learner.
    """

    learner: Learner
    folds: int = CALIBRATION_FOLDS

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("calibration needs at least two folds")

    @property
    def folds_needed(self) -> int:
        return self.folds

    def with_settings(self, **settings: Any) -> Calibrated:
        return dataclasses.replace(self, learner=self.learner.with_settings(**settings))

    def shared_work(self) -> Hashable:
        return self.learner.shared_work()

    def require_pooled(self) -> None:
        self.learner.require_pooled()

    def require_per_asset(self) -> None:
        self.learner.require_per_asset()

    def can_learn(self, totals: Totals) -> bool:
        inner_totals = [totals.without([fold]) for fold in range(len(totals.rows))]
        return totals.has_both_labels and all(map(self.learner.can_learn, inner_totals))

    @classmethod
    def _fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        plan = _NestedCVPlan(fits, data.folds)
        models = plan.family.fit_many(data, [*plan.inner, *plan.outer])
        inner_models = [CalibratedModel(model) for model in models[: len(plan.inner)]]
        scored = checkpointed(score_held_out(data, plan.inner, inner_models, "margin"))
        curves = plan.curves(TrainingSet(scored, ("margin", "fit_no"), data.folds))
        outer_models = models[len(plan.inner) :]
        return [
            CalibratedModel(model, *curve)
            for model, curve in zip(outer_models, curves.tolist())
        ]

    @classmethod
    def estimate_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        plan = _NestedCVPlan(fits, len(sample.totals.rows))
        all_fits = [*plan.inner, *plan.outer]
        all_rows = np.vstack([sample.x, x])
        margins = plan.family.margins_in_task(sample, all_fits, all_rows)
        fit_idx, row_idx = np.nonzero(
            [~sample.outside(fit.held_out) for fit in plan.inner]
        )
        scores = np.column_stack([margins[fit_idx, row_idx], fit_idx])
        curves = plan.curves(
            Sample(scores, sample.label[row_idx], sample.fold[row_idx])
        )
        return sigmoid(
            curves[:, :1] * margins[len(plan.inner) :, len(sample) :] + curves[:, 1:]
        )


class _NestedCVPlan:
    """The `outer` fits of the wrapped learners and the deduplicated `inner` fits they require."""

    def __init__(self, fits: Sequence[Fit], folds: int) -> None:
        self.outer = [Fit(fit.learner.learner, fit.held_out) for fit in fits]
        self.family = type(self.outer[0].learner)
        fit_indices: dict[Fit, int] = {}
        self._scorers = [
            {
                fold: fit_indices.setdefault(
                    Fit(learner, held_out | {fold}), len(fit_indices)
                )
                for fold in range(folds)
                if fold not in held_out
            }
            for learner, held_out in self.outer
        ]
        self.inner = list(fit_indices)

    def curves(self, scored: TrainingSet | Sample) -> np.ndarray:
        """Fit each outer fit's Platt slope and offset from (margin, inner fit index) rows."""
        solvers = [
            LogisticSolver(1, _PLATT_C, _MAX_PLATT_ITERATIONS) for _ in self.outer
        ]
        views = [partial(_select_fold_margins, scorers) for scorers in self._scorers]
        run_solvers(scored, dict(zip(solvers, views)))
        return np.array([solver.coefficients for solver in solvers])


def _select_fold_margins(scorers: Mapping[int, int], scored: Sample) -> Sample:
    """Select each fold's margins from the inner fit that `scorers` maps the fold to."""
    masks = [
        (scored.fold == fold) & (scored.x[:, 1] == fit_idx)
        for fold, fit_idx in scorers.items()
    ]
    selected = scored[np.any(masks, axis=0)]
    return Sample(selected.x[:, :1], selected.label, selected.fold)
