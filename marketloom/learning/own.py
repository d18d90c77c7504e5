"""Learner adapter for user-defined NumPy classifiers, fitted separately for each asset."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark import cloudpickle

from marketloom.kernels.numeric import logit
from marketloom.kernels.samples import Sample
from marketloom.learning.base import Fit, FitError, Learner, Model, require_choice
from marketloom.learning.calibration import Calibrated
from marketloom.learning.training_set import TrainingSet

CALLS, PROBABILITIES, MARGINS = METHODS = (
    "predict",
    "predict_proba",
    "decision_function",
)


@dataclass(frozen=True)
class OwnClassifier(Learner):
    """Fits a new ``make(**settings)`` each time. Parameter grids refer to `make`'s keywords.

    The factory `make` must return an object with ``fit(x, label)`` and ``predict(x)``, for features
    of shape [row, feature] and 0/1 labels. Rows are scored with `method`. Stacking uses
    ``predict_proba`` if available; otherwise it calibrates ``decision_function``, falling back to
    ``predict``. `make` must be importable on executors, unless it is defined in the main script or
    inside a function.

    The classifier needs all its training rows in one task, so pooled fits are not supported.
    """

    make: Callable[..., Any]
    settings: Mapping[str, Any] = field(default_factory=dict, hash=False)
    method: str = CALLS

    def __post_init__(self) -> None:
        require_choice("method", self.method, METHODS)

    def with_settings(self, **settings: Any) -> OwnClassifier:
        return dataclasses.replace(self, settings={**self.settings, **settings})

    def with_probabilities(self) -> Learner:
        classifier = self.make(**self.settings)
        method = next(
            name
            for name in (PROBABILITIES, MARGINS, CALLS)
            if hasattr(classifier, name)
        )
        learner = dataclasses.replace(self, method=method)
        return learner if method == PROBABILITIES else Calibrated(learner)

    def shared_work(self) -> Hashable:
        """Group fits by factory, so an asset's rows are shuffled once for all settings."""
        return self.make

    def require_pooled(self) -> None:
        raise TypeError(
            f"{self} needs its rows in one task; use an MllibLearner on pooled rows"
        )

    def require_per_asset(self) -> None:
        try:
            classifier = self.make(**self.settings)
            cloudpickle.dumps(self)
        except Exception as error:
            raise TypeError(
                f"{self} cannot be made and sent to executors: {error}"
            ) from error
        for name in ("fit", self.method):
            if not callable(getattr(classifier, name, None)):
                raise TypeError(f"{type(classifier).__name__} has no method {name}")

    @classmethod
    def _fit_many(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
        raise TypeError(f"{cls.__name__} cannot be fitted on pooled rows")

    @classmethod
    def estimate_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        scores = cls._scores_in_task(sample, fits, x)
        return (
            (scores > 0).astype(float) if fits[0].learner.method == MARGINS else scores
        )

    @classmethod
    def margins_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        scores = cls._scores_in_task(sample, fits, x)
        return scores if fits[0].learner.method == MARGINS else logit(scores)

    @classmethod
    def _scores_in_task(
        cls, sample: Sample, fits: Sequence[Fit], x: np.ndarray
    ) -> np.ndarray:
        try:
            return np.array(
                [
                    learner._scores(sample.without(held_out), x)
                    for learner, held_out in fits
                ]
            )
        except MemoryError:
            raise
        except Exception as error:
            raise FitError(f"{type(error).__name__}: {error}") from error

    def _scores(self, train_block: Sample, x: np.ndarray) -> np.ndarray:
        classifier = self.make(**self.settings)
        classifier.fit(train_block.x, train_block.label)
        scores = np.asarray(getattr(classifier, self.method)(x.copy()), float)
        if self.method == PROBABILITIES and scores.ndim == 2:
            scores = scores[:, 1]
        if scores.shape != (len(x),) or not np.isfinite(scores).all():
            raise ValueError(f"{self.method} must give one finite number per row")
        return scores
