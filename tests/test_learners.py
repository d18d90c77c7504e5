"""Tests for the classifiers on small synthetic datasets."""

from __future__ import annotations

import numpy as np
import pytest
from marketloom.learning import training_set
from marketloom.learning.logistic import LogisticRegression
from marketloom.learning.training_set import TrainingSet
from tests import brute_force
from tests.compare import to_sorted_pandas
from tests.problems import make_circle_dataset


def family(learner):
    return type(learner).__name__


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(make_circle_dataset(1500, seed=1))


@pytest.fixture(scope="module")
def unseen(spark):
    return spark.createDataFrame(make_circle_dataset(400, seed=2))


def test_logistic_regression_handles_constant_and_small_scale_features(spark):
    train_pdf = make_circle_dataset(500, seed=4).assign(
        volatility=0.25, momentum=lambda pdf: pdf.momentum * 1e-9
    )
    train_pdf = to_sorted_pandas(
        train_pdf.assign(label=(train_pdf.moving_avg > 0.01).astype("int32"))
    )
    train_df = spark.createDataFrame(train_pdf)
    predictions = to_sorted_pandas(
        LogisticRegression().fit(train_df).transform(train_df)
    )
    np.testing.assert_allclose(
        predictions.probability,
        brute_force.predict_logistic_probabilities(train_pdf, train_pdf),
        1e-4,
    )


def test_multi_stage_aggregation_sums_all_partitions(train, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr(training_set, "MAX_PARTIAL_SUMS", 3)
    dataset = TrainingSet.of(train)
    counts, label_sum = dataset.add_up(
        [
            lambda batch: np.array([1, len(batch)]),
            lambda batch: batch.label.sum(keepdims=True),
        ]
    )
    assert counts.tolist() == [15, 1500]
    assert label_sum == dataset.totals.positives


@pytest.mark.parametrize(
    "build",
    [
        lambda: LogisticRegression(c=0),
    ],
)
def test_invalid_hyperparameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
