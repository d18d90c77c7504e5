"""Tests for calibrating and stacking classifiers, including those that only output a margin."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import ml
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasThreshold
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from marketloom.kernels.numeric import sigmoid
from marketloom.learning.base import Fit
from marketloom.learning.mllib import MllibLearner
from marketloom.learning.training_set import TrainingSet
from marketloom.queries import features_sql, models
from tests import brute_force
from tests.brute_force import FEATURE_COLUMNS, fit_least_squares, logit
from tests.compare import to_sorted_pandas, run_sql_to_pandas
from tests.problems import assign_folds, make_noisy_linear_dataset


class MidpointModel(
    ml.Model, HasThreshold, DefaultParamsReadable, DefaultParamsWritable
):
    """Model that outputs a margin (the last feature minus the threshold) but no probability."""

    def _transform(self, dataset):
        margin = vector_to_array("features")[2] - self.getThreshold()
        return dataset.withColumns({"rawPrediction": margin, "prediction": margin > 0})


class MidpointEstimator(ml.Estimator):
    """Custom estimator that thresholds the last feature at the midpoint of the class means."""

    def _fit(self, dataset):
        class_means = (
            dataset.groupBy("label")
            .agg(F.avg(vector_to_array("features")[2]))
            .collect()
        )
        return MidpointModel()._set(
            threshold=(class_means[0][1] + class_means[1][1]) / 2
        )


def compute_midpoint_margins(train, rows):
    return rows.moving_avg - train.groupby("label").moving_avg.mean().mean()


def predict_calibrated_midpoint(train, rows):
    """Fit a sigmoid calibrator on out-of-fold margins and apply it to the full model's margins."""
    oof_margins = train.moving_avg.copy()
    for fold, holdout in train.groupby("fold"):
        oof_margins[holdout.index] = compute_midpoint_margins(
            train[train.fold != fold], holdout
        )
    slope, intercept = brute_force.fit_logistic_regression(
        oof_margins.to_numpy()[:, None], train.label, 1e6
    )
    return sigmoid(slope * compute_midpoint_margins(train, rows) + intercept)


@pytest.fixture(scope="module")
def rows():
    return to_sorted_pandas(assign_folds(make_noisy_linear_dataset(600, seed=1), 3))


@pytest.fixture(scope="module")
def data(spark, rows):
    return TrainingSet(
        spark.createDataFrame(rows).coalesce(1), tuple(FEATURE_COLUMNS), 3
    )


def test_holdout_rows_do_not_leak_into_model_or_calibrator(data, rows):
    model, oof_df = (
        MllibLearner(MidpointEstimator()).with_probabilities().cross_fit(data)
    )
    oof_probabilities = to_sorted_pandas(oof_df).probability
    for fold, holdout in rows.groupby("fold"):
        expected = predict_calibrated_midpoint(rows[rows.fold != fold], holdout)
        np.testing.assert_allclose(
            oof_probabilities[holdout.index], expected, atol=1e-9
        )
    refit_probabilities = to_sorted_pandas(model.transform(data.rows)).probability
    np.testing.assert_allclose(
        refit_probabilities, predict_calibrated_midpoint(rows, rows), atol=1e-9
    )
    assert abs(refit_probabilities - sigmoid(80 * rows.moving_avg)).mean() < 0.03


@pytest.mark.parametrize("mllib_svm", [False, True])
def test_saved_stacking_model_is_calibrated_with_logistic_meta_learner(
    spark, small_dir, mllib_svm
):
    base_learners = models.build_custom_base_learners() | {
        "p_svm": MllibLearner(LinearSVC())
    }
    options = {"members": base_learners, "folds": 3} if mllib_svm else {}
    split_pdf = run_sql_to_pandas(features_sql.SPLIT_BY_DATE_SQL, small_dir)
    train = split_pdf[split_pdf.split == "train"]
    test = to_sorted_pandas(split_pdf[split_pdf.split == "test"])
    actual = to_sorted_pandas(models.stack_own_classifiers(spark, small_dir, **options))
    unsaturated = actual[actual.p_svm.between(1e-4, 0.9999)]

    assert list(actual)[2:] == [
        "label",
        "margin",
        *base_learners,
        "probability",
        "prediction",
    ]
    assert actual.label.equals(test.label)
    assert fit_least_squares(test[FEATURE_COLUMNS], actual.margin)[1] < 1e-9
    assert fit_least_squares(unsaturated.margin, logit(unsaturated.p_svm))[1] < 1e-8
    baseline_brier_score = ((train.label.mean() - test.label) ** 2).mean()
    assert ((actual.p_svm - actual.label) ** 2).mean() < baseline_brier_score / 2
    assert actual.p_tree.nunique() <= 2**5
    expected_logistic = brute_force.predict_logistic_probabilities(train, test)
    np.testing.assert_allclose(actual.p_logistic, expected_logistic, 1e-4)
    assert (
        fit_least_squares(actual[[*base_learners]], logit(actual.probability))[1] < 1e-8
    )
    baseline_accuracy = ((test.moving_avg > 0) == test.label).mean()
    assert (actual.prediction == actual.label).mean() > baseline_accuracy - 0.1


def test_mllib_learner_repr_depends_only_on_params(spark):
    first_repr, same_params_repr, other_params_repr = (
        repr(MllibLearner(ml.Pipeline(stages=[LinearSVC(maxIter=max_iter)])))
        for max_iter in (5, 5, 6)
    )
    assert first_repr == same_params_repr != other_params_repr
