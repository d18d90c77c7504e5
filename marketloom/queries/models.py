"""Queries that train, tune and stack timing classifiers using a chronological train/test split.

The `learner` and `grid` arguments hold each query's hyperparameters. A grid search writes its
results (``cells``) and best ``model`` under `out_dir`; load it with `learning.store.load_model`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED
from marketloom.functions.finance import strategy_return
from marketloom.learning import catalogue
from marketloom.learning.base import Learner
from marketloom.learning.knn import NearestNeighbours
from marketloom.learning.logistic import LogisticRegression
from marketloom.learning.mllib import MllibLearner
from marketloom.learning.naive_bayes import GaussianNaiveBayes
from marketloom.learning.network import NeuralNetwork
from marketloom.learning.own import OwnClassifier
from marketloom.learning.stacking import STACKING_FOLDS, stack
from marketloom.learning.store import load_model
from marketloom.learning.svm import SupportVectorMachine
from marketloom.learning.trees import GradientBoosting, RandomForest
from marketloom.learning.tuning import Search
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.features import MODEL_INPUTS
from marketloom.operators.splits import IS_TEST, IS_TRAIN
from marketloom.plans import scoring
from marketloom.plans.timing_per_asset import tune_per_asset
from marketloom.queries.features import forward_labels, split_by_date
from marketloom.runtime import checkpointed, resolve_output_dir

ParamGrid = Mapping[str, Sequence[Any]]

FOREST = RandomForest(trees=100, max_depth=10, min_split=2, min_leaf=1)
BOOSTING = GradientBoosting(trees=100, learning_rate=0.1, max_depth=3, subsample=1.0)
LOGISTIC = LogisticRegression(c=1.0)
LINEAR_SVM = SupportVectorMachine(c=10.0, kernel="linear")
POLY_SVM = SupportVectorMachine(c=10.0, kernel="poly", gamma="scale")
RBF_SVM = SupportVectorMachine(c=10.0, kernel="rbf", gamma="scale")
POOLED_KNN = NearestNeighbours(k=5, vote="uniform", metric="euclidean")
PER_ASSET_KNN = NearestNeighbours(k=10, vote="distance", metric="manhattan")
NETWORK = NeuralNetwork(layers=(100,), activation="relu", solver="adam", alpha=0.0001)
STACK_BASE_LEARNERS = {"p_forest": FOREST, "p_logistic": LOGISTIC, "p_knn": POOLED_KNN}
SAVED_MODELS = {
    "Random Forest": FOREST,
    "Gradient Boosting": BOOSTING,
    "Logistic Regression": LOGISTIC,
}
TREE_GRID = {"maxDepth": (1, 3, 5)}
NAIVE_BAYES = OwnClassifier(GaussianNaiveBayes)
SMOOTHING_GRID = {"smoothing": (0.000001, 0.0001, 0.01)}
APPROX_SEARCH_RADIUS = 0.6


def random_forest_timing(
    spark: SparkSession, data_dir: str, learner: Learner = FOREST
) -> DataFrame:
    """Predict each test row's class and probability of beating cash with a random forest."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "probability", "prediction"
    )


def gradient_boosting_timing(
    spark: SparkSession, data_dir: str, learner: Learner = BOOSTING
) -> DataFrame:
    """Predict each test row's class and probability of beating cash with gradient boosting."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "probability", "prediction"
    )


def logistic_regression_timing(
    spark: SparkSession, data_dir: str, learner: Learner = LOGISTIC
) -> DataFrame:
    """Predict each test row's class and probability of beating cash with logistic regression."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "probability", "prediction"
    )


def logistic_regression_per_asset(
    spark: SparkSession, data_dir: str, learner: LogisticRegression = LOGISTIC
) -> DataFrame:
    """Fit a logistic regression per asset and return the coefficients for comparison."""
    return learner.fit_per_asset(split_by_date(spark, data_dir).filter(IS_TRAIN))


def linear_svm_timing(
    spark: SparkSession, data_dir: str, learner: Learner = LINEAR_SVM
) -> DataFrame:
    """Predict each test row's class and margin with a linear SVM."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "margin", "prediction"
    )


def poly_svm_timing(
    spark: SparkSession, data_dir: str, learner: Learner = POLY_SVM
) -> DataFrame:
    """Predict each test row's class and margin with a cubic polynomial-kernel SVM."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "margin", "prediction"
    )


def rbf_svm_timing(
    spark: SparkSession, data_dir: str, learner: Learner = RBF_SVM
) -> DataFrame:
    """Predict each test row's class and margin with an RBF-kernel SVM."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "margin", "prediction"
    )


def svm_calibrated_probabilities(
    spark: SparkSession, data_dir: str, learner: Learner = LINEAR_SVM
) -> DataFrame:
    """Return each test row's margin and calibrated probability, which lets an SVM be stacked."""
    calibrated_learner = learner.with_probabilities()
    return _fit_and_predict(
        split_by_date(spark, data_dir), calibrated_learner, "margin", "probability"
    )


def neural_network_timing(
    spark: SparkSession, data_dir: str, learner: Learner = NETWORK
) -> DataFrame:
    """Predict each test row's class and probability of beating cash with a small neural network."""
    return _fit_and_predict(
        split_by_date(spark, data_dir), learner, "probability", "prediction"
    )


def knn_pooled(
    spark: SparkSession, data_dir: str, learner: NearestNeighbours = POOLED_KNN
) -> DataFrame:
    """Classify test rows with k-NN over all assets, including the k-th neighbour's distance."""
    neighbours_df = learner.search(*_split_train_test(split_by_date(spark, data_dir)))
    kth_distance = F.element_at("neighbours.distance", -1).alias("kth_distance")
    return neighbours_df.select(
        *BAR_KEY, "label", "probability", "prediction", kth_distance
    )


def nearest_neighbours_approx(
    spark: SparkSession, data_dir: str, search_radius: float = APPROX_SEARCH_RADIUS
) -> DataFrame:
    """Find five approximate nearest neighbours in the training set for each test row.

    The search prunes tiles that are less likely to contain a neighbour.
    """
    neighbours_df = POOLED_KNN.search(
        *_split_train_test(split_by_date(spark, data_dir)), reach=search_radius
    )
    return neighbours_df.select(
        *BAR_KEY, F.posexplode("neighbours").alias("at", "neighbour")
    ).select(
        *BAR_KEY,
        (F.col("at") + 1).alias("neighbour_rank"),
        F.col("neighbour.asset_id").alias("neighbour_asset_id"),
        F.col("neighbour.bar_date").alias("neighbour_date"),
        F.col("neighbour.label").alias("neighbour_label"),
        "neighbour.distance",
    )


def knn_per_asset(
    spark: SparkSession, data_dir: str, learner: NearestNeighbours = PER_ASSET_KNN
) -> DataFrame:
    """Classify each test row with distance-weighted k-NN over the same asset's training rows."""
    return learner.classify_per_asset(split_by_date(spark, data_dir))


def forward_logistic_forecast(
    spark: SparkSession, data_dir: str, learner: Learner = LOGISTIC
) -> DataFrame:
    """Fit a logistic regression on `forward_labels` and return its test predictions.

    Each prediction includes the forward strategy return it realises.
    """
    strategy_ret = strategy_return("fwd_ret_6m").alias("strategy_ret")
    return _fit_and_predict(
        forward_labels(spark, data_dir),
        learner,
        "probability",
        "prediction",
        strategy_ret,
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.FOREST_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search a random forest, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(FOREST, grid), out_dir)


def tune_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.BOOSTING_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search gradient boosting, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(BOOSTING, grid), out_dir)


def tune_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.LOGISTIC_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search the logistic penalty, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(LOGISTIC, grid), out_dir)


def tune_svm(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.SVM_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search an SVM, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(LINEAR_SVM, grid), out_dir)


def tune_knn(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.KNN_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search k, metric and weighting, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(POOLED_KNN, grid), out_dir)


def tune_neural_network(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = catalogue.NETWORK_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search a neural network, refit and save the best, and return fold accuracies."""
    return _run_grid_search(spark, data_dir, Search(NETWORK, grid), out_dir)


def tune_mllib_classifier(
    spark: SparkSession,
    data_dir: str,
    estimator: Estimator | None = None,
    grid: ParamGrid = TREE_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search any MLlib classifier, refit and save the best, and return fold accuracies.

    `estimator` defaults to a single decision tree.
    """
    learner = MllibLearner(estimator or DecisionTreeClassifier(seed=SEED))
    return _run_grid_search(spark, data_dir, Search(learner, grid), out_dir)


def tune_own_classifier_per_asset(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = NAIVE_BAYES,
    grid: ParamGrid = SMOOTHING_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune a custom classifier per asset and predict test rows with each asset's best parameters.

    The outcome for each asset is written to ``assets`` under `out_dir`.
    """
    out_dir = resolve_output_dir(spark, out_dir, "tuning-per-asset")
    return tune_per_asset(
        split_by_date(spark, data_dir), Search(learner, grid), out_dir
    )["calls"]


def stacking_ensemble(
    spark: SparkSession,
    data_dir: str,
    members: Mapping[str, Learner] = STACK_BASE_LEARNERS,
    folds: int = STACKING_FOLDS,
) -> DataFrame:
    """Return each test row's probabilities from every base learner and from the meta-model."""
    train_df, test_df = _split_train_test(split_by_date(spark, data_dir))
    scored_df = stack(train_df, members, folds=folds).transform(test_df)
    return scored_df.select(*BAR_KEY, "label", *members, "probability", "prediction")


def build_custom_base_learners() -> dict[str, Learner]:
    """Return a margin-only SVM, an MLlib decision tree and a logistic regression.

    ``MllibLearner(LinearSVC(standardization=False), c=10.0)`` can replace the SVM, but its
    optimiser needs ten times as many passes, and a single extreme price can make it diverge.
    """
    tree = MllibLearner(DecisionTreeClassifier(maxDepth=5, seed=SEED))
    return {"p_svm": LINEAR_SVM, "p_tree": tree, "p_logistic": LOGISTIC}


def stack_own_classifiers(
    spark: SparkSession,
    data_dir: str,
    members: Mapping[str, Learner] | None = None,
    folds: int = STACKING_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a stacking ensemble of any classifiers, then reload it and score the test rows.

    `members` defaults to `build_custom_base_learners()`, and the ensemble is saved as ``model``
    under `out_dir`. ``margin`` comes from the first base learner that needed calibration, if any.
    """
    members = members or build_custom_base_learners()
    train_df, test_df = _split_train_test(split_by_date(spark, data_dir))
    model_path = f"{resolve_output_dir(spark, out_dir, 'stack')}/model"
    scoring.stack_and_save(train_df, members, model_path, folds=folds)
    scored_df = load_model(spark, model_path).transform(test_df)
    margin_cols = (
        F.col(col_name)
        for name in members
        if (col_name := f"{name}_margin") in scored_df.columns
    )
    margin = next(margin_cols, F.lit(None).cast("double")).alias("margin")
    return scored_df.select(
        *BAR_KEY, "label", margin, *members, "probability", "prediction"
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save three models, then reload them and score every row, as a later run would."""
    split_df = checkpointed(split_by_date(spark, data_dir))
    out_dir = resolve_output_dir(spark, out_dir, "saved-models")
    scoring.train_and_save(split_df.filter(IS_TRAIN), SAVED_MODELS, f"{out_dir}/models")
    history_df = split_df.select(
        *BAR_KEY, F.expr(IS_TEST).alias("is_test"), "label", *MODEL_INPUTS
    )
    scored_df = scoring.score_saved(
        history_df, f"{out_dir}/models", list(SAVED_MODELS), out_dir
    )
    return scored_df.drop(*MODEL_INPUTS)


def _split_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpointed_df = checkpointed(split_df)
    return checkpointed_df.filter(IS_TRAIN), checkpointed_df.filter(IS_TEST)


def _fit_and_predict(
    split_df: DataFrame, learner: Learner, *output_cols: Column | str
) -> DataFrame:
    train_df, test_df = _split_train_test(split_df)
    return (
        learner.fit(train_df).transform(test_df).select(*BAR_KEY, "label", *output_cols)
    )


def _run_grid_search(
    spark: SparkSession, data_dir: str, search: Search, out_dir: str | None
) -> DataFrame:
    train_df = checkpointed(split_by_date(spark, data_dir).filter(IS_TRAIN))
    return scoring.tune_and_save(
        train_df, search, resolve_output_dir(spark, out_dir, "tuning")
    )
