"""Queries that backtest the stored market-timing predictions over the test period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import backtest
from marketloom.operators.backtest import (
    PREDICTION_KEY,
    CONFUSION_CELLS,
    MODEL_ASSET_KEY,
    METRIC_COLUMNS,
    SUMMARY_COLUMNS,
)
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.splits import IS_TEST, LOG_FULL_SPLIT, DEFAULT_SPLIT
from marketloom.queries.features import (
    forward_labels,
    market_features,
    market_features_log_full,
)
from marketloom.runtime import resolve_output_dir
from marketloom.sources.sinks import write_report
from marketloom.sources.tables import read_table

# Models with stored predictions, listed in tie-break order.
TIMING_MODELS = ("trend", "reversal", "calm", "blend", "bull", "bear")


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy return and excess return over cash for each test-period prediction."""
    returns_df = backtest.with_strategy_returns(
        _load_scored_predictions(spark, data_dir)
    )
    return returns_df.select(
        *PREDICTION_KEY, "prediction", "strategy_ret", "excess_ret"
    )


def strategy_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess return's mean, standard deviation and Sharpe ratio per model and asset."""
    metrics_df = backtest.compute_performance_metrics(
        _load_scored_predictions(spark, data_dir), MODEL_ASSET_KEY
    )
    return metrics_df.select(
        *MODEL_ASSET_KEY, "n_calls", "mean_excess", "sd_excess", "sharpe"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and classification metrics per model and asset."""
    metrics_df = backtest.compute_performance_metrics(
        _load_scored_predictions(spark, data_dir), MODEL_ASSET_KEY
    )
    return metrics_df.select(
        *MODEL_ASSET_KEY, "n_calls", *CONFUSION_CELLS, *METRIC_COLUMNS
    )


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise performance per model for model selection, weighting all predictions equally."""
    return backtest.compute_performance_metrics(
        _load_scored_predictions(spark, data_dir)
    ).select("model_name", *SUMMARY_COLUMNS)


def top_models(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` models by Sharpe ratio for each asset, as candidates for its ensemble."""
    ranked_df = backtest.rank_top_models(
        strategy_sharpe(spark, data_dir), TIMING_MODELS, k, ["asset_id"]
    )
    return ranked_df.select("asset_id", "model_rank", "model_name", "sharpe")


def sharpe_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model's per-asset Sharpe ratios.

    These show whether a model performs well across assets or only on a few.
    """
    return backtest.compute_sharpe_quantiles(strategy_sharpe(spark, data_dir))


def cumulative_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log return per model and asset at each prediction date."""
    curves_df = backtest.with_cumulative_log_returns(
        _load_scored_predictions(spark, data_dir)
    )
    return curves_df.select(*PREDICTION_KEY, "log_ret", "cum_log_ret")


def benchmark_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log returns of the buy-and-hold and risk-free benchmarks."""
    curves_df = backtest.with_cumulative_log_returns(
        backtest.build_benchmark_predictions(load_test_features(spark, data_dir))
    )
    return curves_df.select(
        F.col("model_name").alias("series"), *BAR_KEY, "log_ret", "cum_log_ret"
    )


def log_strategy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative strategy returns from log returns, alongside market and cash returns."""
    features_df = LOG_FULL_SPLIT.assign(
        market_features_log_full(spark, data_dir)
    ).filter(IS_TEST)
    curves_df = backtest.with_cumulative_returns(
        backtest.join_predictions_to_features(
            _read_predictions(spark, data_dir), features_df
        )
    )
    return curves_df.select(
        *PREDICTION_KEY,
        F.col("ret_6m").alias("market_ret"),
        F.col("rf_6m").alias("cash_ret"),
        "strategy_ret",
        "cum_ret",
    )


def monthly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid prediction as a human-readable investment decision with its month."""
    return backtest.format_decisions(
        backtest.clean_predictions(_read_predictions(spark, data_dir))
    )


def non_overlapping_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total strategy, market and cash returns, using every sixth month to avoid overlap."""
    features_df = load_test_features(spark, data_dir)
    return backtest.compute_non_overlapping_totals(
        _read_predictions(spark, data_dir), features_df
    )


def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `performance_summary` on forward returns, which are what a trader would realise."""
    forward_df = forward_labels(spark, data_dir).filter(IS_TEST)
    scored_df = backtest.join_predictions_to_features(
        _read_predictions(spark, data_dir), forward_df
    )
    return backtest.compute_performance_metrics(scored_df, market="fwd_ret_6m").select(
        "model_name", *SUMMARY_COLUMNS
    )


def write_prediction_report(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = TIMING_MODELS,
    interval: int = backtest.REPORT_INTERVAL,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of every `interval`-th test month with one column per model, and read it back."""
    features_df = load_test_features(spark, data_dir)
    report_df = backtest.build_prediction_report(
        _read_predictions(spark, data_dir), features_df, models, interval
    )
    out_dir = resolve_output_dir(spark, out_dir, "predictions")
    return write_report(report_df, f"{out_dir}/report")


def load_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled features for the test period."""
    return DEFAULT_SPLIT.assign(market_features(spark, data_dir)).filter(IS_TEST)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timing_calls")


def _load_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.join_predictions_to_features(
        _read_predictions(spark, data_dir), load_test_features(spark, data_dir)
    )
