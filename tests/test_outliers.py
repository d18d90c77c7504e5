"""Tests for model robustness to a single deliberately corrupted price in the market bars."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from marketloom.queries import features_sql, models
from tests.compare import collect_column, run_sql, run_sql_to_pandas


def build_features_with_outlier(source_dir, target_dir, factor):
    """Copy the tables, scale one training price by `factor`, and return train and test features."""
    price_expr = f"adj_close * if(asset_id = 1 AND bar_date = '2001-09-01', {factor}, 1) AS adj_close"
    bars = run_sql(f"SELECT * REPLACE ({price_expr}) FROM market_bars", source_dir)
    pq.write_table(bars, target_dir / "market_bars.parquet")
    shutil.copyfile(
        f"{source_dir}/rate_sheet.parquet", target_dir / "rate_sheet.parquet"
    )
    split_pdf = run_sql_to_pandas(features_sql.SPLIT_BY_DATE_SQL, str(target_dir))
    assert split_pdf.volatility.max() > 1000
    return split_pdf[split_pdf.split == "train"], split_pdf[split_pdf.split == "test"]


@pytest.mark.parametrize("tables", ["small_dir", "data_dir"])
def test_neural_network_is_robust_to_price_outlier(spark, request, tmp_path, tables):
    _, test = build_features_with_outlier(
        request.getfixturevalue(tables), tmp_path, 1e4
    )
    predictions = models.neural_network_timing(spark, str(tmp_path)).toPandas()
    baseline_accuracy = ((test.moving_avg > 0) == test.label).mean()
    assert (
        predictions.prediction == predictions.label
    ).mean() > baseline_accuracy - 0.1


def compute_kernel_errors(feature_map, x):
    mapped_features = feature_map.design(x)[:, :-1]
    squared_distances = ((x[:, None] - x) ** 2).sum(axis=2)
    return abs(
        mapped_features @ mapped_features.T
        - np.exp(-feature_map.gamma * squared_distances)
    )


def test_rbf_svm_grid_search_is_robust_to_price_outlier(spark, data_dir, tmp_path):
    build_features_with_outlier(data_dir, tmp_path, 1e4)
    param_grid = {"c": (1.0, 10.0), "gamma": ("auto",), "kernel": ("rbf",)}
    clean_accuracies, corrupted_accuracies = (
        collect_column(
            models.tune_svm(spark, input_dir, param_grid), "mean_accuracy", "cell_no"
        )
        for input_dir in (data_dir, str(tmp_path))
    )
    assert min(clean_accuracies) > 0.9 and corrupted_accuracies == pytest.approx(
        clean_accuracies, abs=0.005
    )
