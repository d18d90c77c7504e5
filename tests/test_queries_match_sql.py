"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from marketloom.queries import (
    backtests,
    backtests_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    portfolios,
    portfolios_sql,
    screens,
    screens_sql,
    streams,
)
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    ingestion.load_market_bars: ingestion_sql.LOAD_MARKET_BARS_SQL,
    ingestion.ingest_bar_files: ingestion_sql.INGEST_BAR_FILES_SQL,
    ingestion.bar_file_quarantine: ingestion_sql.BAR_FILE_QUARANTINE_SQL,
    ingestion.merge_bar_downloads: ingestion_sql.MERGE_BAR_DOWNLOADS_SQL,
    ingestion.load_risk_free_rates: ingestion_sql.LOAD_RISK_FREE_RATES_SQL,
    ingestion.unpivot_panel: ingestion_sql.UNPIVOT_PANEL_SQL,
    ingestion.monthly_bars: ingestion_sql.MONTHLY_BARS_SQL,
    ingestion.upsert_allocations: ingestion_sql.UPSERT_ALLOCATIONS_SQL,
    features.price_returns: features_sql.PRICE_RETURNS_SQL,
    features.rolling_features: features_sql.ROLLING_FEATURES_SQL,
    features.cash_rate_conventions: features_sql.CASH_RATE_CONVENTIONS_SQL,
    features.rate_alignment_drift: features_sql.RATE_ALIGNMENT_DRIFT_SQL,
    features.market_features: features_sql.MARKET_FEATURES_SQL,
    features.market_features_log_full: features_sql.MARKET_FEATURES_LOG_FULL_SQL,
    features.market_features_log_recent: features_sql.MARKET_FEATURES_LOG_RECENT_SQL,
    features.market_features_asof: features_sql.MARKET_FEATURES_ASOF_SQL,
    features.join_bars_and_rates: features_sql.MONTH_END_FEATURES_SQL,
    features.weekly_features_from_ticks: features_sql.WEEKLY_FEATURES_FROM_TICKS_SQL,
    features.forward_labels: features_sql.FORWARD_LABELS_SQL,
    features.split_by_date: features_sql.SPLIT_BY_DATE_SQL,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS_SQL,
    backtests.strategy_returns: backtests_sql.STRATEGY_RETURNS_SQL,
    backtests.strategy_sharpe: backtests_sql.STRATEGY_SHARPE_SQL,
    backtests.classification_metrics: backtests_sql.CLASSIFICATION_METRICS_SQL,
    backtests.performance_summary: backtests_sql.PERFORMANCE_SUMMARY_SQL,
    backtests.top_models: backtests_sql.TOP_MODELS_SQL,
    backtests.cumulative_log_returns: backtests_sql.CUMULATIVE_LOG_RETURNS_SQL,
    backtests.benchmark_curves: backtests_sql.BENCHMARK_CURVES_SQL,
    backtests.log_strategy_curves: backtests_sql.LOG_STRATEGY_CURVES_SQL,
    backtests.monthly_decisions: backtests_sql.MONTHLY_DECISIONS_SQL,
    backtests.non_overlapping_backtest: backtests_sql.NON_OVERLAPPING_BACKTEST_SQL,
    backtests.forward_backtest: backtests_sql.FORWARD_BACKTEST_SQL,
    backtests.write_prediction_report: backtests_sql.PREDICTION_REPORT_SQL,
    screens.excess_returns: screens_sql.EXCESS_RETURNS_SQL,
    screens.asset_sharpe: screens_sql.ASSET_SHARPE_SQL,
    screens.top_assets: screens_sql.TOP_ASSETS_SQL,
    screens.shortlist_correlations: screens_sql.SHORTLIST_CORRELATIONS_SQL,
    screens.market_correlation_matrix: screens_sql.MARKET_CORRELATION_MATRIX_SQL,
    screens.diversification_scores: screens_sql.DIVERSIFICATION_SCORES_SQL,
    screens.screen_assets: screens_sql.SCREEN_ASSETS_SQL,
    screens.screen_assets_by_market: screens_sql.SCREEN_ASSETS_BY_MARKET_SQL,
    screens.pick_correlations: screens_sql.PICK_CORRELATIONS_SQL,
    portfolios.basket_returns: portfolios_sql.BASKET_RETURNS_SQL,
    portfolios.rebalance_windows: portfolios_sql.REBALANCE_WINDOWS_SQL,
    portfolios.basket_mean_returns: portfolios_sql.BASKET_MEAN_RETURNS_SQL,
    portfolios.basket_covariances: portfolios_sql.BASKET_COVARIANCES_SQL,
    portfolios.score_portfolios: portfolios_sql.SCORE_PORTFOLIOS_SQL,
    portfolios.rebalance_trades: portfolios_sql.REBALANCE_TRADES_SQL,
    portfolios.rebalance_turnover: portfolios_sql.REBALANCE_TURNOVER_SQL,
    models.tune_own_classifier_per_asset: models_sql.NAIVE_BAYES_PER_ASSET_SQL,
    models.knn_pooled: models_sql.KNN_POOLED_SQL,
    models.knn_per_asset: models_sql.KNN_PER_ASSET_SQL,
    streams.stream_monthly_bars: ingestion_sql.MONTHLY_BARS_SQL,
    streams.stream_bar_file_ingest: ingestion_sql.INGEST_BAR_FILES_SQL,
    streams.stream_rolling_features: features_sql.ROLLING_FEATURES_SQL,
    streams.stream_performance_summary: backtests_sql.PERFORMANCE_SUMMARY_SQL,
    streams.stream_upsert_allocations: ingestion_sql.UPSERT_ALLOCATIONS_SQL,
}


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], input_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, input_dir), expected)
