"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from marketloom import runtime
from marketloom.operators import baskets, weights
from marketloom.queries import backtests, features, ingestion, portfolios, screens


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(query, **options):
        query(spark, small_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_query


JVM_ONLY_QUERIES = [
    ingestion.monthly_bars,
    ingestion.bar_file_quarantine,
    features.market_features,
    features.market_features_asof,
    features.split_random,
    backtests.performance_summary,
    backtests.cumulative_log_returns,
    screens.top_assets,
    portfolios.rebalance_windows,
    portfolios.basket_mean_returns,
    portfolios.score_portfolios,
]
TILED_QUERIES = [
    screens.market_correlation_matrix,
    portfolios.basket_covariances,
    portfolios.max_sharpe_portfolio,
]


@pytest.mark.parametrize(
    "query", JVM_ONLY_QUERIES + TILED_QUERIES, ids=lambda query: query.__name__
)
def test_plans_use_equi_joins_and_only_tiled_queries_run_python(plan_of, query):
    plan = plan_of(query)
    for forbidden_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "ShuffledHashJoin",
        "EvalPython",
    ):
        assert forbidden_operator not in plan
    assert ("MapInArrow" in plan) == (query in TILED_QUERIES)


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(ingestion.load_market_bars, assets=[1, 2])
    assert "GreaterThanOrEqual(bar_date,1995-12-31)" in plan
    assert "In(asset_id, [1,2])" in plan
    assert "open_px" not in plan
    assert "remark" not in plan_of(ingestion.monthly_bars)


def test_feature_window_functions_share_one_shuffle(plan_of):
    plan = plan_of(features.market_features)
    assert plan.count("Arguments: hashpartitioning(asset_id") == 2
    assert "SinglePartition" not in plan


def test_top_assets_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(screens.top_assets)


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        (portfolios.efficient_frontier, "basket_members", 3),
        (portfolios.score_portfolios, "weight_history", 2),
    ],
)
def test_total_member_table_scans_are_bounded(plan_of, monkeypatch, query, table, most):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        return runtime.checkpointed(df)

    for module in (baskets, weights):
        monkeypatch.setattr(module, "checkpointed", explain_and_checkpoint)
    assert 1 <= len(re.findall(f"Location: .*{table}", plan_of(query))) <= most
