"""Check that salting and tiling distribute hot keys across tasks without changing results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.kernels.correlation import pairwise_correlation
from marketloom.operators import baskets, correlations, screening, skew, tiles
from marketloom.periods import SCREEN_DATE_RANGE
from marketloom.plans.allocation import build_member_histories
from marketloom.queries import portfolios, portfolios_sql, screens_sql
from marketloom.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(9000).selectExpr("id", "if(id < 3000, -1, id % 500) AS key")


def test_salting_splits_and_replicates_only_hot_key(spark, skewed):
    lookup_df = spark.range(-1, 400).toDF("key")
    left_df, right_df = skew.salted(
        skewed, lookup_df, ["key"], ["id"], rows_per_lane=100
    )

    assert left_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 150
    assert right_df.count() == 400 + 30
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], ["id"], rows_per_lane=100)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, skewed, how):
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "2 * id AS value")
    for row_count in (401, skew.MAX_BROADCAST_ROWS + 1):
        joined_df = skew.lookup(skewed, lookup_df, row_count, ["key"], ["id"], how)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_basket_preserves_return_dates(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(baskets, "MEMBERS_PER_LANE", 2)
    expected = run_sql(portfolios_sql.BASKET_RETURNS_SQL, odd_dir)
    assert_same_rows(portfolios.basket_returns(spark, odd_dir), expected)


def test_duplicate_series_have_identical_correlations_in_large_tile():
    returns = np.random.default_rng(2).normal(0, 0.05, (131, 121))
    returns[[64, 130]] = returns[3]
    _, corr = pairwise_correlation(returns, returns)
    assert (corr[[64, 130]] == corr[3]).all() and (corr == corr.T).all()


def test_group_totals_match_window_sum(skewed):
    totals_df = skew.with_group_totals(
        skewed, ["key"], [F.sum("id").alias("total")], ["id"]
    )
    expected = skewed.selectExpr(
        "key", "id", "sum(id) OVER (PARTITION BY key) AS total"
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("side", [1, 4])
def test_small_tile_correlations_match_reference_sql(spark, odd_dir, side):
    prices_df = read_table(spark, odd_dir, "stock_prices")
    returns_df = screening.compute_stock_returns(
        prices_df, SCREEN_DATE_RANGE, ["market_id"]
    )
    series_df = returns_df.groupBy("market_id", "asset_id").agg(tiles.collect_series())
    corr_df = correlations.compute_upper_correlations(
        series_df, ["market_id"], side=side
    )
    assert_same_rows(
        corr_df.filter("asset_a < asset_b AND n_dates >= 2"),
        run_sql(screens_sql.MARKET_CORRELATION_MATRIX_SQL, odd_dir),
    )


def test_large_tile_handles_missing_values_and_constant_segments():
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.05, (60, 40))
    returns[:10, 15:], returns[10:20, 15:], returns[20:30] = (
        0,
        0.1,
        1 + 1e-6 * returns[20:30],
    )
    returns[np.arange(40) < rng.integers(-20, 41, (60, 1))] = np.nan

    n_dates, corr = pairwise_correlation(returns, returns)

    for (a, b), n_common_dates in np.ndenumerate(n_dates):
        pair = returns[[a, b]][:, ~np.isnan(returns[a] + returns[b])]
        has_variance = n_common_dates > 1 and np.ptp(pair, axis=1).all()
        assert n_common_dates == pair.shape[1]
        assert corr[a, b] == pytest.approx(
            np.corrcoef(pair)[0, 1] if has_variance else np.nan, nan_ok=True
        )


@pytest.mark.parametrize("side", [1, 2])
def test_small_tile_covariances_match_reference_sql(spark, odd_dir, side):
    members_df, prices_df = (
        read_table(spark, odd_dir, name) for name in ("basket_members", "stock_prices")
    )
    assert_same_rows(
        baskets.covariances(build_member_histories(members_df, prices_df), side=side),
        run_sql(portfolios_sql.BASKET_COVARIANCES_SQL, odd_dir),
    )
