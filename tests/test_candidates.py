"""Tests for the minimum-risk candidate search, checked against exhaustive scoring."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from marketloom.operators import candidates
from marketloom.operators.ordering import top_k

BASKET_DATE_KEYS = ["basket_id", "rebalance_date"]
MOMENTS_SCHEMA = (
    "basket_id bigint, rebalance_date date, asset_ids array<bigint>, mean_rets array<double>,"
    " risk_factors array<array<double>>"
)


@pytest.fixture(scope="module")
def moments(spark):
    rng, rows = np.random.default_rng(3), []
    for basket_id, size in enumerate([1, 2, 2, 3, *[5] * 8]):
        for month in (4, 10):
            means = rng.normal(size=size)
            factors = rng.normal(size=(min(size, 4), size))
            factors[:, 0] *= basket_id != 3
            asset_ids = list(range(size))
            rows.append(
                (
                    basket_id,
                    date(2020, month, 1),
                    asset_ids,
                    means.tolist(),
                    factors.tolist(),
                )
            )
    return spark.createDataFrame(rows, MOMENTS_SCHEMA)


@pytest.mark.parametrize("count", [0, 333])
def test_min_risk_selection_matches_exhaustive_scoring(moments, count, monkeypatch):
    monkeypatch.setattr(candidates, "BASKETS_PER_TILE", 3)
    monkeypatch.setattr(candidates, "STAKES_PER_TILE", 500)
    sampling_config = candidates.SamplingConfig(count)
    actual_df = candidates.select_min_risk_candidates(
        moments, ["basket_id"], sampling_config
    )
    candidates_df = candidates.generate_scored_candidates(moments, sampling_config)
    expected_df = top_k(
        candidates_df, BASKET_DATE_KEYS, ["risk", "point_id"], 1, "rank"
    ).select(*actual_df.columns)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_baskets_with_same_date_and_size_share_random_draws(moments):
    tiles_df = candidates._build_candidate_tiles(
        moments, BASKET_DATE_KEYS, candidates.SamplingConfig(100)
    )
    (n_raw_weights,) = tiles_df.selectExpr("sum(size(flatten(_stakes)))").first()
    assert n_raw_weights == 2 * sum(size * (100 + size) for size in (1, 2, 3, 5))
