"""Check rebalancing trades for small synthetic portfolios against hand-computed values."""

from __future__ import annotations

import math
from datetime import date

from marketloom.operators.trades import compute_rebalancing_trades, compute_turnover
from marketloom.sources.tables import SCHEMAS
from tests.compare import collect_sorted_tuples

SPRING = date(2020, 4, 30)
SUMMER = date(2020, 7, 31)
AUTUMN = date(2020, 10, 30)
PRICES = {
    1: {
        date(2015, 1, 31): 10.0,
        SPRING: math.nan,
        AUTUMN: 30.0,
        date(2020, 10, 31): 999.0,
    },
    2: {SUMMER: 5.0, AUTUMN: 50.0},
    3: {SPRING: 4.0, SUMMER: 2.0, AUTUMN: 0.0},
}
WEIGHTS = {
    (1, SPRING): {1: 0.5, 2: 0.5, 4: 0.0},
    (1, SUMMER): {1: 1.0, 2: math.inf},
    (1, AUTUMN): {1: 0.25, 3: 1.0},
    (2, SPRING): {3: 1.0, 1: -1.0},
    (2, AUTUMN): {2: 1.0},
}


def test_trades_account_for_price_drift_and_skip_invalid_weight_sets(spark):
    price_rows = [
        (asset_id, 0, *quote)
        for asset_id, quotes in PRICES.items()
        for quote in quotes.items()
    ]
    weight_rows = [
        (*key, "kind", *weight)
        for key, weights in WEIGHTS.items()
        for weight in weights.items()
    ]
    prices_df = spark.createDataFrame(price_rows * 2, SCHEMAS["stock_prices"])
    trades_df = compute_rebalancing_trades(
        spark.createDataFrame(weight_rows * 2, SCHEMAS["weight_history"]), prices_df
    )

    assert collect_sorted_tuples(trades_df.drop("kind")) == [
        (1, SPRING, 1, None, 0, 0.5, 0.5),
        (1, SPRING, 2, None, 0, 0.5, 0.5),
        (1, SPRING, 4, None, 0, 0, 0),
        (1, AUTUMN, 1, SPRING, 0.75, 0.25, -0.5),
        (1, AUTUMN, 2, SPRING, 0.25, 0, -0.25),
        (1, AUTUMN, 3, SPRING, 0, 1, 1),
        (1, AUTUMN, 4, SPRING, 0, 0, 0),
        (2, SPRING, 1, None, 0, -1, -1),
        (2, SPRING, 3, None, 0, 1, 1),
        (2, AUTUMN, 1, SPRING, None, 0, None),
        (2, AUTUMN, 2, SPRING, 0, 1, 1),
        (2, AUTUMN, 3, SPRING, None, 0, None),
    ]
    assert collect_sorted_tuples(
        compute_turnover(trades_df).dropna(subset="previous_date").drop("kind")
    ) == [
        (1, AUTUMN, SPRING, 1, 1, 1, 0.75, 0.875),
        (2, AUTUMN, SPRING, 1, 0, None, None, None),
    ]
