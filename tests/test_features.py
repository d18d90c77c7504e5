"""Tests for returns, risk-free rates, labels, splits and folds against hand-computed values."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketloom.operators import rates, splits
from marketloom.operators.features import FeatureSpec
from marketloom.operators.returns import with_rolling_features
from marketloom.periods import RATE_DATE_RANGE, RebalanceSchedule, DateRange
from marketloom.queries import features
from marketloom.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_column

MONTHS = pd.date_range("2020-01-01", periods=30, freq="MS").date.tolist()


def make_single_asset_df(spark, column_ddl, values):
    rows = [(1, day, value) for day, value in zip(MONTHS, values)]
    return spark.createDataFrame(rows, f"asset_id bigint, bar_date date, {column_ddl}")


def test_rolling_features_require_six_returns(spark):
    prices = [100.0, 110.0, 99.0, 108.9, 98.01, 107.811, 118.5921, 106.73289]
    features_df = with_rolling_features(
        make_single_asset_df(spark, "adj_close double", prices)
    )
    features_df = features_df.orderBy("bar_date")
    rows = features_df.select(
        "ret_6m", "moving_avg", "volatility", "momentum"
    ).collect()
    assert rows[:6] == [(None,) * 4] * 6
    assert tuple(rows[6]) == pytest.approx(
        (0.2, 0.033333, 0.103280, 0.066667), abs=1e-6
    )
    assert tuple(rows[7]) == pytest.approx((0, 0, 0.109545, -0.1), abs=1e-6)


def test_rolling_features_are_exactly_zero_for_constant_price(spark):
    features_df = with_rolling_features(
        make_single_asset_df(spark, "adj_close double", [3.0, 0.1] + [7.7] * 7)
    )
    last_row = features_df.orderBy(F.desc("bar_date")).first()
    assert (
        last_row.ret_6m,
        last_row.volatility,
        last_row.moving_avg,
        last_row.momentum,
    ) == (0, 0, 0, 0)


@pytest.mark.parametrize(
    ("convention", "expected"),
    [
        ("monthly", 0.003333),
        ("half_year", 0.02),
        ("log_six", 0.215111),
        ("rolling_log", 0.235324),
    ],
)
def test_cash_return_conventions_at_four_percent(spark, convention, expected):
    sheet_df = spark.createDataFrame(
        [(n, "2020-01-31", "4") for n in range(6)], SCHEMAS["rate_sheet"]
    )
    cash_returns_df = rates.with_cash_return(rates.clean_rates(sheet_df), convention)
    assert collect_column(cash_returns_df, "rf_6m", "pos")[-1] == pytest.approx(
        expected, abs=1e-6
    )


def test_rate_row_numbers_and_rolling_sums_span_block_boundaries(spark):
    n_rows = 2 * rates.SHEET_ROWS_PER_BLOCK + 3
    sheet_df = spark.range(n_rows).selectExpr(
        "id * 3 - 50000 AS row_no",
        "'2020-01-31' AS date_text",
        "string(id % 11) AS rate_text",
    )
    actual = rates.with_cash_return(
        rates.clean_rates(sheet_df), "rolling_log"
    ).toPandas()
    actual = actual.sort_values("row_no")
    assert actual.pos.tolist() == list(range(n_rows))
    np.testing.assert_allclose(
        actual.rf_6m, np.log1p(actual.rate_pct / 100).rolling(6).sum()
    )


@pytest.mark.parametrize(
    ("pair", "expected"),
    [
        (rates.rate_by_position, [1, 2, None, None]),
        (rates.rate_in_force, [None, 1, 1, 2]),
        (rates.rate_on_date, [None, None, None, 2]),
    ],
)
def test_rate_join_strategies_differ_on_missing_dates(spark, pair, expected):
    rows = [(1, "2020-01-31", "1"), (2, "2020-04-01", "2")]
    rates_df = rates.clean_rates(spark.createDataFrame(rows, SCHEMAS["rate_sheet"]))
    joined_df = pair(
        make_single_asset_df(spark, "adj_close double", [1.0] * 4),
        rates_df,
        RATE_DATE_RANGE,
    )
    assert (
        collect_column(joined_df.select("bar_date", "rate.*"), "rate_pct", "bar_date")
        == expected
    )


@pytest.mark.parametrize("assign", [splits.with_folds, splits.with_folds_per_asset])
@pytest.mark.parametrize(
    ("labels", "folds", "expected"),
    [
        ([0, 0, 1, 0, 1, 1, 0], 3, [0, 0, 0, 1, 1, 2, 2]),
        ([1, 0, 0, 1, 0, 0, 0, 0], 5, [0, 0, 1, 1, 2, 2, 3, 4]),
        ([1, 1], 3, [0, 1]),
    ],
)
def test_folds_are_stratified_by_label(spark, assign, labels, folds, expected):
    folds_df = assign(make_single_asset_df(spark, "label int", labels), folds)
    assert collect_column(folds_df, "fold", "bar_date") == expected


def test_random_split_has_exact_sizes_and_is_unbiased(spark, data_dir):
    split_pdf = features.split_random(spark, data_dir).toPandas()
    is_test = split_pdf.split == "test"
    per_asset = is_test.groupby(split_pdf.asset_id)
    assert per_asset.sum().tolist() == (-(-per_asset.size() // 5)).tolist()
    for group_key in (split_pdf.label, pd.to_datetime(split_pdf.bar_date).dt.year):
        grouped = is_test.groupby(group_key)
        assert (
            abs(grouped.mean() - is_test.mean()) < 0.02 + 2 / np.sqrt(grouped.size())
        ).all()


def test_random_split_depends_on_seed_not_partitioning(spark):
    df = make_single_asset_df(spark, "label int", [0] * 30)
    splitter = splits.RandomSplit(test_share=0.1)
    assignments = collect_column(splitter.assign(df), "split", "bar_date")
    assert assignments.count("test") == 3
    assert_same_rows(splitter.assign(df.repartition(7)), splitter.assign(df))
    assert (
        collect_column(splits.RandomSplit(0.1, seed=1).assign(df), "split", "bar_date")
        != assignments
    )


def test_asset_features_are_independent_of_other_assets(spark, odd_dir):
    single_asset_df = features.market_features(
        spark, odd_dir, FeatureSpec(assets=(-3,))
    )
    assert_same_rows(
        single_asset_df,
        features.market_features(spark, odd_dir).where("asset_id = -3"),
        0,
    )


def test_rebalance_dates_do_not_drift_after_short_months():
    assert RebalanceSchedule(date(2023, 10, 31), date(2024, 10, 31)).windows() == [
        (date(2018, 10, 1), date(2023, 10, 31)),
        (date(2019, 4, 1), date(2024, 4, 30)),
        (date(2019, 10, 1), date(2024, 10, 31)),
    ]
    monthly_schedule = RebalanceSchedule(
        date(2024, 1, 30), date(2024, 4, 29), step_months=1
    )
    assert monthly_schedule.dates() == [
        date(2024, 1, 30),
        date(2024, 2, 29),
        date(2024, 3, 30),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange(date(2021, 1, 1), date(2020, 1, 1)),
        lambda: RebalanceSchedule(step_months=0),
        lambda: FeatureSpec(align="nearest"),
        lambda: splits.DateSplit(date(2020, 1, 1), date(2020, 1, 1)),
        lambda: splits.RandomSplit(test_share=1),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
