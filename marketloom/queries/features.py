"""Queries that build returns, features, labels and splits for market timing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import features, rates, returns, splits
from marketloom.operators.bars import BAR_KEY, get_latest_closes, resample_ticks
from marketloom.operators.features import MODEL_INPUTS, ROLLING_FEATURES, FeatureSpec
from marketloom.operators.splits import IS_TRAIN, DEFAULT_SPLIT, DateSplit
from marketloom.periods import RATE_DATE_RANGE
from marketloom.plans.feature_table import build_feature_table
from marketloom.runtime import resolve_output_dir
from marketloom.sources.tables import read_table
from marketloom.sources.workbooks import RateLayout


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple and log return since the asset's previous bar."""
    return _load_latest_closes(spark, data_dir).select(
        *BAR_KEY,
        returns.period_return("adj_close", "simple", returns.series_window()).alias(
            "simple_ret"
        ),
        returns.period_return("adj_close", "log", returns.series_window()).alias(
            "log_ret"
        ),
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over each bar's last six returns; null until the window fills."""
    rolling_df = returns.with_rolling_features(_load_latest_closes(spark, data_dir))
    return rolling_df.select(*BAR_KEY, *ROLLING_FEATURES)


def cash_rate_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate row's cash return under all four conventions, for comparison."""
    rates_df = _load_clean_rates(spark, data_dir)
    for convention in rates.CASH_CONVENTIONS:
        rates_df = rates.with_cash_return(rates_df, convention, name=convention)
    return rates_df.select("row_no", "rate_date", *rates.CASH_CONVENTIONS)


def rate_alignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per asset, how often and by how much a positional join selects the wrong rate."""
    return rates.measure_alignment_drift(
        _load_latest_closes(spark, data_dir), _load_clean_rates(spark, data_dir)
    )


def market_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = features.DEFAULT_SPEC
) -> DataFrame:
    """Build the timing models' dataset: features, cash return and label for each complete bar."""
    return features.build_labelled_features(
        *read_timing_inputs(spark, data_dir), spec
    ).drop("rate_date")


def market_features_log_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `market_features` from log returns, with ln(1 + 6r) as the cash return."""
    return market_features(spark, data_dir, features.LOG_FULL_SPEC)


def market_features_log_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `market_features` from log returns since December 2014.

    The cash return is a rolling sum over six rate rows.
    """
    return market_features(spark, data_dir, features.LOG_RECENT_SPEC)


def market_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `market_features` with an as-of join, so gaps in a history cannot misalign rates."""
    return features.build_labelled_features(
        *read_timing_inputs(spark, data_dir), features.AS_OF_SPEC
    )


def market_features_from_files(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = features.DEFAULT_SPEC,
    layout: RateLayout = RateLayout(),
    out_dir: str | None = None,
) -> DataFrame:
    """Build `market_features` from bars refreshed with downloads and uploaded rate workbooks."""
    table_names = ("bar_files", "workbooks", "market_bars")
    input_dfs = [read_table(spark, data_dir, name) for name in table_names]
    out_dir = resolve_output_dir(spark, out_dir, "feature-table")
    return build_feature_table(*input_dfs, out_dir, spec, layout)["features"]


def join_bars_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features by joining bars to rates on month end, so gaps cannot shift rates."""
    features_df = features.build_month_end_features(
        *read_timing_inputs(spark, data_dir)
    )
    return features_df.select(
        *BAR_KEY, "row_no", "rate_date", *ROLLING_FEATURES, "rf_6m", "label"
    )


def weekly_features_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to weekly closes, then add rolling features and each week's cash rate."""
    weekly_df = resample_ticks(read_table(spark, data_dir, "price_ticks"), "week")
    rolling_df = returns.with_rolling_features(weekly_df, price="close_px")
    return rates.rate_in_force(
        rolling_df, _load_clean_rates(spark, data_dir), RATE_DATE_RANGE, ["rate_pct"]
    ).select(
        "asset_id",
        F.col("bar_date").alias("week_start"),
        "close_px",
        "ret",
        F.col("ret_6m").alias("ret_sum"),
        "volatility",
        "moving_avg",
        "momentum",
        "rate.rate_pct",
    )


def forward_labels(
    spark: SparkSession, data_dir: str, split: DateSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Label the model inputs using six-month forward returns.

    Rows whose label window spans the train/test cut-off are dropped.
    """
    forward_df = features.build_forward_features(*read_timing_inputs(spark, data_dir))
    return split.assign(forward_df, known_on="end_date").select(
        *BAR_KEY, "end_date", "split", *MODEL_INPUTS, "rf_6m", "fwd_ret_6m", "label"
    )


def split_by_date(
    spark: SparkSession,
    data_dir: str,
    split: DateSplit = DEFAULT_SPLIT,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return model inputs and labels, marked ``train`` up to the cut-off and ``test`` after it."""
    split_df = split.assign(market_features(spark, data_dir))
    return split_df.select(*BAR_KEY, "split", *inputs, "label")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent inputs and labels, with a seeded random 20% per asset marked ``test``."""
    split_df = splits.RandomSplit().assign(market_features_log_recent(spark, data_dir))
    return split_df.select(*BAR_KEY, "split", *MODEL_INPUTS, "label")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign each training row to the stratified cross-validation fold used by grid searches."""
    train_df = split_by_date(spark, data_dir).filter(IS_TRAIN)
    return splits.with_folds(train_df.select(*BAR_KEY, "label"), folds)


def read_timing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored bars and the rate sheet."""
    return read_table(spark, data_dir, "market_bars"), read_table(
        spark, data_dir, "rate_sheet"
    )


def _load_latest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_closes(read_table(spark, data_dir, "market_bars"))


def _load_clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.clean_rates(read_table(spark, data_dir, "rate_sheet"))
