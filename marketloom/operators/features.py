"""Labelled feature tables for training market timing models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators import rates
from marketloom.operators.bars import BAR_KEY, get_latest_closes
from marketloom.operators.returns import (
    WINDOW_ROWS,
    series_window,
    with_rolling_features,
)
from marketloom.periods import BAR_DATE_RANGE, RATE_DATE_RANGE, DateRange

ROLLING_FEATURES = ("ret", "ret_6m", "volatility", "moving_avg", "momentum")
MODEL_INPUTS = ("volatility", "momentum", "moving_avg")

_RATE_ALIGNERS = {
    "position": rates.rate_by_position,
    "asof": rates.rate_in_force,
    "date": rates.rate_on_date,
}


@dataclass(frozen=True)
class FeatureSpec:
    """Settings for building features from bars and the rate sheet.

    Attributes:
        returns: ``simple`` or ``log``.
        cash: a cash return convention accepted by `rates.with_cash_return`.
        align: ``position`` joins an asset's i-th bar to the i-th rate row, so a gap or a late
            listing shifts all later rates. ``asof`` uses the latest rate on or before the bar's
            date and is recommended for new work. ``date`` requires an exact date match.
        bar_span: the date range of bars to include.
        rate_span: the date range of rate rows to include.
        keep_from: bars before this date are used only to warm up the rolling windows.
        window_rows: the number of rows in each trailing window.
        assets: the assets to include; None for all.
    """

    returns: str = "simple"
    cash: str = "half_year"
    align: str = "position"
    bar_span: DateRange = BAR_DATE_RANGE
    rate_span: DateRange = RATE_DATE_RANGE
    keep_from: date | None = None
    window_rows: int = WINDOW_ROWS
    assets: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.align not in _RATE_ALIGNERS:
            raise ValueError(
                f"align must be one of {tuple(_RATE_ALIGNERS)}, not {self.align!r}"
            )


DEFAULT_SPEC = FeatureSpec()
AS_OF_SPEC = FeatureSpec(align="asof")
LOG_FULL_SPEC = FeatureSpec(returns="log", cash="log_six")
LOG_RECENT_SPEC = FeatureSpec(
    returns="log",
    cash="rolling_log",
    bar_span=DateRange(date(2014, 4, 30), BAR_DATE_RANGE.end),
    rate_span=DateRange(date(2014, 6, 30), RATE_DATE_RANGE.end),
    keep_from=date(2014, 12, 1),
)


def build_labelled_features(
    stored_bars: DataFrame, rate_sheet: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each complete bar's features, its cash return, and whether the asset beat cash.

    The label covers the trailing six months and is not a forecast; see `build_forward_features`.
    """
    return build_features_with_cash(
        stored_bars, compute_cash_returns(rate_sheet, spec), spec
    )


def build_features_with_cash(
    stored_bars: DataFrame,
    cash_df: DataFrame,
    spec: FeatureSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build labelled features from precomputed `cash_df` returns, retaining its `keep` columns."""
    return _select_labelled_features(
        join_cash_returns(
            _compute_rolling_features(stored_bars, spec), cash_df, spec, keep
        ),
        keep,
    )


def build_month_end_features(
    stored_bars: DataFrame, rate_sheet: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Label each complete bar once per rate row (`row_no`) dated on the last day of its month."""
    cash_df = compute_cash_returns(rate_sheet, spec).select(
        "rate_date", "row_no", "rf_6m"
    )
    joined_df = rates.join_month_end_rates(
        _compute_rolling_features(stored_bars, spec), cash_df
    )
    return _select_labelled_features(_drop_incomplete_rows(joined_df), ["row_no"])


def build_forward_features(
    stored_bars: DataFrame, rate_sheet: DataFrame, spec: FeatureSpec = AS_OF_SPEC
) -> DataFrame:
    """Label each complete bar using `fwd_ret_6m`, the return over the following window.

    The forward window ends on `end_date` and includes incomplete bars.
    """
    forward_df = _compute_rolling_features(stored_bars, spec).withColumns(
        {
            "end_date": F.lead("bar_date", spec.window_rows).over(series_window()),
            "fwd_ret_6m": F.lead("ret_6m", spec.window_rows).over(series_window()),
        }
    )
    joined_df = join_cash_returns(
        forward_df, compute_cash_returns(rate_sheet, spec), spec
    ).dropna(subset="fwd_ret_6m")
    return joined_df.select(
        *BAR_KEY,
        "end_date",
        *MODEL_INPUTS,
        "rf_6m",
        "fwd_ret_6m",
        _beats_cash_label("fwd_ret_6m"),
    )


def compute_cash_returns(
    rate_sheet: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the indexed rate rows with their six-month cash return, `rf_6m`."""
    return rates.with_cash_return(
        rates.clean_rates(rate_sheet, spec.rate_span), spec.cash
    )


def join_cash_returns(
    rolling_df: DataFrame,
    cash_df: DataFrame,
    spec: FeatureSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join bars to `compute_cash_returns` output, dropping incomplete rows only after the join."""
    span = spec.bar_span if spec.align == "position" else spec.rate_span
    joined_df = _RATE_ALIGNERS[spec.align](
        rolling_df, cash_df, span, ("rate_date", *keep, "rf_6m")
    )
    return _drop_incomplete_rows(joined_df.select(*rolling_df.columns, "rate.*"))


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.filter("is_complete").dropna(subset=[*ROLLING_FEATURES, "rf_6m"])


def _select_labelled_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    cash_columns = ["rate_date", *keep, "rf_6m"]
    return df.select(
        *BAR_KEY, *ROLLING_FEATURES, *cash_columns, _beats_cash_label("ret_6m")
    )


def _compute_rolling_features(stored_bars: DataFrame, spec: FeatureSpec) -> DataFrame:
    closes = get_latest_closes(stored_bars, spec.bar_span, spec.assets)
    rolling_df = with_rolling_features(closes, spec.returns, spec.window_rows)
    return (
        rolling_df.filter(DateRange(spec.keep_from).covers("bar_date"))
        if spec.keep_from
        else rolling_df
    )


def _beats_cash_label(return_column: str) -> Column:
    return (F.col(return_column) > F.col("rf_6m")).cast("int").alias("label")
