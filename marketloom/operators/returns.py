"""Period returns and rolling statistics for each asset's time series.

Windows are measured in rows, not months: they extend across missing months, and null prices are
neither skipped nor filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.runtime import repartition_for_compute

RETURN_KINDS = ("simple", "log")
WINDOW_ROWS = 6


def series_window(
    keys: Sequence[str] = ("asset_id",), date_column: str = "bar_date"
) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date. Dates must be unique per key."""
    return Window.partitionBy(*keys).orderBy(date_column)


def period_return(price: str, kind: str, window: WindowSpec) -> Column:
    """Return p / q - 1 (``simple``) or ln(p / q) (``log``), where q is the previous row's price."""
    if kind not in RETURN_KINDS:
        raise ValueError(f"kind must be one of {RETURN_KINDS}, not {kind!r}")
    price_ratio = F.try_divide(price, F.lag(price).over(window))
    return F.log(price_ratio) if kind == "log" else price_ratio - 1


def with_rolling_features(
    bars: DataFrame,
    kind: str = "simple",
    window_rows: int = WINDOW_ROWS,
    price: str = "adj_close",
) -> DataFrame:
    """Add `ret` along with its rolling sum, standard deviation, mean and momentum.

    `ret_6m` (summed, not compounded), `volatility` and `moving_avg` cover `window_rows` rows and
    are null if any return in the window is missing. `momentum` is `ret` minus `moving_avg`.
    """
    if window_rows < 2:
        raise ValueError("window_rows must be at least 2")
    window = series_window()
    # Lag columns with generated arithmetic are faster than a sliding frame, and propagate nulls.
    lags = {
        f"_ret_{offset}": F.lag("ret", offset).over(window)
        for offset in range(1, window_rows)
    }
    return_columns = [*reversed(lags), "ret"]
    sum_squares_sql = " + ".join(
        f"power({name} - moving_avg, 2)" for name in return_columns
    )
    return (
        repartition_for_compute(bars, "asset_id")
        .withColumn("ret", period_return(price, kind, window))
        .withColumns(lags)
        .selectExpr("*", f"{' + '.join(return_columns)} AS ret_6m")
        .selectExpr("*", f"ret_6m / {window_rows} AS moving_avg")
        .selectExpr("*", f"sqrt(({sum_squares_sql}) / {window_rows - 1}) AS volatility")
        .selectExpr("*", "ret - moving_avg AS momentum")
        .drop(*lags)
    )


def running_sum(column: str, window: WindowSpec) -> Column:
    """Return the cumulative sum of `column`. Null rows stay null and are skipped in later sums."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.col(column).isNotNull(), F.sum(column).over(cumulative_window))
