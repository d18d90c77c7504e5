"""Clean cash rates, convert them to period returns, and join them to bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.cleaning import parse_iso_date, parse_decimal
from marketloom.operators.bars import with_bar_position
from marketloom.operators.ordering import with_global_row_index
from marketloom.operators.skew import lookup
from marketloom.operators.versions import latest_rows
from marketloom.periods import BAR_DATE_RANGE, RATE_DATE_RANGE, DateRange, date_literal

_CASH_RETURN_FORMULAS = {
    "monthly": "rate_pct / 100 / 12",
    "half_year": "rate_pct / 200",
    "log_six": "log1p(6 * rate_pct / 100)",
}

CASH_CONVENTIONS = (*_CASH_RETURN_FORMULAS, "rolling_log")
RATE_FIELDS = ("row_no", "rate_date", "rate_pct")
ROLLING_RATE_ROWS = 6
SHEET_ROWS_PER_BLOCK = 65_536


def clean_rates(rate_sheet: DataFrame, span: DateRange = RATE_DATE_RANGE) -> DataFrame:
    """Parse the rate sheet, filter it to `span`, and index the rows in sheet order.

    Rows with an unparseable rate are kept with a null `rate_pct`. Duplicate dates are also kept.
    """
    parsed_df = rate_sheet.select(
        "row_no",
        parse_iso_date("trim(date_text)").alias("rate_date"),
        parse_decimal("trim(rate_text)").alias("rate_pct"),
    ).filter(span.covers("rate_date"))
    return with_global_row_index(
        parsed_df, ["row_no"], F.expr(f"row_no div {SHEET_ROWS_PER_BLOCK}")
    )


def merge_uploaded_rates(
    uploaded_rates: DataFrame, span: DateRange = RATE_DATE_RANGE
) -> DataFrame:
    """Merge parsed rows from all rate workbooks into one series like `clean_rates`, indexed by date.

    For each date in `span`, keep the last row of the latest workbook, even if its rate is null.
    """
    versions = uploaded_rates.filter(span.covers("rate_date"))
    versions = versions.withColumn("_version", F.struct("workbook_id", "row_no"))
    latest_df = latest_rows(versions, ["rate_date"], "_version").drop("_version")
    return with_global_row_index(latest_df, ["rate_date"], F.year("rate_date"))


def with_cash_return(
    rates: DataFrame, convention: str, name: str = "rf_6m"
) -> DataFrame:
    """Add a cash return column to the output of `clean_rates`, where r is `rate_pct` / 100.

    ``monthly`` is r / 12 and ``half_year`` is r / 2. The other two conventions treat r as a monthly
    rate, and so are about twelve times as large: ``log_six`` is ln(1 + 6r), and ``rolling_log``
    sums ln(1 + r) over the current and five preceding rows, all of which must be non-null.
    """
    if convention not in CASH_CONVENTIONS:
        raise ValueError(
            f"convention must be one of {CASH_CONVENTIONS}, not {convention!r}"
        )
    if convention == "rolling_log":
        return _with_trailing_sum(
            rates, F.expr("log1p(rate_pct / 100)"), ROLLING_RATE_ROWS, name
        )
    return rates.withColumn(name, F.expr(_CASH_RETURN_FORMULAS[convention]))


def rate_by_position(
    bars: DataFrame,
    rates: DataFrame,
    span: DateRange,
    fields: Sequence[str] = RATE_FIELDS,
) -> DataFrame:
    """Join each asset's i-th bar to the i-th rate row, regardless of date, as the struct `rate`.

    The bars must lie within `span`, so no asset has more than `span.days` bars. This bounds the
    broadcast size.
    """
    rate_lookup = rates.filter(f"pos < {span.days}").select("pos", _rate_struct(fields))
    return (
        with_bar_position(bars)
        .join(F.broadcast(rate_lookup), "pos", "left")
        .drop("pos")
    )


def rate_on_date(
    bars: DataFrame,
    rates: DataFrame,
    span: DateRange,
    fields: Sequence[str] = RATE_FIELDS,
) -> DataFrame:
    """Join each bar to the last rate row with the same date, as the struct `rate`.

    Rates are limited to `span`, so the broadcast table has at most one row per day in that range.
    """
    daily_rates = _deduplicate_by_date(rates, span)
    rate_lookup = daily_rates.select(
        F.col("rate_date").alias("bar_date"), _rate_struct(fields)
    )
    return bars.join(F.broadcast(rate_lookup), "bar_date", "left")


def join_month_end_rates(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner join each bar to every rate row dated on the last day of its month.

    A date can have any number of rate rows, so they are counted before being broadcast.
    """
    keyed_bars = bars.withColumn("rate_date", F.last_day("bar_date"))
    return lookup(
        keyed_bars, rates, rates.count(), ["rate_date"], ["asset_id"], "inner"
    )


def rate_in_force(
    bars: DataFrame,
    rates: DataFrame,
    span: DateRange,
    fields: Sequence[str] = RATE_FIELDS,
) -> DataFrame:
    """As-of join each bar to the latest rate row on or before its date, as the struct `rate`.

    Rows with a null rate are not skipped. Rate rows are forward-filled onto a daily calendar,
    which turns the as-of join into a broadcast hash join. Rates are limited to `span`, so the
    calendar has at most one row per day in that range; later bars use its last day.
    """
    last_day = date_literal(span.end)
    next_date = F.lead("rate_date").over(Window.orderBy("rate_date"))
    calendar = (
        _deduplicate_by_date(rates, span)
        .withColumn("_until", F.coalesce(F.date_sub(next_date, 1), last_day))
        .select(
            F.explode(F.sequence("rate_date", "_until")).alias("_day"),
            _rate_struct(fields),
        )
    )
    keyed_bars = bars.withColumn("_day", F.least("bar_date", last_day))
    return keyed_bars.join(F.broadcast(calendar), "_day", "left").drop("_day")


def measure_alignment_drift(
    bars: DataFrame,
    rates: DataFrame,
    bar_span: DateRange = BAR_DATE_RANGE,
    rate_span: DateRange = RATE_DATE_RANGE,
) -> DataFrame:
    """Summarize the differences between `rate_by_position` and `rate_in_force` for each asset."""
    joined_df = rate_by_position(bars, rates, bar_span).withColumnRenamed(
        "rate", "placed"
    )
    joined_df = rate_in_force(joined_df, rates, rate_span)
    positional, as_of = F.col("placed"), F.col("rate")
    return joined_df.groupBy("asset_id").agg(
        F.count("*").alias("n_bars"),
        F.count_if(positional.isNull() | as_of.isNull()).alias("n_unpaired"),
        F.count_if(positional["row_no"] != as_of["row_no"]).alias("n_shifted"),
        F.max(F.abs(F.datediff(positional["rate_date"], as_of["rate_date"]))).alias(
            "max_gap_days"
        ),
        F.max(F.abs(positional["rate_pct"] - as_of["rate_pct"])).alias("max_rate_gap"),
    )


def _rate_struct(fields: Sequence[str]) -> Column:
    return F.struct(*fields).alias("rate")


def _deduplicate_by_date(rates: DataFrame, span: DateRange) -> DataFrame:
    return latest_rows(rates.filter(span.covers("rate_date")), ["rate_date"], "row_no")


def _with_trailing_sum(
    rates: DataFrame, value: Column, window_rows: int, name: str
) -> DataFrame:
    """Sum `value` over the trailing `window_rows` rows, partitioning the window by block.

    The last rows of each block are replicated into the next so that windows can cross boundaries.
    """
    row_block = F.expr(f"pos div {SHEET_ROWS_PER_BLOCK}")
    last_overlap_block = F.expr(f"(pos + {window_rows - 1}) div {SHEET_ROWS_PER_BLOCK}")
    window = Window.partitionBy("_block").orderBy("pos").rowsBetween(1 - window_rows, 0)
    return (
        rates.withColumn("_block", F.explode(F.sequence(row_block, last_overlap_block)))
        .withColumn(
            name,
            F.when(
                F.count(value).over(window) == window_rows, F.sum(value).over(window)
            ),
        )
        .filter(F.col("_block") == row_block)
        .drop("_block")
    )
