"""Queries that load, clean and merge the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import bars, panels, rates
from marketloom.periods import BAR_DATE_RANGE, RATE_DATE_RANGE, DateRange
from marketloom.plans import ingest
from marketloom.runtime import resolve_output_dir
from marketloom.sources.bar_files import parse_lines, get_rejected_lines
from marketloom.sources.tables import read_table
from marketloom.sources.workbooks import (
    PanelLayout,
    RateLayout,
    get_rejected_workbooks,
    parse_sheet_blocks,
)


def load_market_bars(
    spark: SparkSession,
    data_dir: str,
    span: DateRange = BAR_DATE_RANGE,
    assets: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest `adj_close` per asset and date, with its position `pos` in the series."""
    closes_df = bars.get_latest_closes(
        read_table(spark, data_dir, "market_bars"), span, assets
    )
    return bars.with_bar_position(closes_df).select(*bars.BAR_KEY, "pos", "adj_close")


def ingest_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest bars from the downloaded CSV files, keeping the latest download of duplicate bars."""
    files_df = read_table(spark, data_dir, "bar_files")
    return ingest.ingest_bars(
        files_df, resolve_output_dir(spark, out_dir, "bar-files")
    )["bars"]


def bar_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines `ingest_bar_files` rejects, with reasons, for troubleshooting downloads."""
    return get_rejected_lines(parse_lines(read_table(spark, data_dir, "bar_files")))


def merge_bar_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded bars into the stored bars, recording each row's provenance in `origin`."""
    stored_df = bars.get_latest_bars(read_table(spark, data_dir, "market_bars"))
    files_df = read_table(spark, data_dir, "bar_files")
    return ingest.refresh_bars(
        stored_df, files_df, resolve_output_dir(spark, out_dir, "merged-bars")
    )


def load_risk_free_rates(
    spark: SparkSession, data_dir: str, span: DateRange = RATE_DATE_RANGE
) -> DataFrame:
    """Parse and number the rate sheet's dated rows, adding the six-month cash return `rf_6m`."""
    rates_df = rates.clean_rates(read_table(spark, data_dir, "rate_sheet"), span)
    return rates.with_cash_return(rates_df, "half_year").select(
        "row_no", F.col("pos").cast("int"), "rate_date", "rate_pct", "rf_6m"
    )


def ingest_rate_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded cash-rate workbooks, returning one dated rate per sheet row."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    out_dir = resolve_output_dir(spark, out_dir, "rates")
    return ingest.ingest_workbooks(workbooks_df, RateLayout(), out_dir)["rates"]


def ingest_panel_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded price workbooks, returning one row per price cell.

    Each price is accompanied by the index level and yield from the same sheet row.
    """
    workbooks_df = read_table(spark, data_dir, "workbooks")
    out_dir = resolve_output_dir(spark, out_dir, "panel")
    return ingest.ingest_workbooks(workbooks_df, PanelLayout(), out_dir)["panel"]


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that produce no rows, with reasons, so uploaders can be notified."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    rejected_rates_df, rejected_panels_df = (
        get_rejected_workbooks(parse_sheet_blocks(workbooks_df, layout), layout)
        for layout in (RateLayout(), PanelLayout())
    )
    return rejected_rates_df.unionByName(rejected_panels_df)


def unpivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored sheets from wide to long format, with one row per cell."""
    return panels.unpivot_series(read_table(spark, data_dir, "wide_panel"))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to one bar per asset for each month in which it traded."""
    return bars.resample_ticks(read_table(spark, data_dir, "price_ticks"), "month")


def upsert_allocations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest submitted run of each weight set, if any, into the weight history."""
    history_df = read_table(spark, data_dir, "weight_history")
    updates_df = read_table(spark, data_dir, "weight_updates")
    out_dir = resolve_output_dir(spark, out_dir, "weight-history")
    return ingest.update_weight_history(history_df, updates_df, out_dir)
