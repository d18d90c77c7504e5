"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_STOCKS = tuple(f"stock_{number:02d}" for number in range(1, 13))

SCHEMAS = {
    "price_ticks": (
        "tick_id bigint, asset_id bigint, tick_ts timestamp_ntz, received_at timestamp_ntz, "
        "price double, quantity bigint, remark string"
    ),
    "market_bars": (
        "bar_id bigint, asset_id bigint, bar_date date, open_px double, high_px double, "
        "low_px double, close_px double, adj_close double, volume bigint"
    ),
    "bar_files": "file_id bigint, asset_id bigint, file_name string, file_text string",
    "rate_sheet": "row_no bigint, date_text string, rate_text string",
    "stock_prices": "asset_id bigint, market_id bigint, price_date date, price double",
    "bond_yields": "yield_date date, index_level double, bond_yield double",
    "wide_panel": (
        "sheet_id bigint, row_date date, "
        + "".join(f"{stock} double, " for stock in PANEL_STOCKS)
        + "index_level double, bond_yield double"
    ),
    "workbooks": "workbook_id bigint, file_name string, layout string, file_bytes binary",
    "timing_calls": "asset_id bigint, model_name string, bar_date date, prediction int",
    "basket_members": "basket_id bigint, asset_id bigint",
    "weight_history": (
        "basket_id bigint, rebalance_date date, kind string, asset_id bigint, weight double"
    ),
    "weight_updates": (
        "run_id bigint, basket_id bigint, rebalance_date date, kind string, asset_id bigint, "
        "weight double"
    ),
}


def get_table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema.

    CSV input must have a header row. Malformed CSV values are read as null.
    """
    reader = spark.read.schema(SCHEMAS[table_name]).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", True)
    return reader.load(get_table_path(data_dir, table_name, file_format))
