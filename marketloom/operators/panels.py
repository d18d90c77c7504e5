"""Unpivot wide price sheets, with one column per stock, to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null, valid_price_or_null


def unpivot_series(
    wide_df: DataFrame,
    keys: Sequence[str] = ("sheet_id", "row_date"),
    index_column: str = "index_level",
    yield_column: str = "bond_yield",
) -> DataFrame:
    """Deduplicate rows and unpivot to one row per key and value column, including empty cells.

    `series_kind` is ``index``, ``yield`` or, for every other column, ``stock``. `amount` is set to
    null if it is not finite or, for a stock, not positive.
    """
    kind = (
        F.when(F.col("series") == index_column, "index")
        .when(F.col("series") == yield_column, "yield")
        .otherwise("stock")
    )
    amount = F.when(kind == "stock", valid_price_or_null("amount")).otherwise(
        finite_or_null("amount")
    )
    long_df = wide_df.distinct().unpivot(list(keys), None, "series", "amount")
    return long_df.select(
        *keys, "series", kind.alias("series_kind"), amount.alias("amount")
    )


def unpivot_stock_quotes(wide_df: DataFrame, stock_columns: Sequence[str]) -> DataFrame:
    """Return one row per sheet, date and stock, with that date's `bond_yield`.

    `column_no` is the stock's one-based column number in a sheet whose first column holds the dates.
    """
    structs_sql = ", ".join(
        f"struct({column_no} AS column_no, '{name}' AS stock_name, `{name}` AS price)"
        for column_no, name in enumerate(stock_columns, 2)
    )
    return wide_df.distinct().selectExpr(
        "sheet_id",
        "row_date AS price_date",
        f"inline(array({structs_sql}))",
        "bond_yield",
    )
