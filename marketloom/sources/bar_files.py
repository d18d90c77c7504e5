"""Parse downloaded CSV price files, stored one file per row, into typed bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import (
    DECIMAL_PATTERN,
    parse_iso_date,
    full_match_sql,
    valid_price_or_null,
)
from marketloom.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from marketloom.operators.ordering import top_k
from marketloom.periods import BAR_DATE_RANGE, DateRange
from marketloom.runtime import checkpointed, repartition_to_parallelism

# Expected CSV header, which defines the field order.
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
BYTE_ORDER_MARK = "\ufeff"

_BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS, "file_id")
_VALID_PRICES_PATTERN = (
    rf"[^,]*(?:,(?:{DECIMAL_PATTERN}|null)?){{{len(PRICE_COLUMNS)}}},[^,]*"
)
_VALID_VOLUME_PATTERN = "(?:[0-9]{1,18}|null)?"


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed columns, setting `reason` if it is invalid.

    `files` must have ``file_id``, ``asset_id`` and ``file_text``. Line numbers start at 1.
    """
    text = F.regexp_replace("file_text", rf"\A{BYTE_ORDER_MARK}", "")
    field_exprs = {
        name: f"get(fields, {index})"
        for index, name in enumerate(("bar_date", *BAR_VALUE_COLUMNS))
    }
    reason_expr = f"""
        CASE WHEN size(fields) != {len(field_exprs)} THEN 'wrong number of fields'
             WHEN bar_date IS NULL THEN 'invalid date'
             WHEN NOT {full_match_sql("line", _VALID_PRICES_PATTERN)} THEN 'invalid price'
             WHEN NOT {full_match_sql(field_exprs["volume"], _VALID_VOLUME_PATTERN)} THEN 'invalid volume' END
    """
    return (
        repartition_to_parallelism(files.select("file_id", "asset_id", "file_text"))
        .select(
            "file_id",
            "asset_id",
            F.posexplode(F.split(text, "\r?\n")).alias("at", "line"),
        )
        .filter(~F.col("line").isin("", HEADER))
        .withColumn("fields", F.split("line", ","))
        .withColumn("bar_date", parse_iso_date(field_exprs["bar_date"]))
        .select(
            "file_id",
            F.expr("at + 1 AS line_no"),
            "line",
            *BAR_KEY,
            *[
                valid_price_or_null(f"try_cast({field_exprs[name]} AS double)").alias(
                    name
                )
                for name in PRICE_COLUMNS
            ],
            F.expr(f"try_cast({field_exprs['volume']} AS bigint) AS volume"),
            F.expr(reason_expr).alias("reason"),
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_lines`, with their file, line number and reason."""
    rejected = lines.filter(F.col("reason").isNotNull())
    return rejected.select("file_id", "asset_id", "line_no", "line", "reason")


def get_latest_bars(
    lines: DataFrame, date_range: DateRange = BAR_DATE_RANGE
) -> DataFrame:
    """Deduplicate valid lines in `date_range` by asset and date; keep the latest file and line."""
    valid = lines.filter(F.col("reason").isNull() & date_range.covers("bar_date"))
    return _keep_latest_lines(valid.select(*_BAR_COLUMNS, "line_no"), BAR_KEY).select(
        *_BAR_COLUMNS
    )


def split_bars_and_rejects(
    lines: DataFrame, date_range: DateRange = BAR_DATE_RANGE
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `get_latest_bars` and `get_rejected_lines`, parsing each line once."""
    is_invalid = F.col("reason").isNotNull()
    filtered = lines.filter(is_invalid | date_range.covers("bar_date")).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "_bad": F.when(is_invalid, F.struct("file_id", "line_no")),
        }
    )
    deduplicated = checkpointed(_keep_latest_lines(filtered, [*BAR_KEY, "_bad"]))
    return deduplicated.filter(~is_invalid).select(*_BAR_COLUMNS), get_rejected_lines(
        deduplicated
    )


def _keep_latest_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_k(lines, keys, [F.desc("file_id"), F.desc("line_no")], 1, "_rank")
