"""Parse uploaded xlsx workbooks of cash rates or wide price panels into typed tables.

Executors parse each file into blocks of raw sheet rows. Header lookup, type conversion and
unpivoting are column expressions on those blocks and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.cleaning import (
    finite_or_null,
    parse_iso_date,
    parse_decimal,
    valid_price_or_null,
)
from marketloom.kernels.xlsx import UnreadableWorkbookError, read_cells
from marketloom.runtime import repartition_to_parallelism

# Excel stores dates as serial numbers: the number of days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)
ROWS_PER_BLOCK = 256

_SHEET_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "numbers": pa.list_(pa.float64()),
        "texts": pa.list_(pa.string()),
    }
)
_SHEET_BLOCK_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(_SHEET_ROW_TYPE),
    }
)


def read_workbook_folder(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read the xlsx files under `folder` as a ``workbooks`` table, using path hashes as IDs."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.lit(layout).alias("layout"),
        F.col("content").alias("file_bytes"),
    )


def parse_sheet_blocks(
    workbooks: DataFrame, layout: RateLayout | PanelLayout
) -> DataFrame:
    """Parse the configured sheet of every workbook with the given `layout` into row blocks.

    A data block contains the `header` and up to `ROWS_PER_BLOCK` `rows`. Each row has its `row_no`
    and its cell values in the `numbers` and `texts` arrays, indexed by column. Each workbook also
    yields one metadata block with null `rows`, which contains its `file_name` and either its
    `header` or, if the file is unreadable, the error message in `problem`.
    """
    sheet = layout.sheet
    header_row = layout.skip_rows + 1

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook in zip(*batch.columns):
                blocks = _parse_workbook(
                    *(value.as_py() for value in workbook), sheet, header_row
                )
                yield from (
                    pa.RecordBatch.from_pylist([block], _SHEET_BLOCK_SCHEMA)
                    for block in blocks
                )

    matching_workbooks = workbooks.where(F.col("layout") == layout.name)
    files = repartition_to_parallelism(
        matching_workbooks.select("workbook_id", "file_name", "file_bytes")
    )
    return files.mapInArrow(parse_batches, from_arrow_schema(_SHEET_BLOCK_SCHEMA))


@dataclass(frozen=True)
class RateLayout:
    """A cash-rate sheet: dates in column A and annual percentages under `rate_header`.

    The header comes after `skip_rows` rows. If `sheet` is None, the first sheet in tab order is used.
    """

    sheet: str | None = "Sheet1"
    skip_rows: int = 3
    rate_header: str = "Risk Free Asset"

    name = "rates"

    def header_problem(self) -> Column:
        """Return the header validation error, or null if the header is valid."""
        return F.when(self._rate_column() == 0, f"no column headed {self.rate_header}")

    def typed(self, blocks: DataFrame) -> DataFrame:
        """Return `rate_date` and `rate_pct` for each dated row from `parse_sheet_blocks`."""
        valid_blocks = blocks.where(self.header_problem().isNull())
        indexed_blocks = valid_blocks.withColumn("rate_column", self._rate_column())
        return _extract_dated_rows(indexed_blocks, "rate_date").select(
            "workbook_id",
            "row_no",
            "rate_date",
            _parse_numeric_cell("rate_column").alias("rate_pct"),
        )

    def _rate_column(self) -> Column:
        return F.array_position("header", self.rate_header).cast("int")


@dataclass(frozen=True)
class PanelLayout:
    """A wide price sheet: dates in column A, then stocks, a market index and a bond yield."""

    sheet: str | None = None
    skip_rows: int = 0

    name = "panel"

    def header_problem(self) -> Column:
        """Return the header validation error, or null if the header is valid."""
        return F.when(
            F.coalesce(self._headed_column(-2), F.lit(0)) < 3, "no stock columns"
        )

    def typed(self, blocks: DataFrame) -> DataFrame:
        """Unpivot each dated row from `parse_sheet_blocks` to one row per stock, keeping blanks."""
        valid_blocks = blocks.where(self.header_problem().isNull())
        column_positions = {
            "index_at": self._headed_column(-2),
            "yield_at": self._headed_column(-1),
        }
        return (
            _extract_dated_rows(
                valid_blocks.withColumns(column_positions), "price_date"
            )
            .withColumns(
                {
                    "index_level": _parse_numeric_cell("index_at"),
                    "bond_yield": _parse_numeric_cell("yield_at"),
                }
            )
            .selectExpr("*", "explode(sequence(2, index_at - 1)) AS column_no")
            .withColumn("cell", _parse_numeric_cell("column_no"))
            .select(
                "workbook_id",
                "row_no",
                "column_no",
                F.expr("header[column_no - 1] AS stock_name"),
                "price_date",
                valid_price_or_null("cell").alias("price"),
                "index_level",
                "bond_yield",
            )
        )

    @staticmethod
    def _headed_column(index_from_end: int) -> Column:
        header_positions = (
            "filter(sequence(1, size(header)), at -> header[at - 1] IS NOT NULL)"
        )
        return F.expr(f"try_element_at({header_positions}, {index_from_end})")


def get_rejected_workbooks(
    blocks: DataFrame, layout: RateLayout | PanelLayout
) -> DataFrame:
    """Return the workbooks from `parse_sheet_blocks` that are unreadable or do not match `layout`."""
    reason = F.coalesce("problem", layout.header_problem()).alias("reason")
    metadata_blocks = blocks.where(F.col("rows").isNull())
    return metadata_blocks.select("workbook_id", "file_name", reason).dropna(
        subset="reason"
    )


def _parse_workbook(
    workbook_id: int,
    file_name: str,
    content: bytes | None,
    sheet: str | None,
    header_row: int,
) -> Iterator[dict]:
    try:
        cells = read_cells(content, sheet)
    except UnreadableWorkbookError as error:
        yield {
            "workbook_id": workbook_id,
            "file_name": file_name,
            "problem": str(error),
        }
        return
    header_cells = cells.get(header_row, {})
    columns = range(1, max(header_cells, default=1) + 1)
    header = [
        f"{cell:.15g}" if isinstance(cell, float) else cell
        for cell in map(header_cells.get, columns)
    ]
    yield {"workbook_id": workbook_id, "file_name": file_name, "header": header}
    data_row_numbers = [row_no for row_no in cells if row_no > header_row]
    for start in range(0, len(data_row_numbers), ROWS_PER_BLOCK):
        rows = [
            _build_sheet_row(row_no, [cells[row_no].get(column) for column in columns])
            for row_no in data_row_numbers[start : start + ROWS_PER_BLOCK]
        ]
        yield {"workbook_id": workbook_id, "header": header, "rows": rows}


def _build_sheet_row(row_no: int, values: list[float | str | None]) -> dict:
    return {
        "row_no": row_no,
        "numbers": [value if isinstance(value, float) else None for value in values],
        "texts": [value if isinstance(value, str) else None for value in values],
    }


def _extract_dated_rows(blocks: DataFrame, date_column: str) -> DataFrame:
    min_serial, max_serial = ((day - EXCEL_EPOCH).days for day in (date.min, date.max))
    serial_sql = f"int(floor(if(numbers[0] >= {min_serial} AND numbers[0] <= {max_serial}, numbers[0], NULL)))"
    parsed_date = F.coalesce(
        F.expr(f"DATE '{EXCEL_EPOCH}' + {serial_sql}"), parse_iso_date("trim(texts[0])")
    )
    rows = blocks.select("*", F.inline("rows")).drop("rows")
    return rows.withColumn(date_column, parsed_date).dropna(subset=date_column)


def _parse_numeric_cell(position_column: str) -> Column:
    number_sql = f"numbers[{position_column} - 1]"
    text_sql = f"trim(texts[{position_column} - 1])"
    return F.coalesce(finite_or_null(number_sql), parse_decimal(text_sql))
