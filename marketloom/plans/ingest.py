"""Jobs that ingest files and weight submissions into stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.bars import BAR_KEY, merge_bars
from marketloom.operators.versions import latest_rows
from marketloom.operators.weights import ensure_run_id, latest_runs
from marketloom.periods import BAR_DATE_RANGE, DateRange
from marketloom.runtime import checkpointed
from marketloom.sources.bar_files import (
    split_bars_and_rejects,
    get_latest_bars,
    parse_lines,
)
from marketloom.sources.keyed_table import (
    DEFAULT_NUM_BUCKETS,
    REVISION_COLUMN,
    KeyedTable,
)
from marketloom.sources.sinks import write_tables
from marketloom.sources.workbooks import (
    PanelLayout,
    RateLayout,
    read_workbook_folder,
    get_rejected_workbooks,
    parse_sheet_blocks,
)


def ingest_bars(
    files: DataFrame, out_dir: str, span: DateRange = BAR_DATE_RANGE
) -> dict[str, DataFrame]:
    """Parse downloaded price files into the typed ``bars`` table, and write bad lines to ``quarantine``."""
    bars, rejected = split_bars_and_rejects(parse_lines(files), span)
    return write_tables({"bars": bars, "quarantine": rejected}, out_dir)


def ingest_workbooks(
    workbooks: DataFrame, layout: RateLayout | PanelLayout, out_dir: str
) -> dict[str, DataFrame]:
    """Parse workbooks into a table named after `layout`, and write bad files to ``quarantine``."""
    blocks = checkpointed(parse_sheet_blocks(workbooks, layout))
    outputs = {
        layout.name: layout.typed(blocks),
        "quarantine": get_rejected_workbooks(blocks, layout),
    }
    return write_tables(outputs, out_dir)


def ingest_workbook_folder(
    spark: SparkSession, folder: str, layout: RateLayout | PanelLayout, out_dir: str
) -> dict[str, DataFrame]:
    """Run `ingest_workbooks` on the xlsx files under `folder`."""
    return ingest_workbooks(
        read_workbook_folder(spark, folder, layout.name), layout, out_dir
    )


def open_bar_table(
    spark: SparkSession,
    path: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
    version: str = REVISION_COLUMN,
) -> KeyedTable:
    """Open a table, bucketed by asset, that resolves to the highest `version` of each bar."""
    resolve = partial(latest_rows, keys=BAR_KEY, version=version)
    return KeyedTable(
        spark, path, resolve, bucket_by=("asset_id",), buckets=num_buckets
    )


def refresh_bars(
    bars: DataFrame, files: DataFrame, path: str, span: DateRange = BAR_DATE_RANGE
) -> DataFrame:
    """Merge downloaded files into the current `bars`, store the result, and read it back.

    The result is written as a new snapshot of the table at `path`, so `bars` may come from that
    same table and an interrupted run loses no data.
    """
    table = open_bar_table(bars.sparkSession, path)
    table.replace(merge_bars(bars, get_latest_bars(parse_lines(files), span)))
    return table.read()


def open_weight_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a weight history table that resolves to the highest run of each set."""
    return KeyedTable(spark, path, latest_runs, bucket_by=("basket_id",))


def get_or_create_weight_history(history: DataFrame, path: str) -> KeyedTable:
    """Open the weight history at `path`, initializing it from `history` if it does not exist."""
    table = open_weight_history_table(history.sparkSession, path)
    if not table.exists():
        table.replace(ensure_run_id(history))
    return table


def update_weight_history(
    history: DataFrame, updates: DataFrame, path: str
) -> DataFrame:
    """Upsert submitted weights into the table from `get_or_create_weight_history`, and return its rows.

    Only the submitted sets are written, to the buckets of their baskets. A stored set from a
    higher run takes precedence, so updates are idempotent and can be applied in any order.
    """
    table = get_or_create_weight_history(history, path)
    table.upsert(latest_runs(updates))
    return table.read()
