"""Streaming ingestion jobs. A job restarted with the same `out_dir` resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.bars import resample_ticks
from marketloom.operators.weights import latest_runs
from marketloom.periods import BAR_DATE_RANGE, DateRange
from marketloom.plans.ingest import open_bar_table, get_or_create_weight_history
from marketloom.runtime import run_concurrently
from marketloom.sources.bar_files import split_bars_and_rejects, parse_lines
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.live_table import LiveTable, start_upsert_stream


def start_bars_stream(
    ticks: DataFrame,
    out_dir: str,
    interval: str = "month",
    trigger_interval: str | None = None,
) -> LiveTable:
    """Aggregate a tick stream into ``bars``, upserting only the bars each micro-batch changes.

    There is no watermark, so arbitrarily late ticks still update their bars and duplicates are
    always detected. As a result, the state store retains every tick seen.
    """
    table = open_bar_table(ticks.sparkSession, f"{out_dir}/bars")
    return start_upsert_stream(
        resample_ticks(ticks, interval), table, out_dir, trigger_interval
    )


def open_quarantine_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the table of invalid lines quarantined by `start_bar_files_stream`."""
    return KeyedTable(
        spark,
        f"{out_dir}/quarantine",
        lambda lines: lines.dropDuplicates(["file_id", "line_no"]),
    )


def start_bar_files_stream(
    files: DataFrame,
    out_dir: str,
    date_range: DateRange = BAR_DATE_RANGE,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Upsert price files into ``bars``, keeping the highest `file_id` regardless of arrival order."""
    spark = files.sparkSession
    table = open_bar_table(spark, f"{out_dir}/bars", version="file_id")
    quarantine = open_quarantine_table(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bars, rejected = split_bars_and_rejects(parse_lines(batch_df), date_range)
        upserts = [
            lambda: table.upsert(bars, batch_id),
            lambda: quarantine.upsert(rejected, batch_id),
        ]
        run_concurrently(spark, upserts)

    return start_upsert_stream(files, table, out_dir, trigger_interval, process_batch)


def start_weight_history_stream(
    history: DataFrame,
    updates: DataFrame,
    out_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Initialise ``weights`` from `history` and upsert new runs, which may span micro-batches."""
    table = get_or_create_weight_history(history, f"{out_dir}/weights")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_runs(batch_df), batch_id)

    return start_upsert_stream(updates, table, out_dir, trigger_interval, process_batch)
