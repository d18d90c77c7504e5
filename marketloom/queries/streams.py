"""Queries that replay a stored table through a streaming job and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.learning.base import Model
from marketloom.operators.splits import IS_TRAIN
from marketloom.queries.backtests import load_test_features
from marketloom.queries.features import split_by_date
from marketloom.queries.models import LOGISTIC
from marketloom.runtime import checkpointed, new_temp_path, resolve_output_dir
from marketloom.sources.tables import read_table
from marketloom.streaming import ingest, timing
from marketloom.streaming.feeds import replay_table


def stream_monthly_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `ingestion.monthly_bars` from micro-batches of ticks in arrival order."""
    ticks = _replay_as_stream(spark, data_dir, "price_ticks")
    return ingest.start_bars_stream(
        ticks, resolve_output_dir(spark, out_dir, "live-bars")
    ).drained()


def stream_bar_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `ingestion.ingest_bar_files` incrementally, a few files per micro-batch."""
    files = _replay_as_stream(spark, data_dir, "bar_files")
    out_dir = resolve_output_dir(spark, out_dir, "live-downloads")
    return ingest.start_bar_files_stream(files, out_dir).drained()


def stream_rolling_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `features.rolling_features` incrementally, updating rows as bars arrive."""
    bars = _replay_as_stream(spark, data_dir, "market_bars")
    return timing.start_features_stream(
        bars, resolve_output_dir(spark, out_dir, "live-features")
    ).drained()


def stream_timing_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all bars through a fixed logistic model and return the final timing decisions."""

    def train_model() -> Model:
        return LOGISTIC.fit(
            checkpointed(split_by_date(spark, data_dir).filter(IS_TRAIN))
        )

    bars = _replay_as_stream(spark, data_dir, "market_bars")
    rate_sheet = read_table(spark, data_dir, "rate_sheet")
    out_dir = resolve_output_dir(spark, out_dir, "live-calls")
    return timing.start_decisions_stream(
        bars, rate_sheet, train_model, out_dir
    ).drained()


def stream_performance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `backtests.performance_summary` incrementally, scoring signals as they arrive."""
    signals = _replay_as_stream(spark, data_dir, "timing_calls")
    test_features = load_test_features(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "live-summary")
    return timing.start_performance_stream(signals, test_features, out_dir).drained()


def stream_upsert_allocations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `ingestion.upsert_allocations` by applying weight updates in micro-batches."""
    history = read_table(spark, data_dir, "weight_history")
    updates = _replay_as_stream(spark, data_dir, "weight_updates")
    out_dir = resolve_output_dir(spark, out_dir, "live-weights")
    return ingest.start_weight_history_stream(history, updates, out_dir).drained()


def _replay_as_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table(
        spark, data_dir, table_name, new_temp_path(spark, f"{table_name}-feed")
    )
