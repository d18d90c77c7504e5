"""Check that streaming results match batch results regardless of order, batching and restarts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from marketloom.learning.logistic import LogisticModel
from marketloom.operators.features import MODEL_INPUTS
from marketloom.queries import (
    backtests,
    backtests_sql,
    features_sql,
    ingestion_sql,
    streams,
)
from marketloom.sources.bar_files import parse_lines, get_rejected_lines
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.tables import SCHEMAS, read_table
from marketloom.streaming import ingest, timing
from marketloom.streaming.feeds import read_table_stream, replay_table
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    to_sorted_pandas,
    collect_column,
    run_sql,
    run_sql_to_pandas,
)


def run_stream_with_restarts(spark, input_dir, table_name, landing_dir, start_job):
    """Stream a table as overlapping, out-of-order batches, restarting the job for each batch."""
    source_df = read_table(spark, input_dir, table_name)
    for excluded_bucket in (1, 2):
        batch_df = source_df.where(f"pmod(hash(*), 3) != {excluded_bucket}")
        batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
        result_df = start_job(
            read_table_stream(spark, landing_dir, table_name)
        ).drained()
    return result_df


STREAMING_JOBS = {
    "price_ticks": (
        lambda spark, input_dir, stream_df, out_dir: ingest.start_bars_stream(
            stream_df, out_dir
        ),
        ingestion_sql.MONTHLY_BARS_SQL,
    ),
    "bar_files": (
        lambda spark, input_dir, stream_df, out_dir: ingest.start_bar_files_stream(
            stream_df, out_dir
        ),
        ingestion_sql.INGEST_BAR_FILES_SQL,
    ),
    "market_bars": (
        lambda spark, input_dir, stream_df, out_dir: timing.start_features_stream(
            stream_df, out_dir
        ),
        features_sql.ROLLING_FEATURES_SQL,
    ),
    "timing_calls": (
        lambda spark, input_dir, stream_df, out_dir: timing.start_performance_stream(
            stream_df, backtests.load_test_features(spark, input_dir), out_dir
        ),
        backtests_sql.PERFORMANCE_SUMMARY_SQL,
    ),
    "weight_updates": (
        lambda spark, input_dir, stream_df, out_dir: ingest.start_weight_history_stream(
            read_table(spark, input_dir, "weight_history"), stream_df, out_dir
        ),
        ingestion_sql.UPSERT_ALLOCATIONS_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_exactly_once_when_job_fails_after_each_write(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    start_job, reference_sql = STREAMING_JOBS[name]
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, batch):
        original_upsert(table, changes, batch)
        raise RuntimeError("stopped")

    def fail_then_restart(stream_df):
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_job(spark, odd_dir, stream_df, f"{tmp_path}/out").drained()
        return start_job(spark, odd_dir, stream_df, f"{tmp_path}/out")

    result_df = run_stream_with_restarts(
        spark, odd_dir, name, f"{tmp_path}/in", fail_then_restart
    )
    assert_same_rows(result_df, run_sql(reference_sql, odd_dir))


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    ticks_df = read_table(spark, odd_dir, "price_ticks")
    ticks_df.repartition(4).write.parquet(f"{tmp_path}/price_ticks.parquet")
    stream_df = replay_table(
        spark, str(tmp_path), "price_ticks", f"{tmp_path}/landing", batches=2
    )
    job = ingest.start_bars_stream(stream_df, f"{tmp_path}/out")

    assert_same_rows(job.drained(), run_sql(ingestion_sql.MONTHLY_BARS_SQL, odd_dir))
    assert len(job.query.recentProgress) == 2
    assert not (tmp_path / "landing").exists()


def test_rejected_lines_are_quarantined_once(spark, odd_dir, tmp_path):
    files_df = read_table(spark, odd_dir, "bar_files")
    out_dir = f"{tmp_path}/out"
    for _ in range(2):
        files_df.write.mode("append").parquet(f"{tmp_path}/in")
    stream_df = read_table_stream(
        spark, f"{tmp_path}/in", "bar_files", files_per_batch=1
    )
    ingest.start_bar_files_stream(stream_df, out_dir).drained()
    assert_same_rows(
        ingest.open_quarantine_table(spark, out_dir).read(),
        get_rejected_lines(parse_lines(files_df)),
    )


def test_restated_bars_retract_and_update_decisions_without_retraining(spark, tmp_path):
    months = pd.date_range("2020-01-01", periods=9, freq="MS").date
    rate_sheet_df = spark.createDataFrame(
        [(1, "2019-12-31", "2")], SCHEMAS["rate_sheet"]
    )
    stub_models = [LogisticModel(MODEL_INPUTS, (0.0, 100.0, 0.0), 1.0)]

    def process_batch(*bars):
        rows = [
            (bar_id, 1, day, 1.0, 1.0, 1.0, 1.0, price, 1)
            for bar_id, day, price in bars
        ]
        batch_df = spark.createDataFrame(rows, SCHEMAS["market_bars"])
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream_df = read_table_stream(spark, f"{tmp_path}/in", "market_bars")
        job = timing.start_decisions_stream(
            stream_df, rate_sheet_df, stub_models.pop, f"{tmp_path}/out"
        )
        return collect_column(job.drained(), "decision", "bar_date")

    assert (
        process_batch(*[(10 + i, day, 100.0) for i, day in enumerate(months)])
        == ["Invest"] * 3
    )
    restated_bars = [(30, months[0], None), (31, months[8], 80.0), (1, months[7], None)]
    assert process_batch(*restated_bars) == ["Invest", "Don't Invest"]


def test_streaming_decisions_match_batch_model(spark, odd_dir):
    decisions_pdf = to_sorted_pandas(streams.stream_timing_decisions(spark, odd_dir))
    train_pdf = run_sql_to_pandas(features_sql.SPLIT_BY_DATE_SQL, odd_dir).query(
        "split == 'train'"
    )
    features_pdf = run_sql_to_pandas(features_sql.MARKET_FEATURES_ASOF_SQL, odd_dir)
    features_pdf = to_sorted_pandas(
        features_pdf[features_pdf.bar_date >= date(2014, 11, 1)]
    )

    assert decisions_pdf[["asset_id", "bar_date"]].equals(
        features_pdf[["asset_id", "bar_date"]]
    )
    np.testing.assert_allclose(
        decisions_pdf.probability,
        brute_force.predict_logistic_probabilities(train_pdf, features_pdf),
        1e-4,
    )
    assert (
        (decisions_pdf.decision == "Invest") == (decisions_pdf.probability > 0.5)
    ).all()


def test_single_asset_batch_reads_only_its_bucket(spark, odd_dir, tmp_path):
    bars_df = read_table(spark, odd_dir, "market_bars")
    out_dir = tmp_path / "out"
    late_condition = "asset_id = 1 AND bar_date >= '2024-01-01'"

    def process_batch(condition):
        bars_df.where(condition).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream_df = read_table_stream(spark, f"{tmp_path}/in", "market_bars")
        job = timing.start_features_stream(stream_df, str(out_dir))
        return job.drained(), job.query.lastProgress

    process_batch(f"NOT ({late_condition})")
    other_bucket_files = [
        file
        for file in out_dir.glob("closes/*/bucket=*/*.parquet")
        if 1 not in pd.read_parquet(file).asset_id.values
    ]
    for file in other_bucket_files:
        # Corrupt the file so that the stream fails if it reads it.
        file.write_bytes(b"corrupt")
    result_df, progress = process_batch(late_condition)

    assert other_bucket_files
    assert_same_rows(result_df, run_sql(features_sql.ROLLING_FEATURES_SQL, odd_dir))
    assert "rocksdbSstFileSize" in progress.stateOperators[0].customMetrics
