"""Streaming features, decisions and model comparison. Reuse `out_dir` to resume a stopped job."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.finance import decision
from marketloom.learning.base import Model
from marketloom.learning.store import is_saved, load_model, save_model
from marketloom.operators import backtest, features
from marketloom.operators.bars import BAR_KEY, get_latest_closes
from marketloom.operators.features import AS_OF_SPEC, ROLLING_FEATURES, FeatureSpec
from marketloom.operators.returns import series_window, with_rolling_features
from marketloom.operators.splits import DEFAULT_SPLIT
from marketloom.periods import DateRange
from marketloom.plans.ingest import open_bar_table
from marketloom.runtime import checkpointed
from marketloom.sources.folders import list_completed_outputs
from marketloom.sources.keyed_table import (
    DEFAULT_NUM_BUCKETS,
    REVISION_COLUMN,
    KeyedTable,
)
from marketloom.sources.sinks import write_table
from marketloom.streaming.live_table import LiveTable, start_upsert_stream


def start_features_stream(
    bars: DataFrame,
    out_dir: str,
    spec: FeatureSpec = AS_OF_SPEC,
    trigger_interval: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Incrementally update the rolling ``features`` as new, late and restated bars arrive.

    The table is bucketed by asset, starting with `num_buckets` buckets. Each micro-batch reads only
    the buckets it changes.
    """
    table = open_bar_table(bars.sparkSession, f"{out_dir}/features", num_buckets)

    def select_features(updated_df: DataFrame) -> DataFrame:
        return updated_df.select(*BAR_KEY, *ROLLING_FEATURES)

    return _start_derived_stream(
        bars, table, select_features, out_dir, spec, trigger_interval
    )


def start_decisions_stream(
    bars: DataFrame,
    rate_sheet: DataFrame,
    train_model: Callable[[], Model],
    out_dir: str,
    start_date: date = DEFAULT_SPLIT.test_start,
    spec: FeatureSpec = AS_OF_SPEC,
    trigger_interval: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Maintain ``decisions`` from `start_date` onward, updating or deleting them as bars change.

    `train_model` is called only on the first run. The model is saved and reloaded on restart.
    """
    if spec.align == "position":
        raise ValueError(
            "a late bar would shift every later rate; align by 'asof' or 'date'"
        )
    spark = bars.sparkSession
    if not is_saved(spark, f"{out_dir}/model"):
        save_model(spark, train_model(), f"{out_dir}/model")
    model = load_model(spark, f"{out_dir}/model")
    cash_returns = checkpointed(features.compute_cash_returns(rate_sheet, spec))

    def compute_decisions(updated_df: DataFrame) -> DataFrame:
        """Score updated bars. Any that can no longer be scored get a null decision (a tombstone)."""
        updated_df = checkpointed(
            updated_df.filter(DateRange(start_date).covers("bar_date"))
        )
        scored_df = model.transform(
            features.join_cash_returns(updated_df, cash_returns, spec)
        )
        decisions_df = scored_df.select(
            *BAR_KEY, "probability", decision().alias("decision")
        )
        return updated_df.select(*BAR_KEY).join(decisions_df, list(BAR_KEY), "left")

    table = open_bar_table(spark, f"{out_dir}/decisions", num_buckets)
    table = dataclasses.replace(table, deleted_if_null="decision")
    return _start_derived_stream(
        bars, table, compute_decisions, out_dir, spec, trigger_interval
    )


def start_performance_stream(
    predictions: DataFrame,
    held_out: DataFrame,
    out_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the model comparison ``summary`` by evaluating predictions against static features.

    There is no watermark, so late predictions are included and duplicates are detected in any later
    micro-batch. The features are clustered by month, so each micro-batch reads only the months of
    its predictions. It writes partial aggregates, which are merged on read or during compaction.
    """
    spark = predictions.sparkSession
    month = F.expr("year(bar_date) * 100 + month(bar_date) AS month")
    outcomes = held_out.select(*BAR_KEY, "label", "ret_6m", "rf_6m", month)
    if "outcomes" not in list_completed_outputs(spark, out_dir):
        outcomes_by_month = outcomes.repartitionByRange(
            "month", "asset_id"
        ).sortWithinPartitions("month")
        write_table(outcomes_by_month, f"{out_dir}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{out_dir}/outcomes")
    table = KeyedTable(spark, f"{out_dir}/summary", backtest.merged_performance)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        batch_outcomes = outcomes.filter(
            F.col("month").isin(batch_df.agg(F.collect_set(month)).first()[0])
        )
        table.upsert(
            backtest.compute_performance_metrics(
                backtest.join_predictions_to_features(batch_df, batch_outcomes)
            ),
            batch_id,
        )

    live_table = start_upsert_stream(
        backtest.clean_predictions(predictions),
        table,
        out_dir,
        trigger_interval,
        process_batch,
    )
    return dataclasses.replace(
        live_table, columns=("model_name", *backtest.SUMMARY_COLUMNS)
    )


def _start_derived_stream(
    bars: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    spec: FeatureSpec,
    trigger_interval: str | None,
) -> LiveTable:
    """Store each bar's latest version, then apply `transform` to the affected rows and upsert them.

    Each micro-batch reads only the buckets it changes and recomputes only its own assets. It writes
    only the changed bars and the rows whose rolling window includes one.
    """
    closes = open_bar_table(bars.sparkSession, f"{out_dir}/closes", table.buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        closes.upsert(batch_df, batch_id)
        manifest = closes.manifest()
        versions_df = closes.versions(manifest.changed)
        is_latest_revision = F.col(REVISION_COLUMN) == manifest.revision
        changed_assets = (
            versions_df.filter(is_latest_revision).select("asset_id").distinct()
        )
        history_df = closes.resolve(
            versions_df.join(changed_assets, "asset_id", "left_semi")
        )
        max_window_revision = F.max(REVISION_COLUMN).over(
            series_window().rowsBetween(-spec.window_rows, 0)
        )
        features_df = with_rolling_features(history_df, spec.returns, spec.window_rows)
        updated_df = features_df.withColumn(
            REVISION_COLUMN, max_window_revision
        ).filter(is_latest_revision)
        table.upsert(transform(updated_df.drop(REVISION_COLUMN)), batch_id)

    changes = get_latest_closes(bars, spec.bar_span, spec.assets)
    return start_upsert_stream(changes, table, out_dir, trigger_interval, process_batch)
