"""Job that builds the timing models' feature table from downloaded and uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators import bars, features, rates
from marketloom.operators.features import FeatureSpec
from marketloom.plans.ingest import ingest_bars, ingest_workbooks
from marketloom.runtime import run_concurrently
from marketloom.sources.sinks import write_table
from marketloom.sources.workbooks import RateLayout


def build_feature_table(
    files: DataFrame,
    workbooks: DataFrame,
    stored_bars: DataFrame | None,
    out_dir: str,
    spec: FeatureSpec = features.DEFAULT_SPEC,
    layout: RateLayout = RateLayout(),
) -> dict[str, DataFrame]:
    """Merge downloaded price `files` into any `stored_bars`, and write the labelled ``features``.

    Cash rates come from the `workbooks` matching `layout`; later uploads override earlier ones.
    Parsed data and a ``quarantine`` of unreadable input are written under ``downloads`` and
    ``uploads``. A rerun overwrites all outputs. The result feeds `timing.run_study_on_features`.
    """
    ingest_tasks = [
        partial(ingest_bars, files, f"{out_dir}/downloads", spec.bar_span),
        partial(ingest_workbooks, workbooks, layout, f"{out_dir}/uploads"),
    ]
    downloads, uploads = run_concurrently(files.sparkSession, ingest_tasks)
    current_bars = downloads["bars"]
    if stored_bars is not None:
        stored_in_range = stored_bars.filter(spec.bar_span.covers("bar_date"))
        current_bars = bars.merge_bars(
            bars.get_latest_bars(stored_in_range), current_bars
        )
    cash_returns = rates.with_cash_return(
        rates.merge_uploaded_rates(uploads["rates"], spec.rate_span), spec.cash
    )
    single_version_bars = current_bars.withColumn("bar_id", F.lit(0))
    feature_table = features.build_features_with_cash(
        single_version_bars, cash_returns, spec, ["workbook_id"]
    )
    return {
        "features": write_table(feature_table, f"{out_dir}/features"),
        "bad_lines": downloads["quarantine"],
        "bad_workbooks": uploads["quarantine"],
    }
