"""Backtesting of invest-or-cash predictions: returns, classification metrics and reports.

A *prediction* is a row with ``model_name``, ``asset_id``, ``bar_date`` and a ``prediction`` of 1 to
invest or 0 for cash. A *scored prediction* also has that month's ``label``, ``ret_6m`` and ``rf_6m``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.finance import decision, sample_stddev, strategy_return
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.ordering import take_every_nth, top_k
from marketloom.operators.returns import series_window, running_sum

PREDICTION_KEY = ("model_name", *BAR_KEY)
MODEL_ASSET_KEY = ("model_name", "asset_id")
# The (prediction, label) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
METRIC_COLUMNS = ("accuracy", "precision_score", "recall_score", "f1_score")
SUMMARY_COLUMNS = ("n_calls", *CONFUSION_CELLS, *METRIC_COLUMNS, "sharpe")

# Baseline strategies for model comparison, mapped to their constant predictions.
BENCHMARKS = {"Market": 1, "Risk-Free": 0}
REPORT_INTERVAL = 6
SHARPE_TIE_DECIMALS = 9

_METRIC_RATIOS = {
    "accuracy": ("tp + tn", "n_calls"),
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "sharpe": ("mean_excess", "sd_excess"),
}


def clean_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions of 0 or 1 and drop duplicates. Supports streaming input."""
    return (
        predictions.filter("prediction IN (0, 1)")
        .select(*PREDICTION_KEY, "prediction")
        .distinct()
    )


def join_predictions_to_features(
    predictions: DataFrame, features: DataFrame
) -> DataFrame:
    """Join valid predictions to features on asset and date.

    Both sides grow with the data. Predictions compress so well that Spark would underestimate
    their size and broadcast them, so the hint requests a sort-merge join, which can spill to disk.
    """
    return clean_predictions(predictions).join(features.hint("merge"), list(BAR_KEY))


def build_benchmark_predictions(features: DataFrame) -> DataFrame:
    """Return scored predictions for the always-invested and always-cash strategies."""
    benchmarks = [
        F.struct(F.lit(name).alias("model_name"), F.lit(prediction).alias("prediction"))
        for name, prediction in BENCHMARKS.items()
    ]
    return features.select("*", F.inline(F.array(*benchmarks)))


def with_strategy_returns(scored: DataFrame, market: str = "ret_6m") -> DataFrame:
    """Add each prediction's return, `strategy_ret`, and its excess return over cash, `excess_ret`."""
    strategy_ret = strategy_return(market)
    return scored.withColumns(
        {"strategy_ret": strategy_ret, "excess_ret": strategy_ret - F.col("rf_6m")}
    )


def compute_performance_metrics(
    scored: DataFrame,
    keys: Sequence[str] = ("model_name",),
    market: str = "ret_6m",
    classification_filter: str = "true",
) -> DataFrame:
    """Compute the confusion matrix, positive-class metrics and Sharpe ratio for each group.

    A metric with a zero denominator is 0. `sharpe` is the mean excess return divided by its sample
    standard deviation, not annualised: null for a single prediction, and 0 if the excess return is
    constant. The SQL predicate `classification_filter` restricts the rows used for the counts and
    classification metrics, but not for the Sharpe ratio.

    Runs as a single aggregation, with partial aggregation before the shuffle.
    """
    confusion_exprs = [
        f"count_if({classification_filter} AND prediction = {prediction} AND label = {label}) AS {name}"
        for name, (prediction, label) in CONFUSION_CELLS.items()
    ]
    agg_exprs = [
        f"count_if({classification_filter}) AS n_calls",
        *confusion_exprs,
        "avg(excess_ret) AS mean_excess",
        "min(excess_ret) AS min_excess",
        "max(excess_ret) AS max_excess",
    ]
    grouped = with_strategy_returns(scored, market).groupBy(*keys)
    excess_stddev = sample_stddev("excess_ret").alias("sd_excess")
    return _with_classification_metrics(
        grouped.agg(*map(F.expr, agg_exprs), excess_stddev)
    )


def merged_performance(
    parts: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Merge `compute_performance_metrics` results for disjoint sets of predictions."""
    mean = "sum(n_calls * mean_excess) / sum(n_calls)"
    ss_within = "sum((n_calls - 1) * power(coalesce(sd_excess, 0), 2))"
    ss_between = f"greatest(sum(n_calls * power(mean_excess, 2)) - sum(n_calls) * power({mean}, 2), 0)"
    has_variance = "int(min(min_excess) < max(max_excess))"
    agg_exprs = [
        *(f"sum({name}) AS {name}" for name in ("n_calls", *CONFUSION_CELLS)),
        f"{mean} AS mean_excess",
        "min(min_excess) AS min_excess",
        "max(max_excess) AS max_excess",
        f"sqrt(try_divide({ss_within} + {ss_between}, sum(n_calls) - 1)) * {has_variance} AS sd_excess",
    ]
    return _with_classification_metrics(
        parts.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    )


def _with_classification_metrics(totals: DataFrame) -> DataFrame:
    ratio_exprs = [
        f"if({denominator} = 0, 0, ({numerator}) / ({denominator})) AS {name}"
        for name, (numerator, denominator) in _METRIC_RATIOS.items()
    ]
    return totals.selectExpr("*", *ratio_exprs)


def rank_top_models(
    summary: DataFrame, model_order: Sequence[str], k: int = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` models by `sharpe` in each group, ranked in `model_rank`.

    Ties are broken by `model_order`, with unlisted models last and sorted by name.
    """
    position = F.nullif(
        F.array_position(F.lit(list(model_order)), F.col("model_name")), F.lit(0)
    )
    sharpe = F.round("sharpe", SHARPE_TIE_DECIMALS)
    order_by = [sharpe.desc_nulls_last(), position.asc_nulls_last(), "model_name"]
    return top_k(summary, keys, order_by, k, "model_rank")


def compute_sharpe_quantiles(
    asset_metrics: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate Sharpe ratio quantiles per model, with a rank error of 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "sharpe", [pct / 100 for pct in percentiles], accuracy
    )
    model_quantiles = (
        asset_metrics.dropna(subset="sharpe")
        .groupBy("model_name")
        .agg(F.count("*").alias("n_assets"), quantiles.alias("sharpe"))
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = model_quantiles.select(
        "model_name", "n_assets", F.inline(F.arrays_zip("pct", "sharpe"))
    )
    return exploded.select("model_name", "pct", "n_assets", "sharpe")


def with_cumulative_log_returns(scored: DataFrame) -> DataFrame:
    """Add `log_ret`, ln(1 + strategy return), and its running sum `cum_log_ret`.

    A loss of 100% or more has a null log return, which the running sum skips. Each monthly
    prediction adds a six-month return, so periods overlap; `compute_non_overlapping_totals` counts
    each month once.
    """
    log_returns = scored.withColumn("log_ret", F.log1p(strategy_return()))
    return log_returns.withColumn(
        "cum_log_ret", running_sum("log_ret", series_window(MODEL_ASSET_KEY))
    )


def with_cumulative_returns(scored: DataFrame) -> DataFrame:
    """Add `strategy_ret` and its running sum `cum_ret`, for inputs that are already log returns."""
    returns = scored.withColumn("strategy_ret", strategy_return())
    return returns.withColumn(
        "cum_ret", running_sum("strategy_ret", series_window(MODEL_ASSET_KEY))
    )


def compute_non_overlapping_totals(
    predictions: DataFrame, features: DataFrame, interval: int = REPORT_INTERVAL
) -> DataFrame:
    """Sum the strategy, market and cash log returns when trading every `interval` rows."""
    periods = take_every_nth(features, ["asset_id"], "bar_date", interval).select(
        *BAR_KEY, F.log1p("ret_6m").alias("market"), F.log1p("rf_6m").alias("cash")
    )
    return (
        join_predictions_to_features(predictions, periods.dropna())
        .groupBy(*MODEL_ASSET_KEY)
        .agg(
            F.count("*").alias("n_periods"),
            F.sum("prediction").alias("n_invested"),
            F.sum(strategy_return("market", "cash")).alias("strategy_total"),
            F.sum("market").alias("market_total"),
            F.sum("cash").alias("cash_total"),
        )
    )


def format_decisions(predictions: DataFrame) -> DataFrame:
    """Format valid predictions as readable decisions, with their month as ``yyyy-MM``."""
    month = F.date_format("bar_date", "yyyy-MM").alias("decision_month")
    return predictions.select(*PREDICTION_KEY, month, decision().alias("decision"))


def build_prediction_report(
    predictions: DataFrame,
    features: DataFrame,
    models: Sequence[str],
    interval: int = REPORT_INTERVAL,
) -> DataFrame:
    """Pivot predictions into ``<model>_predictions`` columns for every `interval`-th feature row per asset.

    The result is partitioned by asset and sorted by asset and date, as consumers of the files expect.
    """
    valid = predictions.filter(
        F.col("prediction").isin(0, 1) & F.col("model_name").isin(list(models))
    )
    model_name = F.col("model_name")
    prediction = F.col("prediction")
    pivot_cols = [
        F.max(F.when(model_name == model, prediction)).alias(f"{model}_predictions")
        for model in models
    ]
    pivoted = valid.groupBy(*BAR_KEY).agg(F.struct(*pivot_cols).alias("calls"))
    dates = take_every_nth(
        features.select(*BAR_KEY), ["asset_id"], "bar_date", interval
    )
    report = dates.join(pivoted.hint("merge"), list(BAR_KEY), "left").select(
        "asset_id", F.col("bar_date").cast("string").alias("report_date"), "calls.*"
    )
    return report.repartition("asset_id").sortWithinPartitions(
        "asset_id", "report_date"
    )
