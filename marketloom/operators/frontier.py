"""Long-only efficient frontiers and portfolio selection.

Each frontier is one row, with one element per point in the arrays `target_rets`, `risks` and
`weightings`. Selecting a point is therefore a column expression and needs no shuffle.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.finance import risk_adjusted_return
from marketloom.kernels.least_risk import efficient_frontier_weights
from marketloom.kernels.numeric import ConvergenceWarning
from marketloom.operators.tiles import to_nested_list_array
from marketloom.periods import MONTHS_PER_YEAR

DEFAULT_FRONTIER_POINTS = 100
WEIGHT_DECIMALS = 6
MIN_VARIANCE = "min_variance"
MAX_SHARPE = "max_sharpe"
NOT_FINITE_REASON = "moments are not finite"
NOT_OPTIMAL_REASON = "the solve did not reach the optimum"

_MOMENT_COLUMNS = ("mean_rets", "covariances")
_CURVE_COLUMNS = ("target_rets", "risks", "weightings")
_CURVE_SCHEMA = (
    "target_rets array<double>, risks array<double>, weightings array<array<double>>"
)
# Limits memory use per solver call: baskets x points x assets squared.
_VALUES_PER_SOLVE = 4_000_000


def compute_frontiers(
    moments: DataFrame, points: int = DEFAULT_FRONTIER_POINTS
) -> DataFrame:
    """Run `try_solve_frontiers` and return only the solved frontiers."""
    return filter_solved(try_solve_frontiers(moments, points))


def try_solve_frontiers(
    moments: DataFrame, points: int = DEFAULT_FRONTIER_POINTS
) -> DataFrame:
    """Minimize risk at `points` target annual returns for each row of `baskets.moments`.

    Targets are evenly spaced from the lowest asset return to the highest. Weights lie in [0, 1]
    and sum to 1. Every input row is returned. Unsolved rows have ``problem`` set to
    `NOT_FINITE_REASON` or `NOT_OPTIMAL_REASON`; for the latter, the task also emits a
    `ConvergenceWarning`.
    """
    if points < 2:
        raise ValueError("a frontier needs at least two points")

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["mean_rets"].value_lengths().to_numpy()
            for n_assets in np.unique(sizes).tolist():
                same_size_batch = batch.filter(sizes == n_assets)
                max_rows = max(1, _VALUES_PER_SOLVE // (points * n_assets**2))
                for start in range(0, len(same_size_batch), max_rows):
                    yield _solve_same_size_batch(
                        same_size_batch.slice(start, max_rows), n_assets, points
                    )

    schema = StructType(
        [*moments.drop(*_MOMENT_COLUMNS).schema, *StructType.fromDDL(_CURVE_SCHEMA)]
    )
    return moments.mapInArrow(solve_batches, schema.add("problem", "string"))


def filter_solved(results: DataFrame) -> DataFrame:
    """Return the rows that `try_solve_frontiers` solved."""
    return results.filter("problem IS NULL").drop("problem")


def unsolved(results: DataFrame) -> DataFrame:
    """Return the baskets and dates that `try_solve_frontiers` failed on, with their ``problem``."""
    return results.filter("problem IS NOT NULL").drop(*_CURVE_COLUMNS)


def explode_frontier_points(frontiers: DataFrame) -> DataFrame:
    """Return one row per point: `point_id`, `target_ret`, `risk` and unrounded `weights`."""
    exploded_df = frontiers.select("*", F.posexplode("risks").alias("point_id", "risk"))
    return exploded_df.withColumns(
        {
            "target_ret": F.get("target_rets", "point_id"),
            "weights": F.get("weightings", "point_id"),
        }
    ).drop(*_CURVE_COLUMNS)


def select_efficient_points(frontiers: DataFrame) -> DataFrame:
    """Return the minimum-variance point, flagged `is_min_variance`, and all points above it."""
    points = explode_frontier_points(frontiers.withColumn("_first", _min_variance_id()))
    efficient_df = points.filter(F.col("point_id") >= F.col("_first"))
    return efficient_df.withColumn(
        "is_min_variance", F.col("point_id") == F.col("_first")
    ).drop("_first")


def flag_frontier_points(frontiers: DataFrame) -> DataFrame:
    """Return all points with efficient, minimum-variance and maximum-Sharpe flags. Requires `rf`."""
    optimal_ids = {"_least": _min_variance_id(), "_best": _max_sharpe_id()}
    point_id = F.col("point_id")
    flags = {
        "is_efficient": point_id >= F.col("_least"),
        "is_min_variance": point_id == F.col("_least"),
        "is_max_sharpe": point_id.eqNullSafe(F.col("_best")),
    }
    return (
        explode_frontier_points(frontiers.withColumns(optimal_ids))
        .withColumns(flags)
        .drop(*optimal_ids)
    )


def select_min_variance_points(frontiers: DataFrame) -> DataFrame:
    """Select each frontier's first minimum-risk grid point, which approximates the exact optimum."""
    return _select_points(frontiers, {MIN_VARIANCE: _min_variance_id()})


def select_max_sharpe_points(frontiers: DataFrame) -> DataFrame:
    """Select each frontier's first point with the highest `sharpe`, given the risk-free rate `rf`.

    Zero-risk points are skipped. Frontiers with a null `rf` or only zero-risk points are dropped.
    """
    max_sharpe_df = _select_points(frontiers, {MAX_SHARPE: _max_sharpe_id()})
    return max_sharpe_df.withColumn(
        "sharpe", _sharpe(F.col("target_ret"), F.col("risk"))
    )


def explode_optimal_weights(frontiers: DataFrame) -> DataFrame:
    """Return both optimal portfolios as one row per `kind` and asset, including zero weights."""
    optimal_df = _select_points(
        frontiers, {MIN_VARIANCE: _min_variance_id(), MAX_SHARPE: _max_sharpe_id()}
    )
    holdings = F.inline(F.arrays_zip("asset_ids", "weights")).alias(
        "asset_id", "weight"
    )
    return optimal_df.select("*", holdings).drop("asset_ids", "weights")


def allocation_lines(frontiers: DataFrame) -> DataFrame:
    """Return the endpoints and `slope` of each capital allocation line, from cash to maximum Sharpe."""

    def build_endpoint(name: str, risk: Column, return_column: str) -> Column:
        return F.struct(
            F.lit(name).alias("line_end"),
            risk.alias("risk"),
            F.col(return_column).alias("annual_ret"),
        )

    max_sharpe_df = select_max_sharpe_points(frontiers)
    endpoints = F.array(
        build_endpoint("cash", F.lit(0.0), "rf"),
        build_endpoint("portfolio", F.col("risk"), "target_ret"),
    )
    keys = frontiers.drop(*_CURVE_COLUMNS, "asset_ids", "yield_date", "rf").columns
    return max_sharpe_df.select(
        *keys, F.inline(endpoints), F.col("sharpe").alias("slope")
    )


def _sharpe(target_ret: Column, risk: Column) -> Column:
    return risk_adjusted_return(target_ret - F.col("rf"), risk)


def _min_variance_id() -> Column:
    return (F.array_position("risks", F.array_min("risks")) - 1).cast("int")


def _max_sharpe_id() -> Column:
    ratios = F.zip_with("target_rets", "risks", _sharpe)
    return (F.array_position(ratios, F.array_max(ratios)) - 1).cast("int")


def _select_points(frontiers: DataFrame, point_ids: dict[str, Column]) -> DataFrame:
    selections = [
        F.struct(F.lit(kind).alias("kind"), point_id.alias("point_id"))
        for kind, point_id in point_ids.items()
    ]
    selected_df = frontiers.select("*", F.inline(F.array(*selections))).dropna(
        subset="point_id"
    )
    weights = F.transform(
        F.get("weightings", "point_id"),
        lambda weight: F.bround(weight, WEIGHT_DECIMALS),
    )
    return selected_df.withColumns(
        {
            "target_ret": F.get("target_rets", "point_id"),
            "risk": F.get("risks", "point_id"),
            "weights": weights,
        }
    ).drop(*_CURVE_COLUMNS)


def _solve_same_size_batch(
    batch: pa.RecordBatch, n_assets: int, points: int
) -> pa.RecordBatch:
    means = np.asarray(batch["mean_rets"].flatten()).reshape(-1, n_assets)
    covariances = np.asarray(batch["covariances"].flatten().flatten()).reshape(
        -1, n_assets, n_assets
    )
    is_finite = np.isfinite(means).all(axis=1) & np.isfinite(covariances).all(
        axis=(1, 2)
    )
    means = np.where(is_finite[:, None], MONTHS_PER_YEAR * means, 0)
    covariances = np.where(is_finite[:, None, None], MONTHS_PER_YEAR * covariances, 0)

    weights = np.zeros((len(batch), points, n_assets))
    weights[is_finite] = efficient_frontier_weights(
        means[is_finite], covariances[is_finite], points
    )
    results = batch.drop_columns(list(_MOMENT_COLUMNS))
    is_optimal = np.isfinite(weights).all(axis=(1, 2))
    if not is_optimal.all():
        failed_rows = results.filter(~is_optimal).to_pylist()
        warnings.warn(
            f"no frontier was found for {failed_rows}", ConvergenceWarning, stacklevel=2
        )
    targets = np.linspace(means.min(axis=1), means.max(axis=1), points, axis=1)
    variances = (np.einsum("bpi,bji->bpj", weights, covariances) * weights).sum(axis=2)
    risks = np.sqrt(np.maximum(variances, 0))

    for name, values in zip(_CURVE_COLUMNS, (targets, risks, weights)):
        results = results.append_column(name, to_nested_list_array(values))
    failure_reasons = np.select(
        [~is_finite, ~is_optimal], [NOT_FINITE_REASON, NOT_OPTIMAL_REASON], None
    )
    return results.append_column("problem", pa.array(failure_reasons, pa.string()))
