"""Random long-only portfolios, used to show the feasible set and to cross-check the frontier.

A candidate's weights are a deterministic function of the seed, its date and its `point_id`, so
candidates are generated in the partition that scores them and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import SEED, random_bucket, uniform
from marketloom.functions.finance import (
    annualize_return,
    annualize_volatility,
    risk_adjusted_return,
)
from marketloom.runtime import checkpointed, repartition_for_compute

CANDIDATES_PER_CHUNK = 10_000
# Approximate tile size for the minimum-risk search: a tile's baskets share one set of raw weights.
BASKETS_PER_TILE = 256
STAKES_PER_TILE = 50_000


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling `count` weight vectors of independent uniforms, normalized to sum to 1."""

    count: int = 100_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.count < 0:
            raise ValueError("the number of draws cannot be negative")


DEFAULT_SAMPLING = SamplingConfig()


def generate_scored_candidates(
    moments: DataFrame, draws: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Generate candidate `weights` and scores for each row of `baskets.compute_factored_moments`.

    The random portfolios come first, followed by one single-asset portfolio per basket member.
    """
    chunks = moments.selectExpr(
        "*", f"{draws.count} + size(asset_ids) - 1 AS _last"
    ).selectExpr("*", f"explode(sequence(0, _last, {CANDIDATES_PER_CHUNK})) AS _first")
    point_ids_sql = (
        f"sequence(_first, least(_first + {CANDIDATES_PER_CHUNK - 1}, _last))"
    )
    points = repartition_for_compute(chunks).selectExpr(
        "*", f"explode({point_ids_sql}) AS point_id"
    )
    return _score_candidates(points.drop("_first", "_last"), draws)


def select_min_risk_candidates(
    moments: DataFrame, by: Sequence[str], draws: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Return the minimum-risk candidate from `generate_scored_candidates` per basket and date.

    Baskets with the same date and size share their candidates, which are sampled once per tile
    and scored by matrix multiplication. Only the selected ones are regenerated and fully scored.
    """
    keys = [*by, "rebalance_date"]
    moments = checkpointed(moments)
    schema = f"{moments.select(*keys).schema.toNullable().toDDL()}, point_id int, _variance double"
    min_risk_points = (
        _build_candidate_tiles(moments, keys, draws)
        .mapInArrow(_find_min_risk_per_tile, schema)
        .groupBy(*keys)
        .agg(F.min_by("point_id", F.struct("_variance", "point_id")).alias("point_id"))
    )
    return _score_candidates(moments.join(min_risk_points, keys), draws)


def _build_candidate_tiles(
    moments: DataFrame, keys: Sequence[str], draws: SamplingConfig
) -> DataFrame:
    """Pair `_baskets` of the same date and size with raw weights (`_stakes`) from point `_first` on."""
    group_keys = ["rebalance_date", "_members"]
    sized_df = moments.withColumn("_members", F.size("asset_ids"))
    n_values_sql = "sum(bigint(_members) * size(risk_factors))"
    n_buckets_sql = (
        f"greatest(count(*) / {BASKETS_PER_TILE}, {n_values_sql} / {STAKES_PER_TILE})"
    )
    bucket_counts = sized_df.groupBy(*group_keys).agg(
        F.expr(f"ceil({n_buckets_sql}) AS _lanes")
    )
    basket = F.struct(F.struct(*keys).alias("key"), "risk_factors")
    chunks = (
        sized_df.join(F.broadcast(bucket_counts), group_keys)
        .groupBy(*group_keys, random_bucket(F.col("_lanes"), *keys).alias("_lane"))
        .agg(F.collect_list(basket).alias("_baskets"))
        .selectExpr("*", f"{draws.count} + _members - 1 AS _last")
        .selectExpr("*", f"int(ceil({STAKES_PER_TILE} / _members)) AS _points")
        .selectExpr("*", "explode(sequence(0, _last, _points)) AS _first")
    )
    points = F.expr("sequence(_first, least(_first + _points - 1, _last))")
    slots = F.expr("sequence(0, _members - 1)")
    raw_weights = F.transform(
        slots, lambda slot: F.transform(points, lambda n: _raw_weight(draws, n, slot))
    )
    return repartition_for_compute(chunks).select(
        "_baskets", "_first", raw_weights.alias("_stakes")
    )


def _find_min_risk_per_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for baskets, first_id, raw_weights in (
        tile for batch in batches for tile in zip(*batch.columns)
    ):
        n_assets = len(raw_weights)
        keys = baskets.values.field("key")
        raw_matrix = np.asarray(raw_weights.values.flatten()).reshape(n_assets, -1)
        weights = raw_matrix / raw_matrix.sum(axis=0)
        point_ids = []
        min_variances = []
        for factors in baskets.values.field("risk_factors"):
            exposures = (
                np.asarray(factors.values.flatten()).reshape(-1, n_assets) @ weights
            )
            variances = np.einsum("fp,fp->p", exposures, exposures)
            point_ids.append(first_id.as_py() + variances.argmin())
            min_variances.append(variances.min())
        result = pa.RecordBatch.from_struct_array(keys).append_column(
            "point_id", np.int32(point_ids)
        )
        yield result.append_column("_variance", np.array(min_variances))


def _raw_weight(draws: SamplingConfig, point_id: Column, slot: Column) -> Column:
    random_weight = uniform(draws.seed, slot, point_id, "rebalance_date")
    one_hot_weight = (point_id == draws.count + slot).cast("double")
    return F.when(point_id < draws.count, random_weight).otherwise(one_hot_weight)


def _score_candidates(points: DataFrame, draws: SamplingConfig) -> DataFrame:
    def sample_weight(_: Column, slot: Column) -> Column:
        return _raw_weight(draws, F.col("point_id"), slot)

    def normalize_weights(total: Column) -> Column:
        return F.transform("_stakes", lambda weight: weight / total)

    def add_squared_exposure(variance: Column, factor: Column) -> Column:
        return variance + _weighted_sum(factor) ** 2

    sampled_df = points.withColumn("_stakes", F.transform("asset_ids", sample_weight))
    weighted_df = sampled_df.withColumn(
        "weights", _array_sum("_stakes", normalize_weights)
    )
    stddev = F.sqrt(F.aggregate("risk_factors", F.lit(0.0), add_squared_exposure))
    scored_df = weighted_df.withColumns(
        {
            "annual_ret": annualize_return(_weighted_sum("mean_rets")),
            "risk": annualize_volatility(stddev),
        }
    ).drop("_stakes", "mean_rets", "risk_factors")
    return scored_df.withColumn(
        "ratio", risk_adjusted_return(F.col("annual_ret"), F.col("risk"))
    )


def _weighted_sum(values: Column | str) -> Column:
    return _array_sum(
        F.zip_with(values, "weights", lambda value, weight: value * weight)
    )


def _array_sum(
    values: Column | str, finish: Callable[[Column], Column] | None = None
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value, finish)
