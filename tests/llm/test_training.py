"""Tests that parameter mixing across training shards matches a simple mean."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.functions.draws import random_sort_key
from marketloom.llm import training


@pytest.mark.parametrize("most_summed", [3, 100])
def test_averages_shard_weights_and_limits_collected_rows(
    spark, monkeypatch, most_summed
):
    monkeypatch.setattr(training, "EXAMPLES_PER_SHARD", 2)
    monkeypatch.setattr(training, "MAX_SUMMED_SHARDS", most_summed)
    examples_df = spark.range(40)
    collected_tables = []
    original_to_arrow = type(examples_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    def update_weights(weights, shard, epoch):
        weights += (len(shard), max(shard["id"].to_pylist()), epoch)

    monkeypatch.setattr(type(examples_df), "toArrow", spy_to_arrow)
    weights = training.train_with_parameter_mixing(
        examples_df, np.zeros(3, np.float32), update_weights, 2, seed=1
    )

    shards = examples_df.groupBy(F.pmod(random_sort_key(1, "id"), F.lit(20)))
    _, mean_size, mean_max_id = np.mean(
        shards.agg(F.count("*"), F.max("id")).collect(), axis=0
    )
    assert (
        weights.dtype == np.float32 and max(map(len, collected_tables)) <= most_summed
    )
    np.testing.assert_allclose(weights, (2 * mean_size, 2 * mean_max_id, 1), rtol=1e-6)
